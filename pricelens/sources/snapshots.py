"""Scraped snapshot files: CSV with a header that differs from file to file.

Each file is read by one task, record by record, so that a record's place in
it is known and text comes back character by character. Columns are found by
name: one that a file lacks is null.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import ship_package
from pricelens.sources.tables import RAW_COLUMNS

SIMULATED = "es_simulado"
BATCH_RECORDS = 10_000


def records(content: bytes) -> Iterator[dict[str, str]]:
    """The records of a CSV file by column name; blank lines are none."""
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    header = next(lines, [])
    return (dict(zip(header, line)) for line in lines if line)


def read_snapshots(spark: SparkSession, folder: str | list[str], pattern: str = "*.csv") -> DataFrame:
    """All records of the files named like ``pattern`` at any depth of ``folder``, as raw listing lines.

    Adds ``file_name``, ``pos`` (the record's place in its file, from 1),
    ``row_id`` (unique, rising with file name and place: the order of
    delivery) and ``es_simulado`` (false where a file has no such column).
    Empty fields are null; all other text is kept as it is.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"path": pa.string(), "pos": pa.int32(), **{c: pa.string() for c in (*RAW_COLUMNS, SIMULATED)}}

        def table(path: str, first: int, rows: list[dict]) -> pa.RecordBatch:
            fixed = [pa.array([path] * len(rows), pa.string()), pa.array(range(first, first + len(rows)), pa.int32())]
            texts = [pa.array([r.get(c) or None for r in rows], pa.string()) for c in (*RAW_COLUMNS, SIMULATED)]
            return pa.RecordBatch.from_arrays(fixed + texts, list(kinds))

        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                first, rows = 1, []
                for record in records(content.as_py()):
                    rows.append(record)
                    if len(rows) == BATCH_RECORDS:
                        yield table(path.as_py(), first, rows)
                        first, rows = first + len(rows), []
                yield table(path.as_py(), first, rows)

    lines = files.select("path", "content").mapInArrow(parse, ", ".join(["path string", "pos int", *(f"{c} string" for c in (*RAW_COLUMNS, SIMULATED))]))
    name = F.element_at(F.split("path", "/"), -1)
    # One row a file.
    order = files.select("path", name.alias("file_name")).withColumn("file_no", F.row_number().over(Window.orderBy("file_name", "path")))
    row_id = F.call_function("shiftleft", F.col("file_no").cast("long"), F.lit(32)) + F.col("pos")
    simulated = F.coalesce(F.lower(SIMULATED) == "true", F.lit(False)).alias(SIMULATED)
    return lines.join(order, "path").select(row_id.alias("row_id"), "file_name", "pos", *RAW_COLUMNS, simulated)


def write_csv(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (text columns) as one CSV file with a header; they stream through one task, as one file has one writer."""
    ship_package(lines.sparkSession)
    header = lines.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = fs.FileSystem.from_uri(path)
        with system.open_output_stream(name, compression=None) as out, io.TextIOWrapper(out, "utf-8", newline="") as text:
            writer, n = csv.writer(text), 0
            writer.writerow(header)
            for batch in batches:
                writer.writerows(zip(*(c.to_pylist() for c in batch.columns), strict=True))
                n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    system, name = fs.FileSystem.from_uri(path.rpartition("/")[0])
    system.create_dir(name, recursive=True)
    lines.coalesce(1).mapInArrow(write, "n long").collect()
