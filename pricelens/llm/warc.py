"""Web archives (WARC 1.1) in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each holding whole records,
and a last skippable frame with the sizes of the others: the public seekable
format, which every Zstandard reader can also read from front to back. The
index says for each record its bundle, frame and offset within the frame, so
one record costs one small read. Only bundles that the index names count;
what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package, work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Numbers of the seekable format: skippable frame, footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID_PREFIX = "urn:x-page:"
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:  # quoted, as a line break would end the field
        fields.append(("WARC-Target-URI", quote(url, safe="!#$&'()*+,/:;=?@[]~%")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def from_record(record: bytes) -> dict:
    """The fields of ``RECORD``; a response's size and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix(f"<{ID_PREFIX}").rstrip(">")) else None
    out = {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2])
        return out | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}
    return out | {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}


class Bundle:
    """Writes one bundle, a frame at a time, and keeps the place of each record."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        self.out = system.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.open, self.size = 0, [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.open.append((page_id, self.size, record))
        self.size += len(record)

    def end_frame(self) -> list[tuple]:
        """Index rows of the records in the frame."""
        if not self.open:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, _, r in self.open))
        rows = [(page_id, self.path, self.written, len(frame), at, len(r)) for page_id, at, r in self.open]
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        self.written += len(frame)
        self.open, self.size = [], 0
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


def seek_table(path: str) -> list[tuple[int, int]]:
    """(start, bytes) of each frame of a bundle, from its footer alone."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        frames, _, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = [x for x, _ in struct.iter_unpack("<II", f.read_at(8 * frames, f.size() - 9 - 8 * frames))]
    return [(sum(sizes[:i]), x) for i, x in enumerate(sizes)]


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)], [n for n, _ in fields])


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    ``folder`` is a URI that all executors reach. Of pages with equal payloads of at least
    ``min_bytes``, the one with the largest ``page_id`` is written in full
    and the others as revisits of it. A null ``html`` is an empty payload; a
    null ``url`` leaves its field out; rows without ``page_id`` are written
    in full, and so are rows that repeat the largest one. Other columns are
    ignored. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    # The second hash keeps apart payloads that were made to share a SHA-1.
    payloads = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), F.xxhash64(html).alias("xx"))
    same = payloads.filter(F.octet_length("html") >= min_bytes).groupBy("sha1", "xx").agg(F.max("page_id").alias("last"), F.count("page_id").alias("n"))
    # Written down, so that the join can split a payload that a third of all pages share.
    repeated = same.filter("n > 1").drop("n").checkpoint()
    refers = F.when(F.col("page_id") < F.col("last"), F.col("last"))
    records = payloads.join(repeated, ["sha1", "xx"], "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for row in zip(*batch.columns, strict=True):
                page_id, url, text, refers_to = (x.as_py() for x in row)
                bundle = bundle or Bundle(folder)
                bundle.add(page_id, to_record(page_id, url, text.encode(), refers_to, date))
                if bundle.size >= FRAME_BYTES:
                    rows += bundle.end_frame()
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if bundle:
                rows += bundle.end_frame()
            yield _table(rows, INDEX)
        if bundle:
            bundle.close()

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records (``RECORD``) that the rows of an index name, each frame read once.

    Filter the index to read a few records; their frames alone are fetched.
    """
    ship_package(index.sparkSession)
    wanted = F.sort_array(F.collect_list(F.struct("record_start", "record_bytes")))
    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(wanted.alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["bundle"])
                with system.open_input_file(path) as f:
                    frame = zstandard.ZstdDecompressor().decompress(f.read_at(row["frame_bytes"], row["frame_start"]))
                found = (from_record(frame[r["record_start"] : r["record_start"] + r["record_bytes"]]) for r in row["records"])
                yield _table([tuple(x[n] for n in names) for x in found], RECORD)

    return frames.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every stored page and list the records as read back."""
    index = write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_dir(spark, "warc"))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
