"""Shuffled training shards by a two-pass external shuffle.

The first pass deals records into buckets that fit in a worker's memory, by
seeded hashes; the second shuffles each bucket by Fisher-Yates and writes it.
A record's shard is the one with the highest hash of (key, shard), so it
depends on the key and the number of shards alone, and a further shard only
takes records over.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import ship_package, work_dir

RECORD_BYTES = 16
#: Buckets grow beyond their wanted size before their table of offsets, which is broadcast, exceeds this.
MAX_BUCKETS = 1_000_000


def record_bytes(text: Column) -> Column:
    """Size of a record: the UTF-8 bytes of its text and a fixed header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash of (seed, shard, key)."""
    rank = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(F.lit(seed), i, key).alias("rank"), i.alias("shard")))
    return F.array_max(rank)["shard"]


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` as ``shards`` folders of shuffled Parquet files under ``path`` and read them back.

    The result has all columns of ``docs`` and ``shard`` and ``slot`` (place
    in the shard, from 0 without gaps, in the order written); columns of
    these names in ``docs`` are replaced. Records with a null key share a
    shard, a null text has no bytes, repeated rows are all kept. An empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    keyed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key_col), shards, seed))
    total = docs.agg(F.sum(record_bytes(F.col(text_col)))).first()[0] or 0
    per_shard = math.ceil(min(total / bucket_bytes, MAX_BUCKETS) / shards) or 1
    # The text counts as well, so that rows that repeat a key still spread.
    keyed = keyed.withColumn("bucket_", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key_col), F.col(text_col)), F.lit(per_shard)).cast("int"))
    before = Window.partitionBy("shard").orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("shard", "bucket_").count().select("shard", "bucket_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot"))
    dealt = keyed.join(F.broadcast(offsets), ["shard", "bucket_"]).select(*keyed.columns, "slot")

    def shuffled(bucket: tuple, rows: pa.Table) -> pa.Table:
        # Rows arrive in any order, so a repeated task sorts before it shuffles.
        rows = rows.sort_by([(key_col, "ascending"), (text_col, "ascending")])
        order = np.random.default_rng([seed, *(k.as_py() for k in bucket)]).permutation(rows.num_rows)
        first = rows["slot"][0].as_py()
        return rows.take(order).set_column(rows.column_names.index("slot"), "slot", pa.array(np.arange(first, first + rows.num_rows)))

    written = dealt.groupBy("shard", "bucket_").applyInArrow(shuffled, dealt.schema).drop("bucket_")
    written.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(written.schema).parquet(path)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40, seed: int = 7) -> DataFrame:
    """Place of every document in the written shards, and its shard if there were one more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, work_dir(spark, "shards"), shards, seed)
    return written.select(
        "doc_id",
        record_bytes(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
    )
