"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within ``d`` bits meet in the middle: some 64-bit value lies
within half of ``d`` of both. Every distinct fingerprint therefore emits all
values in that ball, and one shuffle on the values brings close fingerprints
together, whatever bits they differ in. All that share a value are linked to
one of them, never pair by pair, so a group of a million copies costs no more
than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelens.operators.components import connected_components
from pricelens.session import checkpoint_dir, ship_package

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, both only know ASCII
    if not words:
        return 0
    parts = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else iter([b" ".join(words)])
    hashes, set_bits, n = map(xxh64_intdigest, parts, repeat(SEED)), np.zeros(BITS, np.int64), 0
    while (block := np.fromiter(islice(hashes, BLOCK), "<u8")).size:
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += block.size
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp`` (long) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((fingerprint(t.as_py(), shingle_words) for t in batch), pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col).cast("string")).alias("fp"))


def ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fp`` up to ``max_distance`` bits apart.

    Of those that share a value, the ones within the smaller half of the
    distance can stand for it: they are close enough to all others there.
    """
    small, large = max_distance // 2, (max_distance + 1) // 2
    masks = [reduce(int.__or__, (1 << b for b in bits), 0) for k in range(large + 1) for bits in combinations(range(BITS), k)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    near = prints.select("fp", F.explode(F.lit(signed)).alias("mask"))
    near = near.select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    middle = F.when(F.bit_count(F.col("fp").bitwiseXOR(F.col("variant"))) <= small, F.col("fp"))
    met = near.withColumn("dst", F.min(middle).over(Window.partitionBy("variant")))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("dst"))) <= max_distance
    return met.filter((F.col("fp") != F.col("dst")) & close).select(F.col("fp").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that chains of fingerprints at most
    ``max_distance`` bits apart reach from the document. Texts without words
    (null, empty, white space) have the fingerprint 0, which links like any
    other; shorter texts than a shingle are one shingle. Repeated rows are
    all returned, other columns are left out whatever their names, and an
    empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    links = ball_links(prints, max_distance).checkpoint()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    roots = connected_components(ends, links).withColumnRenamed("id", "fp")
    linked = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("size")).filter("size > 1")
    # Written down, so that the join below can split a fingerprint that a third of all documents share.
    groups = linked.join(smallest, "root").select("fp", "component_id").checkpoint()
    return rows.join(groups, "fp", "left").select("doc_id", "fp", F.coalesce("component_id", "doc_id").alias("component_id"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
