"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the big side's rows.
HOT_SHARE = 0.001
SALT_BUCKETS = 32


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
    hot_share: float = HOT_SHARE,
    salt_col: str = "row_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup with one row per key, splitting hot keys.

    Hot keys (more than ``hot_share`` of the big side) are found with one
    partially aggregated count; there are at most 1/hot_share of them, so
    that list is broadcast. Rows of a hot key are spread over ``buckets``
    salts (by ``salt_col``) and the lookup rows of hot keys are copied once
    per salt; every other key joins unchanged. Where the rows of each key are
    counted already, ``counts`` (the keys and ``n``) saves reading the big side for it.
    """
    keys = list(keys)
    if counts is None:
        counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n").alias("n"), F.lit(1).alias("_one"))
    counts = counts.withColumnRenamed("n", "_n").withColumn("_one", F.lit(1))
    # ``total`` is one row; the hot list holds at most 1/hot_share keys.
    hot = counts.join(F.broadcast(total), "_one").filter(F.col("_n") > F.col("n") * hot_share).select(*keys, F.lit(True).alias("_hot"))
    hot = F.broadcast(hot)
    b = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    lk = lookup.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return b.join(lk, keys + ["_salt"], how).drop("_salt")
