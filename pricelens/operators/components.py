"""Connected components and dense first-appearance numbering, distributed.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
O(log^2 n) rounds of grouped joins, each round's edge set pinned with a
reliable checkpoint (the cluster's checkpoint folder) so lineage never grows
and a lost executor recomputes one round at most.

Dense numbering sorts by range partitioning, counts rows per partition,
turns the (small) per-partition counts into offsets, and adds each row's
position inside its partition: no single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of every edge, no self loops, no repeats."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(both: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest node of its neighbourhood.
    m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to its smallest neighbour.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return spokes.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: column ``id``; ``edges``: columns ``src``, ``dst`` (any
    direction, repeats allowed). Returns ``id``, ``root``.
    """
    checkpoint_dir(nodes.sparkSession)
    current = _undirected(edges).checkpoint()
    prev_sig = None
    while True:
        large = _large_star(current)
        small = _small_star(large).checkpoint()
        sig = small.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        sig = (sig["n"], sig["h"])
        current = small.unionByName(small.select(F.col("v").alias("u"), F.col("u").alias("v")))
        if sig == prev_sig:
            break
        prev_sig = sig
    # After convergence each edge (u > v) points u at its component's root v.
    labels = small.select(F.col("u").alias("id"), F.col("v").alias("root"))
    return nodes.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("root", "id").alias("root"))


def dense_rank_ids(df: DataFrame, order_col: str, out_col: str = "dense_id", partitions: int | None = None) -> DataFrame:
    """Number rows 0..k-1 in ascending ``order_col`` (values unique), without a global window."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(out_col, (F.col("_off") + local).cast("long")).drop("_pid", "_mid", "_off")
