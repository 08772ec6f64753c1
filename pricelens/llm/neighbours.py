"""Nearest neighbours by a block matrix join with int8 products.

Queries and candidates are packed into tiles of bounded size. Each pair of
tiles is one matrix product of vectors rounded to int8, which gives every
distance up to a known error: the lengths of what rounding cut off. A
candidate whose least possible distance exceeds the k-th largest possible one
cannot be among the nearest; the others are measured again on the original
vectors, and each task keeps a heap of the best k per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

QUERY_TILE = 1024
CANDIDATE_TILE = 4096
TILE = "dims int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not all zero and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``id``, ``vector`` into ``TILE`` rows of up to ``rows`` vectors of one length, with no id twice in a tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[dict[int, np.ndarray]]] = {}

        def tile(dims: int, vectors: dict[int, np.ndarray]) -> pa.RecordBatch:
            columns = [pa.array([dims], pa.int32()), pa.array([np.array(list(vectors), "<i8").tobytes()]), pa.array([np.stack(list(vectors.values())).tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["dims", "ids", "vectors"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = v.values.to_numpy(zero_copy_only=False).astype("<f8")
                tiles = waiting.setdefault(len(data), [])
                # Another vector with the same id goes to a further tile, the same one again counts once.
                to = next((t for t in tiles if i not in t or (t[i] == data).all()), None)
                if to is None:
                    tiles.append(to := {})
                to[i] = data
                if len(to) == rows:
                    yield tile(len(data), to)
                    tiles[:] = [t for t in tiles if t is not to]
        for dims, tiles in waiting.items():
            for vectors in tiles:
                yield tile(dims, vectors)

    return vectors.mapInArrow(pack, TILE)


class Rounded:
    """A tile's vectors, their int8 form (value = step x code) and how far rounding moved each."""

    def __init__(self, dims: int, ids: bytes, vectors: bytes):
        self.ids, self.exact = np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, dims)
        largest = np.abs(self.exact).max(axis=1, keepdims=True)
        self.step = np.maximum(largest / 127, np.finfo(np.float64).tiny)
        codes = np.rint(self.exact / self.step).astype(np.int8)
        near = codes * self.step
        self.error = np.sqrt(((self.exact - near) ** 2).sum(axis=1))
        self.square = (near**2).sum(axis=1)
        self.codes = codes.astype(np.float32)  # products of int8 codes are exact in float32 up to 1,000 components


def nearest_in_tile(queries: Rounded, candidates: Rounded, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, and the ids and distances of its ``k`` nearest candidates."""
    product = np.zeros((len(queries.ids), len(candidates.ids)))
    for at in range(0, queries.codes.shape[1], 1000):
        product += queries.codes[:, at : at + 1000] @ candidates.codes[:, at : at + 1000].T
    product *= queries.step * candidates.step.T
    square = queries.square[:, None] + candidates.square
    # The slack covers what floating point loses in these sums.
    slack = 1e-6 * np.sqrt(square)
    about = np.sqrt(np.maximum(square - 2 * product, 0))
    error = queries.error[:, None] + candidates.error + slack
    most, least = about + error, about - error
    most[queries.ids[:, None] == candidates.ids] = np.inf
    bound = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else np.full(len(most), np.inf)
    for q in range(len(queries.ids)):
        left = np.flatnonzero((least[q] <= bound[q]) & (candidates.ids != queries.ids[q]))
        exact = np.sqrt(((candidates.exact[left] - queries.exact[q]) ** 2).sum(axis=1))
        best = np.lexsort((candidates.ids[left], exact))[:k]
        yield q, candidates.ids[left][best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``. A query is never its own neighbour. Vectors that are
    null, zero or hold a null, NaN or infinite component take no part, and
    vectors of different lengths are not compared. Of rows
    that share an id, the nearest counts; other columns are ignored. Without queries or
    candidates the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    take = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    # Each query tile meets each candidate tile in one cell of a grid that both sides are dealt to.
    rows = tiles(take(queries).dropDuplicates(["id", "vector"]), QUERY_TILE).withColumn("q", F.monotonically_increasing_id()).checkpoint()
    columns = tiles(take(vectors), CANDIDATE_TILE)
    width = spark.sparkContext.defaultParallelism * 4
    rows = rows.select("dims", "q", F.struct("q", "ids", "vectors").alias("query"), F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("cell"))
    columns = columns.withColumn("cell", F.pmod(F.monotonically_increasing_id() + F.xxhash64("ids"), F.lit(width)).cast("int"))
    pairs = columns.join(rows, ["dims", "cell"]).select("dims", "ids", "vectors", "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                dims, ids, data, query = (x.as_py() for x in row)
                asked = Rounded(dims, query["ids"], query["vectors"])
                for q, found, score in nearest_in_tile(asked, Rounded(dims, ids, data), k):
                    if old := best.get(at := int(asked.ids[q])):
                        found, score = np.concatenate([old[0], found]), np.concatenate([old[1], score])
                        order = np.lexsort((found, score))
                        # Tiles can repeat an id, which counts where it is nearest.
                        first = order[np.sort(np.unique(found[order], return_index=True)[1])[:k]]
                        found, score = found[first], score[first]
                    best[at] = found, score
        n = [len(f) for f, _ in best.values()]
        if sum(n):
            columns = [np.repeat(list(best), n), *(np.concatenate(x) for x in zip(*best.values(), strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, FOUND).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of every ``every``-th one among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0))
