"""Quality scores of texts by gradient-boosted trees over document statistics.

Statistics are computed where the text lies, once; everything after works on
a few numbers per document. Trees are grown on histograms of a bounded sample
of labelled documents and stored as flat arrays, so a batch of documents goes
through all of them with one array step per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

#: What ``statistics`` returns, in order.
STATISTICS = (
    "log_words", "word_bytes", "distinct_words", "most_frequent_word", "word_as_before", "line_bytes", "distinct_lines",
    "upper", "lower", "digits", "spaces", "signs", "end_signs", "brackets_and_bars", "beyond_ascii", "capital_words",
)
_KIND = np.zeros((9, 256), np.float64)
for _row, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), (9, 10, 13, 32), b"#$%&*+-/=@^_~\\", b".,;:!?", b"()[]{}<>|", range(128, 256), b"\n"]):
    _KIND[_row, list(_bytes)] = 1


def statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS``; all 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    kinds = _KIND @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    counts, lines = Counter(words), [x for x in data.split(b"\n") if x]
    before = sum(map(bytes.__eq__, words, words[1:]))
    capital = sum(map(bytes.isupper, words))
    shares = [len(counts) / n, max(counts.values()) / n, before / n]
    return [float(np.log1p(n)), sum(map(len, words)) / n, *shares, len(data) / len(lines), len(set(lines)) / len(lines), *kinds[:8].tolist(), capital / n]


@dataclass
class Trees:
    """Complete binary trees of one depth; the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; larger values go right
    leaf: np.ndarray  # tree x leaf
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 5.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss; without rows every score is one half."""
    inner = 2**depth - 1
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if not len(y):
        return out
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # a bin holds the values up to its edge
    width, columns = x.shape[1], np.arange(x.shape[1])
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in columns], axis=1)
    total = np.full(len(y), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes, start = 2**level, 2**level - 1
            cell = (((node - start)[:, None] * width + columns) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for v in (gradient, curvature))
            gain = lambda a, b: a * a / (b + ridge)
            rest_g, rest_h = g[..., -1:] - g, h[..., -1:] - h
            better = (gain(g, h) + gain(rest_g, rest_h) - gain(g[..., -1:], h[..., -1:]))[..., :-1].reshape(nodes, -1)
            best = better.argmax(axis=1)
            feature, edge = np.divmod(best, bins - 1)
            use = better[np.arange(nodes), best] > 1e-6
            out.feature[t, start : start + nodes] = feature
            out.threshold[t, start : start + nodes] = np.where(use, edges[edge, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t][node]] > out.threshold[t][node])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + ridge)
        total += out.leaf[t][leaf]
    return out


def score_quality(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: quality 1 likelier) of every row of ``docs``.

    Learns from at most ``train_rows`` rows of ``labels`` (``doc_id``,
    ``quality`` 0 or 1), chosen by a hash of the id; rows with nulls teach
    nothing. Null and empty texts have statistics of 0 and get a score like
    any other. Repeated rows are all scored, other columns are ignored, and
    an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((statistics(t.as_py()) for t in batch), pa.list_(pa.float64()))

    rows = docs.select("doc_id", measured(F.col(text_col).cast("string")).alias("x")).checkpoint()
    known = labels.select("doc_id", F.col("quality").cast("double").alias("y")).dropna()
    sample = rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows).select("x", "y").toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    model = fit_trees(x, sample["y"].to_numpy())

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)))

    return rows.select("doc_id", scored("x").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str, good_from: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"))
