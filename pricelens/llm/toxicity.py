"""Severity of toxic language by cumulative-link ordinal regression.

One weight per text feature serves all grades: a text's features add up to a
single number, and ordered thresholds on it give the chance of each grade or
worse. The expected severity is the sum of those chances. Features are the
beginnings of words, which inflected forms share; only those that labelled
texts show to matter get a weight, so the model stays small enough to send to
every task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7)
MIN_DOCS = 6
MIN_LOG_ODDS = 2.5
CACHED_WORDS = 500_000
#: Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.5


def word_features(word: str) -> list[str]:
    return [word[:n] for n in STEMS if len(word) >= n] or [word]


def text_features(text: str | None) -> Counter:
    """How many different words of the text have each feature."""
    return Counter(f for w in set(WORD.findall((text or "").lower())) for f in word_features(w))


@dataclass
class Severity:
    """Weights of features and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def scorer(self):
        """Function from a text to its expected severity; it remembers the weight of each word."""
        known: dict[str, float] = {}
        cuts = np.array(self.thresholds)

        def severity(text: str | None) -> float:
            words = set(WORD.findall((text or "").lower()))
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words.difference(known):
                known[w] = sum(self.weights.get(f, 0.0) for f in word_features(w))
            total = sum(sorted(map(known.__getitem__, words)))  # sorted, so that the order of a set doesn't show
            return float((1 / (1 + np.exp(np.clip(cuts - total, -500, 500)))).sum())

        return severity


def fit_severity(texts: list[dict[str, int]], grades: np.ndarray, steps: int = 400, ridge: float = 1e-4, rate: float = 0.05) -> Severity:
    """Fit weights and thresholds to graded feature counts by maximum likelihood (Adam, full batches)."""
    names = sorted({f for t in texts for f in t})
    place = {f: i for i, f in enumerate(names)}
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.array([place[f] for t in texts for f in t], np.int64)
    value = np.array([n for t in texts for n in t.values()], np.float64)
    worse = np.arange(1, max(2, int(grades.max(initial=0)) + 1))
    share = np.clip((grades[:, None] >= worse).mean(axis=0) if len(grades) else np.full(1, 1e-3), 1e-3, 1 - 1e-3)
    start = np.log(1 / share - 1)
    # The first threshold and the logs of the steps between them, which keeps them in order.
    p = np.concatenate([np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    cuts_of = lambda p: np.cumsum(np.concatenate([p[len(names) : len(names) + 1], np.exp(p[len(names) + 1 :])]))
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1 if len(grades) else 1):
        cuts, total = cuts_of(p), np.bincount(row, p[column] * value, len(grades))
        # P(grade >= k) at the thresholds around each grade, with 1 below the first and 0 above the last.
        chance = np.pad(1 / (1 + np.exp(np.clip(cuts - total[:, None], -500, 500))), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        at = np.arange(len(grades))
        low, high = chance[at, grades], chance[at, grades + 1]
        got = np.maximum(low - high, 1e-12)
        up, down = low * (1 - low) / got, high * (1 - high) / got
        by_cut = np.bincount(grades, up, len(cuts) + 1)[1:] - np.bincount(grades, down, len(cuts) + 1)[:-1]
        gaps = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1], np.exp(p[len(names) + 1 :])])
        g = np.concatenate([np.bincount(column, (down - up)[row] * value, len(names)) / len(grades) + ridge * p[: len(names)], gaps / len(grades)])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Severity(dict(zip(names, p[: len(names)].tolist(), strict=True)), cuts_of(p).tolist())


def telling_features(sample: DataFrame, max_features: int) -> dict[str, float]:
    """Features of texts of grade 1 or more that differ most surely from grade 0, with how sure."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = Counter(), Counter()
        for batch in batches:
            for text, grade in zip(*batch.columns, strict=True):
                docs[grade.as_py() > 0].update(text_features(text.as_py()).keys())
        for toxic, counts in enumerate(docs):
            yield pa.RecordBatch.from_pydict({"feature": pa.array(counts.keys(), pa.string()), "toxic": pa.array([toxic] * len(counts), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    totals = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("grade") > 0).cast("int").alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = lambda n, all_: (n + F.lit(0.5)) / (F.lit(all_) - n + 0.5)
    by_class = sample.mapInArrow(counted, "feature string, toxic long, n long").groupBy("feature")
    by_class = by_class.agg(F.sum(F.expr("toxic * n")).alias("a"), F.sum(F.expr("(1 - toxic) * n")).alias("b")).filter(F.col("a") >= MIN_DOCS)
    ratio = F.log(odds(F.col("a"), totals.get(1, 0)) / odds(F.col("b"), totals.get(0, 0)))
    sure = ratio / F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    # Common words differ by chance in some pair of samples, but never by much.
    best = by_class.withColumn("sure", sure).filter((F.col("sure") > 3) & (ratio > MIN_LOG_ODDS)).orderBy(F.desc("sure"), "feature").limit(max_features)
    return {r["feature"]: r["sure"] for r in best.collect()}


def learn_severity(docs: DataFrame, grades: DataFrame, train_rows: int = 20_000, max_features: int = 3000, text_col: str = "text") -> Severity:
    """Learn from at most ``train_rows`` rows of ``grades`` (``doc_id``, ``grade`` from 0), chosen by a hash of the id.

    Where only grade 1 is marked, the texts of it that have more telling
    features than most others of it count as grade 2.
    """
    chosen = grades.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.col(text_col).cast("string").alias("text"))
    # Copies of a text should teach no more than one of them; changed copies mostly keep the longest words.
    words = F.transform(F.array_distinct(F.split("text", r"\s+")), lambda w: F.struct(F.length(w).alias("n"), w.alias("w")))
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("longest", F.slice(F.sort_array(words, asc=False), 1, 3))  # bounded by train_rows
    sample = sample.dropDuplicates(["longest", "grade"]).select("text", "grade").checkpoint()
    telling = telling_features(sample, max_features)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({f: n for f, n in text_features(t.as_py()).items() if f in telling}.items()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.map_(pa.string(), pa.int64()))], ["grade", "features"])

    rows = sample.mapInArrow(kept, "grade int, features map<string, long>").collect()
    rows.sort(key=lambda r: (r["grade"], sorted(r["features"].items())))
    marked = np.array([r["grade"] for r in rows], np.int64)
    if marked.max(initial=0) == 1:
        much = np.array([sum(r["features"].values()) for r in rows])
        marked += (marked == 1) & (much > np.median(much[marked == 1]))
    return fit_severity([r["features"] for r in rows], marked)


def score_toxicity(docs: DataFrame, model: Severity, text_col: str = "text", out_col: str = "severity") -> DataFrame:
    """``docs`` with the expected severity (double, from 0 to the worst grade) of each whole text.

    Null and empty texts get that of a text without any known feature. A
    column called ``out_col`` is replaced, repeated rows stay, and an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        severity = model.scorer()
        for batch in texts:
            yield pa.array((severity(t.as_py()) for t in batch), pa.float64())

    return docs.withColumn(out_col, scored(F.col(text_col).cast("string")))


def with_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``severity``, learnt from the texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) cover."""
    return score_toxicity(docs, learn_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade"))))


def document_toxicity(spark: SparkSession, sf_dir: str, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.select("doc_id", "severity", (F.col("severity") >= toxic_from).alias("toxic"))
