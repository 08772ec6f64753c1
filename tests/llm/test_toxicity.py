import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm.toxicity import TOXIC_FROM, document_toxicity, fit_severity, learn_severity, score_toxicity


def test_grades_share_weights_and_thresholds_are_ordered():
    # Made-up features: each "x" makes a text worse by the same amount, "y" means nothing.
    rng = np.random.default_rng(3)
    amounts = rng.integers(0, 7, 1500)
    grades = np.searchsorted([1.5, 3.5, 5.5], amounts + rng.normal(0, 0.3, 1500))
    noise = rng.integers(0, 2, 1500)
    texts = [{f: int(n) for f, n in (("x", a), ("y", b)) if n} for a, b in zip(amounts, noise, strict=True)]
    model = fit_severity(texts, grades, ridge=1e-4)
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 3
    assert model.weights["x"] > 1 and abs(model.weights["y"]) < 1
    chances = 1 / (1 + np.exp(np.array(model.thresholds)[None] - (amounts * model.weights["x"] + noise * model.weights["y"])[:, None]))
    assert np.abs(chances.sum(axis=1) - grades).mean() < 0.3


def test_held_out_labels(spark, sf_dir):
    large = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs, labels = spark.read.parquet(f"{large}/documents.parquet"), spark.read.parquet(f"{large}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_severity(docs, labels.filter(~held).select("doc_id", F.col("toxic").alias("grade")))
    rows = score_toxicity(docs, model).join(labels.filter(held), "doc_id").select("severity", "toxic").collect()
    found = Counter((r["severity"] >= TOXIC_FROM, r["toxic"]) for r in rows)
    assert found[True, 0] == 0
    # One in ten texts marked toxic is junk that shares no word with the others, and 330 of them don't show every rare word.
    assert found[True, 1] > 0.7 * (found[True, 1] + found[False, 1])


def test_corpus(spark, sf_dir):
    rows = {r["doc_id"]: r for r in document_toxicity(spark, sf_dir).collect()}
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert all(0 <= r["severity"] <= 2 for r in rows.values())
    assert not any(rows[x["doc_id"]]["toxic"] for x in labels if x["toxic"] == 0)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b " * 50_000, 1), (3, "a b", 1)], "doc_id long, text string, severity int")
    grades = spark.createDataFrame([(1, 1), (3, 0), (None, 2), (2, None)], "doc_id long, grade int")
    found = score_toxicity(docs, learn_severity(docs, grades)).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 3]
    assert len({r["severity"] for r in found}) == 1
    assert score_toxicity(docs.limit(0), learn_severity(docs.limit(0), grades.limit(0))).collect() == []
