import numpy as np

from pricelens.llm.quality import STATISTICS, document_quality, fit_trees, score_quality, statistics


def test_statistics():
    got = dict(zip(STATISTICS, statistics("AB ab ab\nAB ab ab\n12!"), strict=True))
    assert (got["distinct_words"], got["most_frequent_word"], got["word_as_before"]) == (3 / 7, 4 / 7, 2 / 7)
    assert (got["capital_words"], got["distinct_lines"], got["digits"]) == (2 / 7, 2 / 3, 2 / 21)
    assert statistics(None) == statistics(" \n") == [0.0] * len(STATISTICS)


def test_trees_go_where_one_walks_by_hand():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4)).round(1)
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    model = fit_trees(x[:2000], y[:2000], trees=30, depth=3)
    scores = model.score(x[2000:])
    assert ((scores > 0.5) == (y[2000:] > 0.5)).mean() > 0.97
    for row, score in zip(x[2000:2050], scores, strict=False):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
            i = 0
            while i < len(feature):
                i = 2 * i + (2 if row[feature[i]] > threshold[i] else 1)
            total += leaf[i - len(feature)]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-12


def test_held_out_labels(spark, sf_dir):
    rows = document_quality(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    held = [(r["score"], r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    good, bad = [s for s, _, q in held if q == 1], [s for s, _, q in held if q == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([p == q for _, p, q in held]) > 0.93
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a " * 50_000, 1), (3, "b", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 0), (9, 0)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 3]
    assert all(0 < r["score"] < 1 for r in found)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
