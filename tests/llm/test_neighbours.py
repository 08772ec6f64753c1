import numpy as np

from pricelens.llm.neighbours import embedding_neighbours, nearest


def by_brute_force(vectors, queries, k=10):
    ids = np.array(sorted(vectors))
    all_ = np.array([vectors[i] for i in ids], np.float64)
    out = []
    for q in queries:
        score = np.sqrt(((all_ - np.array(vectors[q], np.float64)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, score)) if ids[i] != q][:k]
        out += [(q, rank, int(ids[i]), float(score[i])) for rank, i in enumerate(order, 1)]
    return sorted(out)


def test_corpus(spark, sf_dir):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()}
    good = {i: v for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    assert sorted(tuple(r) for r in embedding_neighbours(spark, sf_dir).collect()) == by_brute_force(good, [i for i in good if i % 100 == 0])


def test_many_tiles_and_copies(spark, monkeypatch):
    monkeypatch.setattr("pricelens.llm.neighbours.QUERY_TILE", 7)
    monkeypatch.setattr("pricelens.llm.neighbours.CANDIDATE_TILE", 50)
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=24) * 10.0 ** rng.integers(-2, 3)).tolist() for i in range(900)}
    vectors |= {i: vectors[3] for i in range(900, 1300)}  # one vector many times
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(6)
    found = nearest(table, table.filter("vec_id % 50 in (0, 3)"), k=5).collect()
    assert sorted(tuple(r) for r in found) == by_brute_force(vectors, [i for i in vectors if i % 50 in (0, 3)], 5)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 2.0]), (8, []), (9, [1.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<double>, score double")
    assert sorted(tuple(r) for r in nearest(table, table).collect()) == [(1, 1, 7, 2.0), (7, 1, 1, 2.0)]
    assert nearest(table.limit(0), table).collect() == nearest(table, table.limit(0)).collect() == []


def test_repeated_rows(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=8).tolist() for i in range(40)}
    rows = list(vectors.items()) + [(7, vectors[7])] * 30 + [(8, [9.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest(table, table.filter("vec_id in (0, 7)")).collect()
    assert sorted(tuple(r) for r in found) == by_brute_force(vectors, [0, 7])
