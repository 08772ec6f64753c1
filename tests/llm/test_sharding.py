import zlib
from collections import Counter

from pricelens.llm.sharding import document_shards, write_shards


def test_corpus(spark, sf_dir):
    rows = document_shards(spark, sf_dir, shards=40).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["size"] == len(texts[r["doc_id"]]) + 16 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r["grown_shard"] == 40 for r in rows) < len(rows) / 10


def test_many_buckets_are_shuffled_and_repeatable(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "old") for i in range(3000)], "doc_id long, text string, slot string")
    a = write_shards(docs, str(tmp_path / "a"), 3, seed=1, bucket_bytes=5_000)
    b = write_shards(docs.repartition(5), str(tmp_path / "b"), 3, seed=1, bucket_bytes=5_000)
    first = sorted((r["shard"], r["slot"], r["doc_id"]) for r in a.collect())
    assert first == sorted((r["shard"], r["slot"], r["doc_id"]) for r in b.collect())
    ids = [i for s, _, i in first if s == 0]
    follows = sum(y > x for x, y in zip(ids, ids[1:], strict=False)) / len(ids)
    assert 0.45 < follows < 0.55


def test_odd_rows(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, None), (1, None), (2, ""), (3, "z" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = write_shards(docs, str(tmp_path / "a"), 4, bucket_bytes=100).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == 1
    assert write_shards(docs.limit(0), str(tmp_path / "b"), 4).collect() == []
