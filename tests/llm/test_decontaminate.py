import random
import re

from pricelens.llm.decontaminate import contaminated, leaked_items


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def by_brute_force(docs, items):
    """Every window of every item at every place of every text that shares any word with it there."""
    out = set()
    for item_id, text in items:
        item = words(text)
        size = min(13, len(item))
        least = size - (size >= 8) - (size >= 13)
        if len(item) < 6:
            continue
        for doc_id, doc in docs:
            have = words(doc)
            if not set(item) & set(have):
                continue
            for shift in range(-len(item) + 1, len(have)):
                same = [0 <= i + shift < len(have) and have[i + shift] == w for i, w in enumerate(item)]
                if sum(same) >= least and any(sum(same[s : s + size]) >= least for s in range(len(item) - size + 1)):
                    out.add((doc_id, item_id))
    return out


def found(docs, items):
    return sorted(tuple(r) for r in contaminated(docs, items).collect())


def test_exchanged_words(spark, monkeypatch):
    # Made-up words; passages of items with some of their words exchanged stand in other texts.
    rng = random.Random(8)
    pool = ["".join(rng.choices("abcdef", k=3)) for _ in range(150)]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice((4, 6, 8, 13, 30))))) for i in range(25)]
    docs = []
    for i in range(120):
        passage = items[i % 25][1].split()[rng.randrange(3) : rng.randrange(8, 31)]
        passage = [rng.choice(pool) if rng.random() < 0.15 else w for w in passage]
        docs.append((i, " ".join(rng.choices(pool, k=20)) + " " + ", ".join(passage).upper() + ". " + " ".join(rng.choices(pool, k=5))))
    a, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(by_brute_force(docs, items))
    assert 20 < len(expected) < 110
    assert found(a, b) == expected
    monkeypatch.setattr("pricelens.llm.decontaminate.MAX_SEEDS", 200)
    assert found(a, b) == expected


def test_corpus(spark, small_dir):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert {tuple(r) for r in leaked_items(spark, small_dir).collect()} == by_brute_force(docs, items)


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, text, 1), (3, text, 1), (None, text, 1), (4, "a b c", 1), (5, "x " * 50_000 + text, 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "a b c"), (None, "q r s t u v")], "item_id long, text string")
    assert sorted(map(tuple, contaminated(docs, items).collect()), key=str) == [(3, 1), (5, 1), (None, 1)]
    assert contaminated(docs.limit(0), items).collect() == contaminated(docs, items.limit(0)).collect() == []
