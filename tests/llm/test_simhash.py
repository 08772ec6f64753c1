import random
import re

import pytest
import xxhash

from pricelens.llm.simhash import ball_links, fingerprint, near_duplicates, simhash_duplicates


def plain_fingerprint(text, k):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    parts = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest position reachable over all pairs within the distance."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprint():
    for text in (None, "", " \n", "One", "one TWO", "Ünï \x1cÀ b\x85c d", "a b c a b c a b c", "x y z " * 30_000):
        for k in (1, 3, 5):
            assert fingerprint(text, k) % 2**64 == plain_fingerprint(text, k)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(6)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(4)]
    prints = sorted(set(prints + [p ^ (1 << rng.randrange(64)) for p in prints]))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = ball_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance).collect()
    assert all(((r["src"] ^ r["dst"]) % 2**64).bit_count() <= distance for r in links)
    at = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))
    for _ in prints:
        for r in links:
            a, b = at[r["src"]], at[r["dst"]]
            root[a] = root[b] = min(root[a], root[b])
    assert root == components(prints, distance)


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, "a b c d"), (2, "A b  c\nd"), (7, "other words stand here"), (7, "other words stand here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    found = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(2, 2), (3, 3), (5, 3), (7, 7), (7, 7), (9, 2)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_corpus(spark, small_dir):
    rows = sorted(simhash_duplicates(spark, small_dir).collect())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(texts)
    prints = [plain_fingerprint(texts[i], 3) for i in ids]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == [ids[i] for i in components(prints, 2)]
