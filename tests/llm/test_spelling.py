import re
import zlib
from collections import Counter

from pricelens.llm.spelling import count_words, near_words, spelling_variants, variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)) :] == long[at + 1 :]


def neighbours(words):
    """All pairs by looking up every word that one edit can give."""
    letters, out = {c for w in words for c in w}, {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edited = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
        out[w] = {x for x in edited if x in words and x != w}
    return out


def expected(counts):
    near, form = neighbours(counts), {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None
    root = lambda w: w if form[w] is None else root(form[w])
    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def plain(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_corpus(spark, small_dir):
    counts = Counter()
    for d in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", d.text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{d.doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert counts
    assert plain(spelling_variants(spark, small_dir)) == expected(counts)


def test_all_near_words_of_few_letters(spark):
    words = {a + b for a in ("", "a", "b", "aa", "ab", "ba", "bb", "aba", "é") for b in ("", "a", "ab", "bba", "abab", "ñ", "aaaaaaa", "b" * 40)} - {""}
    table = spark.createDataFrame([(w, 1) for w in words] + [("ab", 2), (None, 3)], "word string, near int")
    found = [tuple(r) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    # Made-up words: a chain of forms, equal candidates, and one too rare to be a form.
    counts = {"colour": 1000, "color": 100, "colr": 10, "clr": 1, "bat": 50, "cat": 50, "rat": 10, "dog": 9, "dot": 2, "lonely": 5}
    assert plain(variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == expected(counts)


def test_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "Ünder ünder ÜNDER x×y 漢a", 0), (None, "b2b", 0), (3, "b", 0), (4, "ab" * 50_000, 0)]
    counted = count_words(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert dict(map(tuple, counted.collect())) == {"Ünder": 2, "ünder": 1, "x×y": 1, "a": 1, "b": 3, "ab" * 50_000: 1}


def test_empty(spark):
    assert variants(spark.createDataFrame([], "word string, n long")).collect() == []
