"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The words form a trie, kept as tables of edges. Each word walks through it as
a set of states (word, letters read, node, edits). A state without edits
stands on the word's own path; one edit lets it leave that path along another
edge, and from there the rest of the word must be on the edges below. All
states step at once, by a join with the edges; those that come to the end of
a word with one edit have found a neighbour.

Near the root every node has many edges, so no edit is tried there: of two
neighbours either the first or the last half is equal, and the words are also
walked from their ends. After the edit a state follows longer edges, that
spell what is left of a word, or of very long words a power of two of
letters. So few joins find all neighbours of the longest words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

#: In Latin-1, which has a byte for each letter that counts: letters, in small form if they are of ASCII; others become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: An edge spells the whole rest of a word up to this length.
EDGE_LETTERS = 16


def count_words(docs: DataFrame, misspell: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in whole texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, of which only A
    to Z are lower-cased. With ``misspell``, about one in so many different
    words of each document loses a letter, always the same one, which gives a
    corpus known misspellings to find. Null texts have no words, rows that
    repeat count again, other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                seen = Counter((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if misspell:
                    start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                    words = list(seen)
                    hashes = np.array([zlib.crc32(w if w.isascii() else w.decode("latin-1").encode(), start) for w in words], np.int64)
                    for i in np.flatnonzero(hashes % misspell == 0):
                        at = hashes[i] % len(words[i])
                        if n := seen.pop(words[i]):
                            total[words[i][:at] + words[i][at + 1 :]] += n
                total.update(seen)
                if len(total) > COUNTED_WORDS:
                    yield table()
                    total.clear()
        yield table()

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(counted, "word string, n long").filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def letters(word: Column, start: int | Column, n: int | Column) -> Column:
    """``n`` letters after the first ``start`` ones."""
    return F.substr(word, F.lit(start) + 1, F.lit(n))


def stride(left: Column) -> Column:
    """Letters of the edge that a word takes with ``left`` letters to go: all, or of many the largest power of two."""
    return F.when(left <= EDGE_LETTERS, left).otherwise(F.call_function("shiftleft", F.lit(1), F.length(F.bin(left.cast("long"))) - 1))


def path_of(words: DataFrame) -> DataFrame:
    """The nodes of each word from its middle on, forwards and backwards, with the ``rest`` of it below."""
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), F.length("word").alias("size"))
    spelt = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelt")
    # A neighbour may be a letter longer, so edges start a letter before the middle.
    read = F.explode(F.sequence(F.floor((F.col("size") - 1) / 2).cast("int"), F.col("size"))).alias("read")
    # A node is known by the letters that lead to it.
    node = F.xxhash64("backwards", letters(F.col("spelt"), 0, F.col("read"))).alias("node")
    steps = both.select("word", "backwards", "size", spelt).select("*", read)
    return steps.select("*", node, letters(F.col("spelt"), F.col("read"), F.col("size")).alias("rest"), (F.col("size") - F.col("read")).alias("left"))


def edited(path: DataFrame) -> DataFrame:
    """The states (``word``, ``rest`` to read, ``node``) that one edit leads to."""
    start = path.filter(F.col("read") >= F.floor(F.col("size") / 2))
    first, after = letters(F.col("rest"), 0, 1), letters(F.col("rest"), 1, F.length("rest"))
    deleted = start.filter((F.col("left") > 0) & (first != letters(F.col("rest"), 1, 1))).select("word", after.alias("rest"), "node")
    # Edges of one letter. They serve words with as many letters left, which replace one, and words with one fewer, which insert it.
    child = F.xxhash64("backwards", letters(F.col("spelt"), 0, F.col("read") + 1))
    edges = path.filter("left > 0").select("node", "left", F.explode(F.array(F.lit(0), F.lit(1))).alias("more"), first.alias("letter"), child.alias("child"))
    edges = edges.groupBy(F.xxhash64("node", F.col("left") - F.col("more")).alias("key")).agg(F.collect_set(F.struct("more", "letter", "child")).alias("edges"))
    met = start.select(F.xxhash64("node", "left").alias("key"), "word", "rest").join(edges, "key").select("word", "rest", F.explode("edges").alias("edge"))
    changed = met.filter(F.col("edge.letter") != first).select("word", F.when(F.col("edge.more") == 1, F.col("rest")).otherwise(after).alias("rest"), F.col("edge.child").alias("node"))
    return deleted.union(changed)


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs, both ways, that are one edit apart.

    ``words`` has a column ``word``; nulls, empty words and repeats do not
    count. Edits are one code point inserted, deleted or replaced. The work
    of a word grows with the square of its length.
    """
    checkpoint_dir(words.sparkSession)
    path = path_of(words.select("word").filter("word != ''").distinct().checkpoint())
    step = stride(F.col("left"))
    key = lambda rest: F.xxhash64("node", F.length(rest), letters(F.col(rest), 0, stride(F.length(rest))))
    ends = step == F.col("left")
    child = F.when(~ends, F.xxhash64("backwards", letters(F.col("spelt"), 0, F.col("read") + step)))
    below = path.groupBy(key("rest").alias("key")).agg(F.first(child).alias("node"), F.first(F.when(ends, F.col("word"))).alias("near"))
    states, found = edited(path), None
    while True:
        moved = states.select(key("rest").alias("key"), "word", letters(F.col("rest"), stride(F.length("rest")), F.length("rest")).alias("rest")).join(below, "key").checkpoint()
        ended = moved.filter("near is not null").select("word", "near")
        found = ended if found is None else found.union(ended)
        states = moved.filter("near is null").select("word", "rest", "node")
        if states.isEmpty():
            break
    # Nodes and keys are hashes, of which two could be equal by chance.
    return found.distinct().filter(F.call_function("levenshtein", F.col("word"), F.col("near"), F.lit(1)) == 1)


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``words`` (``word``, ``n``) with the usual form of each spelling.

    Adds ``form`` (the most frequent near word, the smallest of equals, if it
    is at least ``times`` as frequent; else null), ``root`` (the end of the
    chain of forms, the word itself if it has none), ``n_near`` (its near
    words) and ``form_n`` (the form's frequency). ``times`` must exceed 1, so
    that chains end. An empty table gives an empty result.
    """
    checkpoint_dir(words.sparkSession)
    counted = words.select("word", "n")
    pairs = near_words(words).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= F.col("n") * times
    formed = counted.join(best, "word", "left").select(
        "word", "n", F.when(usual, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).cast("long").alias("form_n")
    ).checkpoint()
    # Each round doubles the part of its chain that a word has followed.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, sf_dir: str, min_letters: int = 6, min_n: int = 5, misspell: int = 199) -> DataFrame:
    """Frequent words of all documents, some of them misspelt on purpose, with their usual forms."""
    words = count_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), misspell)
    return variants(words.filter((F.length("word") >= min_letters) & (F.col("n") >= min_n)).checkpoint())
