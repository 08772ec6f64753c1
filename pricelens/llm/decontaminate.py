"""Finds benchmark passages in training texts, also with words exchanged.

Spaced seeds take five words out of six neighbours and skip a fixed one, so a
seed still matches where that word was exchanged. The benchmark's seeds go to
all tasks; every text is scanned where it lies, and only its hits are looked
at closer: around a hit, a window of 13 words may differ in two of them. An
item that is shorter counts as a whole and may differ in one word, from 8
words on. Any such window holds a hit, so no passage is missed.

All of it is built-in functions, and no training text is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places of a seed's words.
SEEDS = ((0, 1, 2, 3, 5), (0, 2, 3, 4, 5))
SPAN = 6
WINDOW = 13
#: Sizes of a window from which one more of its words may differ; at least 0.8 of them always agree.
TOLERANT_FROM = (8, 13)
#: Seeds that are broadcast at once, about 30 MB; a larger benchmark takes several scans.
MAX_SEEDS = 500_000


def words_of(text: Column) -> Column:
    """Hashes of the words in lower case, without punctuation; a first or last one may be that of no word."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def with_seeds(texts: DataFrame, at: str) -> DataFrame:
    """A row with ``seed`` (hash) for each seed at each position ``at`` of ``words``."""
    # Not a filter on the size, which would have the text split twice.
    places = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    placed = texts.select("*", F.explode(places).alias(at))
    hashes = [F.xxhash64(F.lit(k), *(F.get("words", F.col(at) + i) for i in seed)) for k, seed in enumerate(SEEDS)]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed"))


def agreeing(words: Column, item: Column, at: Column, item_at: Column) -> Column:
    """Starts in the item of the windows around a hit that agree in all but the words that may differ."""
    size = F.least(F.lit(WINDOW), F.size(item))
    first = F.greatest(F.lit(0), item_at + SPAN - size)
    last = F.least(item_at, F.size(item) - size)
    same = lambda i: F.coalesce(F.when(at - item_at + i >= 0, F.get(words, at - item_at + i)) == F.get(item, i), F.lit(False))
    matches = lambda start: F.size(F.filter(F.sequence(start, start + size - 1), same))
    may_differ = sum(((size >= n).cast("int") for n in TOLERANT_FROM), F.lit(0))
    return F.filter(F.sequence(first, last), lambda start: matches(start) >= size - may_differ)


def contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` of each benchmark item (``item_id``, ``text``) that a text holds a passage of.

    Null and empty texts hold none, and neither do items of fewer than six
    words, which are too short to tell from chance. Repeated rows of either
    table give one row, other columns are ignored, and an empty table gives
    an empty result.
    """
    items = benchmark.select("item_id", F.array_remove(words_of(F.col("text")), F.xxhash64(F.lit(""))).alias("words"))
    seeds = with_seeds(items, "item_at").select("item_id", "item_at", "seed", F.col("words").alias("item")).distinct()
    scans = max(1, math.ceil(seeds.count() / MAX_SEEDS))
    texts = with_seeds(docs.select("doc_id", words_of(F.col(text_col)).alias("words")), "at")

    def scan(part: int) -> DataFrame:
        some = seeds.filter(F.pmod(F.xxhash64("item_id", "item_at"), F.lit(scans)) == part)  # MAX_SEEDS or so
        hits = texts.join(F.broadcast(some), "seed")
        # As a filter, this would move into the join and make it copy the text for every seed.
        windows = agreeing(F.col("words"), F.col("item"), F.col("at"), F.col("item_at"))
        return hits.select("doc_id", "item_id", F.explode(windows)).select("doc_id", "item_id")

    return reduce(DataFrame.union, map(scan, range(scans))).distinct()


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items concerned."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
