"""Token counts of whole texts without shuffling a single word.

Counting needs only the number of tokens of each pre-token (a word, a digit,
a run of signs), and few pre-tokens make up most of a corpus. The lengths of
frequent ones are broadcast as one small hash table; each Python worker
encodes the others once and keeps their lengths in a cache of bounded size.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.session import ship_package

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: The vocabulary's own split pattern, for texts that its normalizer has seen.
PRE_TOKEN = regex.compile(CONTRACTIONS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Scripts whose letters and digits are the same in every Unicode version in use; other texts are encoded whole.
COMMON = regex.compile(r"[\x00-\u052F\u1E00-\u206F\u20A0-\u20BF\u2100-\u2BFF\u3000-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3\uFF00-\uFFEF]*+")
#: Latin, Greek and Cyrillic with common signs, where the standard library does the same several times faster.
EUROPEAN = re.compile(r"[\x00-\u052F\u2010-\u2027\u20AC]*+")


def _class(of: str) -> str:
    return "".join(map(re.escape, regex.findall(of, "".join(map(chr, [*range(0x530), *range(0x2010, 0x2028), 0x20AC])))))


EUROPEAN_PRE_TOKEN = re.compile(f"{CONTRACTIONS}|[{(L := _class(r'\p{L}'))}]+|[{(N := _class(r'\p{N}'))}]|[^{L}{N}{_class(r'\p{White_Space}')}]+")
CACHED_WORDS = 500_000
CACHED_CHARS = 64


class WordLengths:
    """Tokens of each pre-token: a table of frequent ones, then a cache, then the tokenizer."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
        self.frequent = frequent or {}
        self.known = dict(self.frequent)

    def words(self, text: str) -> list[str]:
        lowered = normalize("NFC", text).lower()
        if EUROPEAN.fullmatch(lowered) and "Σ" not in text:  # its small form would depend on its place in a word
            return EUROPEAN_PRE_TOKEN.findall(lowered)
        return PRE_TOKEN.findall(self.tokenizer.normalizer.normalize_str(text))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def of_words(self, words: list[str]) -> list[int]:
        """Tokens of each word, all encoded in one call: only a word's last token carries the end mark."""
        ends = np.flatnonzero(self.ends_word[np.array(self.ids(" ".join(words)), np.int64)])
        return np.diff(ends, prepend=-1).tolist()

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special) or not COMMON.fullmatch(text):
            return len(self.ids(text))
        words = self.words(text)
        new = set(words).difference(self.known)
        if new and len(self.known) > CACHED_WORDS + len(self.frequent):
            self.known = dict(self.frequent)
            new = set(words).difference(self.known)
        if new:
            self.known.update(zip(new, self.of_words(list(new)), strict=True))
        total = sum(map(self.known.__getitem__, words))
        for w in new:
            if len(w) > CACHED_CHARS:
                del self.known[w]
        return total


def frequent_lengths(docs: DataFrame, tokenizer_json: str, text_col: str, sample_rows: int, table_size: int) -> dict[str, int]:
    """Lengths of the ``table_size`` most frequent pre-tokens in ``sample_rows`` texts.

    The table only saves time: counts are the same whichever words it holds.
    """

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, seen = WordLengths(tokenizer_json), Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(lengths.words(text.as_py() or ""))
        words = [w for w, _ in seen.most_common(table_size) if len(w) <= CACHED_CHARS]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(lengths.of_words(words), pa.int32())})

    sample = docs.select(F.col(text_col).cast("string")).limit(sample_rows).coalesce(1)
    return {r["word"]: r["n"] for r in sample.mapInArrow(top, "word string, n int").collect()}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "n_tokens", sample_rows: int = 1000, table_size: int = 30_000
) -> DataFrame:
    """``docs`` with the number of tokens (long) of each whole text in ``out_col``.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library whose
    pre-tokens follow ``PRE_TOKEN``. Counts equal that library's without added
    begin or end tokens, truncation or padding; strings of special tokens
    inside a text count as those tokens. A null or empty text has 0 tokens, a
    column that is already called ``out_col`` is replaced, repeated rows stay,
    and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(docs, tokenizer_json, text_col, sample_rows, table_size)))

    @F.arrow_udf("long")
    def n_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = WordLengths(*shared.value)
        for batch in texts:
            yield pa.array((lengths.count(t.as_py()) for t in batch), pa.int64())

    return docs.withColumn(out_col, n_tokens(F.col(text_col).cast("string")))


def token_counts(spark: SparkSession, sf_dir: str, max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``max_tokens``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )
