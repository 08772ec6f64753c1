import os

import pytest
from tokenizers import Tokenizer

from pricelens.llm.token_counts import COMMON, WordLengths, count_tokens, token_counts


@pytest.fixture(scope="module")
def tokenizer_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def counted_whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_every_character_counts_as_in_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        lengths = WordLengths(f.read())
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [f"aB{c}b{c}{c}'s T{c}" for c in chars if COMMON.fullmatch(c)]
    assert len(texts) > 30_000
    for i in range(0, len(texts), 20_000):
        part = texts[i : i + 20_000]
        assert [lengths.count(t) for t in part] == [len(e.ids) for e in lengths.tokenizer.encode_batch_fast(part, add_special_tokens=False)]


def test_odd_texts(spark, tokenizer_file):
    # Made-up texts: special strings, marks that compose, final sigma, long runs.
    texts = [None, "", "   \n", "Hello, world! it's 2024", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ Σ", "T̈ İ ẞ", "x" * 30_000, "ab " * 20_000, "՘\U00010940", "Hello, world! it's 2024"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, tokenizer_file, sample_rows=3, table_size=2).collect()}
    assert [rows[i] for i in range(len(texts))] == counted_whole(tokenizer_file, texts)
    assert count_tokens(docs.limit(0), tokenizer_file).collect() == []


def test_corpus(spark, small_dir, tokenizer_file):
    rows = token_counts(spark, small_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    expected = dict(zip(texts, counted_whole(tokenizer_file, texts.values()), strict=True))
    for r in rows:
        assert r["n_tokens"] == expected[r["doc_id"]]
        assert r["n_bytes"] == len((texts[r["doc_id"]] or "").encode())
        assert r["over_limit"] == (r["n_tokens"] > 2048)
