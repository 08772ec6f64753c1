import os

import pytest
from sentencepiece import SentencePieceProcessor

from pricelens.llm.pieces import Pieces, decode_texts, document_pieces, encode_texts, parts

# Made-up texts: runs of spaces, the sign for a space, unknown characters, control characters.
ODD = [None, "", " ", "   ", "a", " a", "a  b   c ", "a▁ b", "▁▁a ▁", "x\n\n y\tz", "ﬁ é́ 　 漢字 😀", "a\0b", "w" * 3000, "one two  three▁ four " * 3000]


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_ids_are_the_librarys(spark, model_file, monkeypatch):
    library = SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(ODD)] + [(4, "a", "x", 0)], "doc_id long, text string, ids string, row_ int")
    for giant in (None, 10):
        if giant:
            monkeypatch.setattr("pricelens.llm.pieces.GIANT_CHARS", giant)
        encoded = decode_texts(encode_texts(docs, model_file), model_file)
        rows = sorted(encoded.collect(), key=lambda r: r["doc_id"])
        assert len(rows) == len(ODD) + 1
        for r in rows:
            assert r["ids"] == library.encode(ODD[r["doc_id"]] or "")
            assert r["decoded"] == library.decode(r["ids"])
    assert encode_texts(docs.limit(0), model_file).collect() == []


def test_parts_join(model_file, monkeypatch):
    monkeypatch.setattr("pricelens.llm.pieces.PART_CHARS", 7)
    with open(model_file, "rb") as f:
        pieces = Pieces(f.read())
    for text in filter(None, ODD):
        assert [i for p in parts(text) for i in pieces.encode(p)] == pieces.encode(text).tolist()


def test_corpus(spark, small_dir, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_pieces(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["ids"] == library.encode(texts[r["doc_id"]]) and r["n_tokens"] == len(r["ids"]) and r["round_trip"] for r in rows)
