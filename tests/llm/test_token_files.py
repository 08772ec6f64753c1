import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricelens.llm import token_files
from pricelens.llm.token_files import Encoder, IdFile, document_ids, pack, read_file, read_ids, unpack, write_ids
from pricelens.session import work_dir

ODD = ["", None, "a", " a", "a ", "a  b", "x\n\ny", "\n", "\t", "a\tb", "<|endoftext|>", "a <|endoftext|>b", "don't 12 3's", "żółć 漢字 テ", "a\x1cb c", "word." * 3000, "à la\nÜber ß"]


@pytest.fixture(scope="module")
def vocabulary(tokenizers_dir):
    return f"{tokenizers_dir}/byte_bpe_50k.json"


def by_library(vocabulary, texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("n", [1, 2, 63, 64, 65, 5000, 300_000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50_000, n), np.full(n, 7), rng.zipf(1.3, n) % 60_000, np.arange(n) % 11):
        assert (unpack(pack(ids.astype(np.uint32))) == ids).all()


def test_repetition_is_learnt():
    phrase = np.random.default_rng(1).integers(0, 50_000, 200)
    assert len(pack(np.tile(phrase, 2000).astype(np.uint32))) < 400_000 / 4  # two bits an id at most


def test_damage_is_found():
    block = bytearray(pack(np.arange(1000, dtype=np.uint32)))
    block[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unpack(bytes(block))


def test_encoder_equals_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    assert [i.tolist() for i in encoder.encode(pa.array(ODD))] == by_library(vocabulary, ODD)


def test_corpus(spark, sf_dir, vocabulary):
    docs = sorted(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    expected, start = [], 0
    for d, ids in zip(docs, by_library(vocabulary, [d.text for d in docs]), strict=True):
        ids = np.array([*ids, 2], "<u4")
        expected.append((d.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in document_ids(spark, sf_dir).collect()) == expected


def test_documents_across_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    docs = [(i or None, np.arange(n, dtype=np.uint32)) for i, n in enumerate([0, 5, 3000, 0, 699, 1, 700, 20])]
    file = IdFile(str(tmp_path))
    for doc in docs:
        file.add(*doc)
    path, n_docs, n_ids = file.close()
    assert (n_docs, n_ids) == (8, 4425)
    assert [(i, ids.tolist()) for i, ids in read_file(path)] == [(i, ids.tolist()) for i, ids in docs]


def test_odd_rows(spark, vocabulary):
    rows = [(None if i % 7 == 3 else i // 2, text, 1) for i, text in enumerate(ODD * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    files = write_ids(docs, work_dir(spark, "ids"), vocabulary)
    back = read_ids(files).orderBy("start").collect()
    key = lambda doc_id, ids: (doc_id is not None, doc_id or 0, bytes(ids))
    assert sorted(key(r.doc_id, r.ids) for r in back) == sorted(key(i, np.array(ids, "<u4").tobytes()) for (i, _, _), ids in zip(rows, by_library(vocabulary, [t for _, t, _ in rows]), strict=True))
    assert [r.doc_id is not None and r.doc_id for r in back] == sorted(r.doc_id is not None and r.doc_id for r in back)
    assert read_ids(write_ids(docs.limit(0), work_dir(spark, "ids"), vocabulary)).collect() == []
