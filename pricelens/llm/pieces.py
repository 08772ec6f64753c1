"""SentencePiece encoding and decoding of whole texts.

In a model of byte-pair merges no piece reaches from a word into the space
after it. So a run of spaces with the word behind it is encoded on its own,
the same everywhere: workers remember the ids of words they have seen, and
giant texts are cut at such places into parts that many tasks encode at once
and that are put together again in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricelens.session import ship_package

WORD = re.compile(r" *[^ ]+| +")
BEFORE_WORD = re.compile(r"(?<=[^ ▁])[ ▁](?=.)", re.DOTALL)
GIANT_CHARS = 1 << 22
PART_CHARS = 1 << 20
CACHED_WORDS = 300_000
#: Results go back after this many texts, as Spark hands over thousands at once.
TEXTS_AT_ONCE = 256


def packed(ids: list[int]) -> bytes:
    """Ids as a worker remembers them: lists of them would take several times the memory."""
    return np.array(ids, np.int32).tobytes()


class Pieces:
    """Encodes and decodes with one model, remembering words."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("this model has pieces that reach beyond a word")
        self.space = {" ": packed([self.model.piece_to_id("▁")])}  # a last space; an empty text would have no ids
        self.known: dict[str, bytes] = dict(self.space)

    def encode(self, text: str | None) -> np.ndarray:
        # The model puts a space before a text, and reads its sign for a space as one.
        words = WORD.findall(" " + text.replace("▁", " ")) if text else []
        if len(self.known) > CACHED_WORDS:
            self.known = dict(self.space)
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, map(packed, self.model.encode([w[1:] for w in new], num_threads=1)), strict=True))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def parts(text: str) -> Iterator[str]:
    """Cut a text before spaces that follow a word, without that space, into parts of about ``PART_CHARS``."""
    start = 0
    while (cut := BEFORE_WORD.search(text, start + PART_CHARS)) is not None:
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """``docs`` with the ids (array of int) of each whole text, as the ``sentencepiece`` library gives them.

    No begin or end ids are added. A null or empty text has no ids, a column
    called ``out_col`` is replaced, repeated rows stay, and an empty table
    gives an empty result. ``model_file`` must be a model of merges whose
    pieces stay within a word.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for batch in slices(texts):
            found = [pieces.encode(t.as_py()) for t in batch]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(*batch.columns, strict=True):
                for n, part in enumerate(parts(text.as_py())):
                    yield pa.RecordBatch.from_pydict({"row_": pa.array([row.as_py()]), "n": pa.array([n]), "part": pa.array([part])})

    docs = docs.drop(out_col)
    giant = F.coalesce(F.length(text_col) > GIANT_CHARS, F.lit(False))
    usual = docs.filter(~giant).withColumn(out_col, ids(F.col(text_col).cast("string")))
    # All columns travel in one, so that none of them clashes with those used here.
    giants = docs.filter(giant).select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row_"))
    cuts = giants.select("row_", "text").mapInArrow(cut, "row_ long, n long, part string").repartition("row_", "n")
    joined = cuts.select("row_", F.struct("n", ids("part").alias("ids")).alias("part")).groupBy("row_").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return usual.union(giants.join(joined, "row_").select("doc.*", F.flatten("parts.ids")))


def decode_texts(encoded: DataFrame, model_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids; null or no ids give an empty text, a column called ``out_col`` is replaced."""
    ship_package(encoded.sparkSession)
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for batch in slices(batches):
            yield pa.array((pieces.decode(x.as_py() or []) for x in batch), pa.string())

    return encoded.withColumn(out_col, text(ids_col))


def encoded_and_checked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and whether decoding gives the text back (null counts as empty)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = decode_texts(encode_texts(docs.select("doc_id", "text"), model), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    return encoded_and_checked(spark.read.parquet(f"{sf_dir}/documents.parquet"))
