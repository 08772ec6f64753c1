"""Token ids of a corpus in compact binary files.

Ids are compressed by an adaptive range coder. Three predictors watch the ids
go by: what followed the last two ids, what followed the last one, and how
often each id came so far. Their predictions are mixed by how well they did
in like situations, and the id is coded with the probability that the mix
gives it. Encoder and decoder learn the same from the ids before, so no
table is stored.

A file is a run of blocks and a table of its documents. Every block starts
the predictors anew and carries a checksum, so it can be read, or found
broken, on its own. Inside a block many stretches of ids are coded side by
side, which turns each step into a few array operations.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.session import ship_package, work_dir

BLOCK_IDS = 1 << 22
LANES = 8192
#: Ids that a stretch has at least: each starts without knowing any, so short ones hardly profit from repetition.
LANE_IDS = 256
FILE_IDS = 1 << 26
MAGIC = b"IDBLOCK1"
#: Of a block: ids, stretches coded side by side, size of the vocabulary, words of payload, checksum.
BLOCK = struct.Struct("<IIIII")
#: At a file's end: start of the table of documents, their number, checksum, magic.
FOOTER = struct.Struct("<QII8s")
NO_ID = -(1 << 63)
FILES = "part int, number int, path string, docs long, ids long"

U64 = np.uint64
WORD, LOW_WORD = U64(32), U64((1 << 32) - 1)
MIX_BITS, COUNT_BITS, CONTEXT_BITS = 16, 20, 20
SURE = 7


class Follower:
    """For each context the id that last followed it, and in three bits beside it how sure that is."""

    def __init__(self, contexts: int):
        self.state = np.zeros(contexts, np.int64)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at, self.now = context, self.state.take(context)
        return self.now >> 3, self.now & SURE

    def learn(self, ids: np.ndarray, hit: np.ndarray, sure: np.ndarray) -> None:
        missed = np.where(sure > 0, self.now - ((sure + 1) >> 1), ids << 3)
        self.state[self.at] = np.where(hit, self.now + (sure < SURE), missed)


class Mix:
    """What a block's ids so far say about the next id of each lane.

    An id is coded as one of three cases (as the last two ids suggest, as the
    last one suggests, neither), whose weights depend on how sure both are;
    the third goes on with the id's own frequency.
    """

    def __init__(self, lanes: int, vocabulary: int):
        self.two, self.one = Follower(1 << CONTEXT_BITS), Follower(vocabulary)
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.cases, self.seen = np.tile(np.array([2, 1, 3]), ((SURE + 1) ** 2, 1)), np.zeros(vocabulary, np.int64)
        self.new_cases, self.new_ids, self.steps = [], [], 0
        self.weigh()
        self.count()

    def weigh(self) -> None:
        if self.new_cases:
            self.cases += np.bincount(np.concatenate(self.new_cases), minlength=self.cases.size).reshape(self.cases.shape)
            self.new_cases = []
        least = 1 << (MIX_BITS - 7)
        weight = least + self.cases * ((1 << MIX_BITS) - 3 * least) // self.cases.sum(axis=1, keepdims=True)
        weight[:, 2] = (1 << MIX_BITS) - weight[:, 0] - weight[:, 1]
        self.weight = weight.astype(U64).ravel()
        self.below = (np.cumsum(weight, axis=1) - weight).astype(U64).ravel()

    def count(self) -> None:
        if self.new_ids:
            self.seen += np.bincount(np.concatenate(self.new_ids), minlength=len(self.seen))
            self.new_ids = []
        self.shares = 1 + (self.seen << COUNT_BITS) // max(1, self.seen.sum())
        start = np.cumsum(self.shares) - self.shares
        self.start, self.share, self.total = start.astype(U64), self.shares.astype(U64), U64(self.shares.sum())

    def predict(self) -> None:
        pair = ((self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 12) & ((1 << CONTEXT_BITS) - 1)
        (self.by_two, self.sure_two), (self.by_one, self.sure_one) = self.two.look(pair), self.one.look(self.last)
        self.cell = ((self.sure_two << 3) + self.sure_one) * 3

    def learn(self, ids: np.ndarray, cell: np.ndarray) -> None:
        self.two.learn(ids, self.by_two == ids, self.sure_two)
        self.one.learn(ids, self.by_one == ids, self.sure_one)
        self.new_cases.append(cell)
        self.new_ids.append(ids)
        self.before, self.last = self.last, ids
        self.steps += 1
        early = self.steps & (self.steps - 1) == 0
        if early or self.steps % 16 == 0:
            self.weigh()
        if early or self.steps % 64 == 0:
            self.count()


class Ranges:
    """The interval of each lane. It is widened by a word whenever it falls below one."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, U64), np.full(lanes, (1 << 64) - 1, U64)

    def widen(self) -> tuple[np.ndarray, np.ndarray]:
        """The lanes that were widened, and the word that each is done with."""
        lanes = np.flatnonzero(self.width <= LOW_WORD)
        low, width = self.low.take(lanes), self.width.take(lanes)
        # An interval across a word's border is cut there, so that no later sum changes a finished word.
        done = low >> WORD
        if (across := np.flatnonzero(done != ((low + width - U64(1)) >> WORD))).size:
            width[across] = (~low[across] + U64(1)) & LOW_WORD
        self.width[lanes] = width << WORD
        self.low[lanes] = low << WORD
        return lanes, done


def pack(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK_IDS`` ids below 2 ** 24."""
    lanes = min(LANES, -(-len(ids) // LANE_IDS))
    steps = -(-len(ids) // lanes)
    columns = np.ascontiguousarray(np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps).T, np.int64)
    mix, ranges = Mix(lanes, vocabulary := int(ids.max()) + 1), Ranges(lanes)
    words, used = np.zeros(lanes * (steps + 1), np.uint32), np.arange(lanes) * (steps + 1)
    for now in columns:
        mix.predict()
        two = now == mix.by_two
        neither = ~(two | (now == mix.by_one))
        cell = mix.cell + (~two).view(np.int8) + neither.view(np.int8)
        unit = ranges.width >> U64(MIX_BITS)
        ranges.low += unit * mix.below.take(cell)
        ranges.width = unit * mix.weight.take(cell)
        rest = np.flatnonzero(neither)
        left, unit = now.take(rest), ranges.width.take(rest) // mix.total
        ranges.low[rest] += unit * mix.start.take(left)
        ranges.width[rest] = unit * mix.share.take(left)
        mix.learn(now, cell)
        at, done = ranges.widen()
        place = used.take(at)
        words[place] = done
        used[at] = place + 1
    words[used] = (ranges.low + LOW_WORD) >> WORD  # the rest is read as zeros
    used += 1 - np.arange(lanes) * (steps + 1)
    payload = used.astype("<u4").tobytes() + words.reshape(lanes, -1)[np.arange(steps + 1) < used[:, None]].astype("<u4").tobytes()
    return BLOCK.pack(len(ids), lanes, vocabulary, len(payload) // 4, zlib.crc32(payload)) + payload


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if its checksum is wrong."""
    n, lanes, vocabulary, size, checksum = BLOCK.unpack_from(block)
    payload = block[BLOCK.size : BLOCK.size + 4 * size]
    if zlib.crc32(payload) != checksum:
        raise ValueError("a block of ids is damaged")
    used = np.frombuffer(payload, "<u4", lanes).astype(np.int64)
    # Two zeros end each lane: the interval's last bits, which are not stored.
    end = np.cumsum(used + 2)
    at, words = end - used - 2, np.zeros(end[-1], U64)
    stored = np.ones(end[-1], bool)
    stored[end - 1] = stored[end - 2] = False
    words[stored] = np.frombuffer(payload, "<u4", offset=4 * lanes)
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    mix, ranges = Mix(lanes, vocabulary), Ranges(lanes)
    columns, known = np.empty((-(-n // lanes), lanes), np.int64), None
    for now in columns:
        mix.predict()
        if known is not mix.shares:
            known, by_place = mix.shares, np.repeat(np.arange(vocabulary, dtype=np.int32), mix.shares)
        unit, above = ranges.width >> U64(MIX_BITS), code - ranges.low
        neither = above >= unit * mix.below.take(mix.cell + 2)
        one = above >= unit * mix.below.take(mix.cell + 1)
        cell = mix.cell + one.view(np.int8) + neither.view(np.int8)
        ranges.low += unit * mix.below.take(cell)
        ranges.width = unit * mix.weight.take(cell)
        now[:] = np.where(one, mix.by_one, mix.by_two)
        rest = np.flatnonzero(neither)
        low, unit = ranges.low.take(rest), ranges.width.take(rest) // mix.total
        left = by_place.take(((code.take(rest) - low) // unit).view(np.int64))
        now[rest] = left
        ranges.low[rest] = low + unit * mix.start.take(left)
        ranges.width[rest] = unit * mix.share.take(left)
        mix.learn(now, cell)
        widened, _ = ranges.widen()
        place = at.take(widened)
        code[widened] = (code.take(widened) << WORD) | words.take(place)
        at[widened] = place + 1
    return np.ascontiguousarray(columns.T, np.uint32).reshape(-1)[:n]


class IdFile:
    """Writes documents' ids, a block at a time."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        system, path = fs.FileSystem.from_uri(self.path)
        self.out = system.open_output_stream(path, compression=None)
        self.out.write(MAGIC)
        self.size, self.docs, self.ids, self.waiting, self.open = len(MAGIC), [], 0, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, len(ids)))
        self.waiting.append(ids)
        self.open += len(ids)
        self.ids += len(ids)
        if self.open >= BLOCK_IDS:
            self.write(BLOCK_IDS)

    def write(self, least: int) -> None:
        """Write blocks until fewer than ``least`` ids wait."""
        ids = np.concatenate([*self.waiting, np.empty(0, np.uint32)])
        while len(ids) >= least:
            block = pack(ids[:BLOCK_IDS])
            self.out.write(block)
            self.size += len(block)
            ids = ids[BLOCK_IDS:]
        self.waiting, self.open = [ids.copy()], len(ids)

    def close(self) -> tuple[str, int, int]:
        """Path, documents and ids."""
        self.write(1)
        table = zlib.compress(np.array(self.docs, "<i8").reshape(-1, 2).T.tobytes(), 1)
        self.out.write(table + FOOTER.pack(self.size, len(self.docs), zlib.crc32(table), MAGIC))
        self.out.close()
        return self.path, len(self.docs), self.ids


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids, in the order written; one block is in memory at a time."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        start, docs, checksum, magic = FOOTER.unpack(f.read_at(FOOTER.size, f.size() - FOOTER.size))
        table = f.read_at(f.size() - FOOTER.size - start, start)
        if magic != MAGIC or zlib.crc32(table) != checksum:
            raise ValueError(f"{path} has no whole table of documents")
        at, ids = len(MAGIC), np.empty(0, np.uint32)
        for doc_id, n in np.frombuffer(zlib.decompress(table), "<i8").reshape(2, docs).T.tolist():
            parts = [ids]
            while (have := sum(map(len, parts))) < n:
                size = BLOCK.size + 4 * BLOCK.unpack(f.read_at(BLOCK.size, at))[3]
                parts.append(unpack(f.read_at(size, at)))
                at += size
            ids = np.concatenate(parts) if have and len(parts) > 1 else parts[-1]
            yield None if doc_id == NO_ID else doc_id, ids[:n]
            ids = ids[n:]


class Encoder:
    """Ids of a byte-level vocabulary, as the ``tokenizers`` library gives them.

    Another library does the same five times faster. Texts that hold the name
    of a special token, or rare scripts whose letters differ between versions
    of Unicode, are left to the first.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: The same for texts without two spaces in a row, which needs no look ahead.
    SINGLE_SPACES = SPLIT.replace(r"\s+(?!\S)|\s+", r"\s")
    SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    COMMON = r"\x{0}-\x{52f}\x{1e00}-\x{1eff}\x{2000}-\x{206f}\x{20ac}"

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.slow = Tokenizer.from_str(tokenizer_json)
        special = {t.content for t in self.slow.get_added_tokens_decoder().values()}
        # The sign that the vocabulary writes for each byte: printable ones stand for themselves.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        pieces = {bytes(map(byte.get, p)): i for p, i in self.slow.get_vocab().items() if p not in special}
        self.fast, self.faster = (tiktoken.Encoding("bytes", pat_str=p, mergeable_ranks=pieces, special_tokens={}) for p in (self.SPLIT, self.SINGLE_SPACES))
        self.rare = "|".join([f"[^{self.COMMON}]", *map(re.escape, special)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null has none."""
        checks = (pc.match_substring_regex(texts, r) for r in (self.rare, self.SPACE * 2))
        for text, rare, double in zip(texts, *checks, strict=True):
            if rare.as_py():
                yield np.array(self.slow.encode_batch_fast([text.as_py()], add_special_tokens=False)[0].ids, np.uint32)
            else:
                yield (self.fast if double.as_py() else self.faster).encode_to_numpy(text.as_py() or "").astype(np.uint32)


@lru_cache(1)
def encoder(tokenizer_json: str) -> Encoder:
    """Built once for all tasks of a worker."""
    return Encoder(tokenizer_json)


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write their ids in ascending order of ``id_col``; returns the list of files (``FILES``).

    ``folder`` is a URI that all executors reach. Ids are those that the
    ``tokenizers`` library gives for the JSON ``tokenizer_file``, without
    added special tokens, followed by ``end_id`` if given. A null text is
    empty. Rows without an id come first, rows that repeat one stay together
    in an order given by their texts, other columns are ignored, and an empty
    table gives no files. Only listed files count: a lost or repeated task
    may leave others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = np.array([] if end_id is None else [end_id], np.uint32)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The text's hash spreads rows that share an id.
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order, "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), encoder(shared.value).encode(batch.column(1)), strict=True):
                file = file or IdFile(folder)
                file.add(doc_id.as_py(), np.concatenate([ids, end]))
                if file.ids >= FILE_IDS:
                    done.append(file.close())
                    file = None
        if file:
            done.append(file.close())
        part = TaskContext.get().partitionId()
        table = [(part, i, *f) for i, f in enumerate(done)]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "number", "path", "docs", "ids"), row, strict=True)) for row in table], FILE_SCHEMA)

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


FILE_SCHEMA = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("ids", pa.int64())])


def read_ids(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits each) of all documents in ``files``."""
    ship_package(files.sparkSession)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, docs, size = row["start"], [], 0
                for doc_id, ids in read_file(row["path"]):
                    docs.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size >= BLOCK_IDS:
                        yield _documents(docs)
                        docs, size = [], 0
                yield _documents(docs)

    # A task for each file: by the size of this list alone, Spark would read all files in one.
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(docs: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in docs], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def document_ids(spark: SparkSession, sf_dir: str, end_id: int = 2) -> DataFrame:
    """Write the ids of every document to files and list each document's place in them as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "ids"), tokenizer, end_id)
    crc = F.crc32("ids").cast("long").alias("ids_crc32")
    return read_ids(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), crc)
