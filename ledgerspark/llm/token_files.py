"""Token ids of a corpus as compact files, and reading them back.

Every document's ids, closed by an end id, are stored in ascending doc_id order. A
file set is a Parquet dataset of blocks, so it lives on any store Spark can write and
a lost task's blocks are simply written again. A block holds about a million ids:

- `ranks`: the block's distinct ids, most frequent first; an id is stored as its rank.
- `control`: two bits for each rank, its number of bytes less one, four to a byte.
- `data`: the ranks' bytes, low byte first. The 256 most frequent ids take one byte.
- `doc_ids` and `lengths`: the documents of the block, in order.
- `part`, `block` and `before`: the block's place, and the ids in its part before it.

Decoding looks the control bytes up in a table of lengths and gathers whole arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.pieces import PieceCache, join_ranges
from ledgerspark.llm.rows import prepare
from ledgerspark.llm.words import text_chunks

BLOCK_IDS = 1 << 20

_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_BLOCK = (
    "part int, block int, before long, doc_ids array<long>, lengths array<long>, "
    "ranks binary, control binary, data binary"
)
_encoders: dict[int, Encoder] = {}


def write_token_files(documents: DataFrame, tokenizer: bytes, end_id: int, path: str) -> None:
    """Encode `documents` (doc_id, text) and write their ids to the new folder `path`.

    `tokenizer` is the content of a byte-level BPE tokenizer's JSON file; special
    strings inside texts are treated as the tokenizer treats them by default. A null
    text counts as empty and gives the end id alone. Rows without a doc_id come
    first; rows that repeat one lie together, ordered by their texts.
    """
    prepare(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), _BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32, ids."""
    prepare(spark)
    blocks = spark.read.schema(_BLOCK).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n"))  # a row for each written part
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("offset"))
    return placed.select("before", "doc_ids", "lengths", "ranks", "control", "data").mapInArrow(
        _decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of non-negative ids of a vocabulary."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[ids]
    extra = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        extra[: len(values)] += values > most
    control = np.bitwise_or.reduce(extra.reshape(-1, 4) << _SHIFTS, axis=1)
    four = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = four[np.arange(4) <= extra[: len(values), None]]
    return order.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` ids of a block, as unsigned 32-bit integers."""
    size = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(size) - size
    stored = np.frombuffer(data, np.uint8)
    values = stored[start].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > k)
        values[longer] |= stored[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranks, "<u4")[values]


class Encoder:
    """Ids of texts under a byte-level BPE tokenizer, each distinct piece encoded once."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer.decode())
        self._model = self._tokenizer.model
        self._marks = {m: self._tokenizer.encode(m, add_special_tokens=False).ids for m in ".,;:!?"}
        # The model spells each byte as a printable character: these keep their own, the others follow from 256 on.
        own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self._letters = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in own)}
        self._cache = PieceCache(self._learn, self._forget)

    def _forget(self) -> None:
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str], firsts: np.ndarray) -> None:
        found = [self._word(p) for p in pieces]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(rest, self._tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self._ends[-1] + np.cumsum(sizes)
        if ends[-1] > len(self._ids):
            self._ids = np.resize(self._ids, 2 * ends[-1])
        self._ids[self._ends[-1] : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        self._ends = np.concatenate((self._ends, ends))

    def _word(self, piece: str) -> list[int] | None:
        """Ids of a space, letters and perhaps one mark: the tokenizer splits such a piece only before the mark."""
        mark = self._marks.get(piece[-1])
        word = piece[:-1] if mark else piece
        if word[:1] != " " or not word[1:].isalpha():
            return None
        spelled = self._letters[32] + word[1:] if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        ids = [t.id for t in self._model.tokenize(spelled)]
        return ids + mark if mark else ids

    def encode(self, data: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, each text closed by `end_id`; number of ids of each)."""
        numbers, first = self._cache.numbers(data, starts)
        size = self._ends[numbers + 1] - self._ends[numbers]
        upto = np.concatenate(([0], np.cumsum(size)))[first]
        lengths = np.diff(upto) + 1
        ids = np.full(lengths.sum(), end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(lengths) - 1] = False
        ids[inside] = self._ids[join_ranges(self._ends[numbers], size)]
        return ids, lengths


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    key = zlib.crc32(tokenizer)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer)
    part = TaskContext.get().partitionId()
    ids, lengths, docs, held, block, before = [], [], [], 0, 0, 0

    def flush() -> pa.RecordBatch:
        row = {"part": part, "block": block, "before": before}
        row |= {"doc_ids": [d for x in docs for d in x.to_pylist()], "lengths": np.concatenate(lengths).tolist()}
        row |= dict(zip(("ranks", "control", "data"), encode_block(np.concatenate(ids))))
        return pa.RecordBatch.from_pylist([row], _SCHEMA)

    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            own, n = _encoders[key].encode(data, starts, end_id)
            ids.append(own)
            lengths.append(n)
            docs.append(batch.column(0)[row:end])
            held += len(own)
            if held >= BLOCK_IDS:
                yield flush()
                before, block = before + held, block + 1
                ids, lengths, docs, held = [], [], [], 0
    if held:
        yield flush()


_SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("lengths", pa.list_(pa.int64())), ("ranks", pa.binary()), ("control", pa.binary()), ("data", pa.binary())]
)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            before, docs, lengths, ranks, control, data = (batch.column(k)[row] for k in range(6))
            lengths = lengths.values.to_numpy()
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            ids = decode_block(ranks.as_py(), control.as_py(), data.as_py(), bounds[-1])
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            arrays = [docs.values, pa.array(before.as_py() + bounds[:-1]), pa.array(lengths), pa.array(sums, pa.int64())]
            arrays.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
