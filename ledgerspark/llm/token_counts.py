"""Token counts of texts under a sentencepiece BPE model, without producing tokens.

A piece of text starts as one symbol for each character. The adjacent pair whose join
ranks best in the vocabulary is merged again and again; a heap holds the candidate
pairs and a linked list the symbols, so a piece of n characters takes O(n log n). Each
merge takes one symbol away: the count is the initial symbols less the merges, where
a character outside the vocabulary counts once for each of its bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.pieces import PieceCache
from ledgerspark.llm.rows import prepare
from ledgerspark.llm.words import text_chunks

SPACE = "▁"
_counters: dict[int, Counter] = {}


def token_counts(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per row of `documents`: doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens).

    `model` is the content of a sentencepiece BPE model with byte fallback. No begin
    or end tokens are counted. A null or empty text has no bytes and no tokens.
    """
    prepare(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = texts.mapInArrow(partial(_count, model=model), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def merged_length(text: str, ranks: dict[str, int]) -> int:
    """Number of tokens of `text`, in which spaces are already replaced."""
    n = len(text)
    symbols = list(text)
    count = n + sum(len(c.encode()) - 1 for c in symbols if c not in ranks)
    heap = [(rank, i, i + 1, pair) for i in range(n - 1) if (rank := ranks.get(pair := text[i : i + 2])) is not None]
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        _, left, right, pair = heappop(heap)
        # A pair is stale once either symbol was merged: then the two no longer spell it.
        if symbols[left] is None or symbols[right] is None or after[left] != right or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, None
        count -= 1
        after[left] = far = after[right]
        if far < n:
            before[far] = left
            if (rank := ranks.get(wider := pair + symbols[far])) is not None:
                heappush(heap, (rank, left, far, wider))
        if (near := before[left]) >= 0 and (rank := ranks.get(wider := symbols[near] + pair)) is not None:
            heappush(heap, (rank, near, left, wider))
    return count


class Counter:
    """Token counts of texts, each distinct piece merged once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        special = (m.is_control, m.is_unknown, m.is_unused, m.is_byte)
        scores = {m.id_to_piece(i): m.get_score(i) for i in range(m.get_piece_size()) if not any(f(i) for f in special)}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: order[score] for piece, score in scores.items()}
        self._cache = PieceCache(self._learn, self._forget)

    def _forget(self) -> None:
        self._counts = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str], firsts: np.ndarray) -> None:
        # The model puts one space before each text.
        new = [merged_length((" " * first + p).replace(" ", SPACE), self._ranks) for p, first in zip(pieces, firsts.tolist())]
        self._counts = np.concatenate((self._counts, new))

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        numbers, first = self._cache.numbers(data, starts)
        return np.diff(np.concatenate(([0], np.cumsum(self._counts[numbers])))[first])


def _count(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    key = zlib.crc32(model)
    if key not in _counters:
        _counters[key] = Counter(model)
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            arrays = [batch.column(0)[row:end], pa.array(np.diff(starts)), pa.array(_counters[key].count(data, starts).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_tokens"])
