"""Vectorized words of a text column: 64-bit word hashes straight from Arrow's string buffers.

A batch of texts is one byte array, so words are found and hashed for all texts at
once. Each byte has a random 64-bit value; a word's hash is the polynomial of its
bytes' values, taken from running sums, then mixed. Two different words share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
SPACES = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C13  # 3 mod 8, so powers differ from 1 in a low bit
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Spans:
    """Hashes of any byte ranges of `data`; equal bytes give equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        up, self._down = _power(len(data))
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[begin]) * self._down[begin]
        return mix(value + (end - begin).astype(np.uint64))


class Words:
    """The words of several texts, A-Z taken as a-z.

    `data` holds the texts' UTF-8 bytes back to back and `starts` where each text
    begins, ended by len(data); `separators` marks the bytes that no word holds.
    `first` has, per text, the index of its first word, ended by the number of words.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, separators: np.ndarray):
        first = ~separators[data]
        last = first.copy()
        first[1:] &= ~last[:-1]
        cuts = starts[:-1][starts[:-1] < len(data)]
        first[cuts] = last[cuts]
        last[:-1] &= ~last[1:] | first[1:]
        self.begin, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.begin, starts)
        self._spans = Spans(data, _BYTE_VALUES[_LOWER])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or per word's first `prefix` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.begin + prefix)
        return self._spans.hashes(self.begin, end)


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about `size` bytes of text: (first row, end row, bytes, starts).

    A null text counts as empty. A single longer text makes a run of its own, whole.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of `width` words of each text: (sorted hashes, where each text's begin).

    A text with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    out = length.astype(np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + np.where(k < length, padded[at + k], np.uint64(0))
    out = mix(out)
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[bounds[:-1][runs > 0]] = True
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def members(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Indexes of the values that are in the sorted, non-empty vocabulary."""
    marked = np.zeros(1 << 16, bool)
    marked[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(marked[(values >> np.uint64(48)).astype(np.int64)])
    at = np.minimum(np.searchsorted(vocabulary, values[maybe]), len(vocabulary) - 1)
    return maybe[vocabulary[at] == values[maybe]]
