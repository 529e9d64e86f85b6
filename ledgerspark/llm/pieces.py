"""Tokenize each distinct piece of text once.

Byte-pair tokenizers never join the end of a word with the space after it, so a text
can be cut before such spaces and the pieces tokenized apart. `PieceCache` finds the
pieces of many texts at once and looks their 64-bit hashes up in a table; only pieces
not seen before are handed to the tokenizer. The cache belongs to a Python worker and
outlives a task; it is emptied when it is full, so its memory is bounded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerspark.llm.words import Spans

SLOT_BITS = 21
MOST_PIECES = 1_000_000

_PROBES = np.random.default_rng(3).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST = np.uint64(0x5851F42D4C957F2D)
_WHITE = np.array([b == 32 or 9 <= b <= 13 or 28 <= b <= 31 for b in range(256)])


def cut(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, first piece of each text): pieces start at texts and at spaces after a word.

    No cut is made after white space, nor after a character that could be white space
    outside ASCII, so a run of white space stays in one piece.
    """
    white = _WHITE[data]
    cuts = data == 32
    cuts[1:] &= ~white[:-1]
    cuts[2:] &= data[:-2] != 0xC2
    cuts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cuts[starts[:-1][starts[:-1] < len(data)]] = True
    begin = np.flatnonzero(cuts)
    return begin, np.append(begin[1:], len(data)), np.searchsorted(begin, starts)


class PieceCache:
    """Numbers pieces from 0 in the order in which they are learned.

    `learn(pieces, firsts)` gets new pieces, with a flag on those that start a text,
    and stores what it needs by their numbers; `forget()` empties that store.
    """

    def __init__(self, learn: Callable[[list[str], np.ndarray], None], forget: Callable[[], None]):
        self._learn, self._forget = learn, forget
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self._numbers = np.full(1 << SLOT_BITS, -1, np.int32)
        self._size = 0
        self._forget()

    def numbers(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of each piece, first piece of each text) of texts laid back to back."""
        if self._size > MOST_PIECES:
            self._clear()
        begin, end, first = cut(data, starts)
        keys = Spans(data).hashes(begin, end)
        heads = first[:-1][np.diff(first) > 0]
        keys[heads] ^= _FIRST
        found = self._find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, at, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[at]
            raw = data.tobytes()
            self._learn([raw[a:b].decode() for a, b in zip(begin[at], end[at])], np.isin(at, heads))
            found[missing] = self._size + back
            self._insert(new, np.arange(self._size, self._size + len(new), dtype=np.int32))
            self._size += len(new)
        return found, first

    def _find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for odd in _PROBES:
            slot = (keys[left] * odd >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            number = self._numbers[slot]
            same = self._keys[slot] == keys[left]
            out[left[same]] = number[same]
            left = left[~same & (number >= 0)]
            if not len(left):
                break
        return out

    def _insert(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Put each key into its first free slot; one that finds none is learned again later."""
        for odd in _PROBES:
            slot = (keys * odd >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            _, first = np.unique(slot, return_index=True)
            first = first[self._numbers[slot[first]] < 0]
            self._keys[slot[first]], self._numbers[slot[first]] = keys[first], numbers[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, numbers = keys[rest], numbers[rest]


def join_ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes begin[0] .. begin[0]+size[0]-1, begin[1] .. and so on, in a row."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)
