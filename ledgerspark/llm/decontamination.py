"""Benchmark passages inside documents: an exact, prefix-filtered containment join.

An item's words give windows of ten consecutive words (an item of fewer words is one
window). A document holds a window only if it holds the window's rarest word, so one
word per window, chosen by its frequency over all documents, is the prefix that is
joined. A match fixes where the window would lie in the document; it is dropped when
that runs over the document's ends, and the rest is compared word by word.

The index of windows goes to every task only up to `INDEX_WORDS` benchmark words. A
larger benchmark is worked off in slices of that size, each a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.rows import KEY, keyed, prepare, without
from ledgerspark.llm.words import NON_ALPHANUMERIC, Words, members, text_chunks

WINDOW = 10
INDEX_WORDS = 2_000_000

_FOUND = "doc_id long, n_words long, spans array<struct<item: string, start: long, stop: long>>"


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Per row of `documents`: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans.

    `spans` lists the word ranges (item, start, stop) that occur in an item, n_hit
    counts the words inside any of them and items_sha256 is the digest of the sorted,
    comma-joined item ids. A null text has no words; an item without words matches
    nothing; an item without an id is named by an empty string. Rows that repeat a
    doc_id or have none each get their own result.
    """
    prepare(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text")
    ).distinct()
    size = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    slices = max(1, int(np.ceil(size / (4 * index_words))))
    if slices > 1:
        rows = keyed(texts)
        texts = rows.select(F.col(KEY).alias("doc_id"), "text")
    found = []
    for k in range(slices):
        chosen = items if slices == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        index = _index(texts, chosen.toArrow(), window)
        part = texts.mapInArrow(partial(_find, index=index), _FOUND)
        found.append(part if slices == 1 else part.checkpoint())
    spans = reduce(DataFrame.union, found)
    if slices > 1:
        spans = spans.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"))
        ids = rows.select(KEY, F.col("doc_id").alias("_id"))
        spans = spans.join(ids, F.col("doc_id") == F.col(KEY)).select(F.col("_id").alias("doc_id"), "n_words", "spans")
    names = F.array_sort(F.array_distinct(F.col("spans.item")))
    ranges = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["stop"])))
    covered = F.aggregate(
        ranges,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto")),
        lambda acc, r: F.struct(
            (acc["words"] + F.greatest(r["stop"] - F.greatest(r["start"], acc["upto"]), F.lit(0))).alias("words"),
            F.greatest(acc["upto"], r["stop"]).alias("upto"),
        ),
        lambda acc: acc["words"],
    )
    return spans.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without the rows that hold a passage of the benchmark."""
    rows = keyed(documents)
    found = benchmark_overlap(rows.select(F.col(KEY).alias("doc_id"), "text"), benchmark)
    return without(rows, found.where("contaminated").select("doc_id"))


def _index(texts: DataFrame, items: pa.Table, window: int) -> dict[str, np.ndarray | list[str]]:
    """Windows of the items, each with its rarest word over all `texts` as the key."""
    words, item, position, length = [], [], [], []
    names: list[str] = []
    for batch in items.to_batches():
        for row, end, data, starts in text_chunks(batch):
            found = Words(data, starts, NON_ALPHANUMERIC)
            words.append(found.hashes())
            counts = np.diff(found.first)
            item.append(np.repeat(np.arange(end - row) + len(names), counts))
            position.append(np.arange(len(words[-1])) - np.repeat(found.first[:-1], counts))
            length.append(np.repeat(counts, counts))
            names.extend(batch.column(0)[row:end].to_pylist())
    if not sum(map(len, words)):
        return {"names": names, "keys": np.empty(0, np.uint64)}
    words, item, position, length = map(np.concatenate, (words, item, position, length))
    vocabulary, code = np.unique(words, return_inverse=True)
    seen = texts.mapInArrow(partial(_count, vocabulary=vocabulary), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in seen.collect():  # a row for each word of the slice at most
        frequency[row.code] = row.n
    begins = np.flatnonzero((position + window <= length) | (position == 0))
    size = np.minimum(length[begins], window)
    inside = np.arange(window) < size[:, None]
    at = np.minimum(begins[:, None] + np.arange(window), len(words) - 1)
    offset = np.where(inside, frequency[code[at]], np.iinfo(np.int64).max).argmin(axis=1)
    keys = words[begins + offset]
    order = np.argsort(keys, kind="stable")
    return {
        "names": names,
        "keys": keys[order],
        "offset": offset[order],
        "size": size[order],
        "item": item[begins][order],
        "words": np.where(inside, words[at], np.uint64(0))[order],
    }


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for _, _, data, starts in text_chunks(batch):
            words = Words(data, starts, NON_ALPHANUMERIC).hashes()
            total += np.bincount(np.searchsorted(vocabulary, words[members(words, vocabulary)]), minlength=len(total))
    code = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])


def _find(batches: Iterator[pa.RecordBatch], index: dict) -> Iterator[pa.RecordBatch]:
    keys = index["keys"]
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            found = Words(data, starts, NON_ALPHANUMERIC)
            counts = np.diff(found.first)
            spans = np.empty((0, 4), np.int64)
            if len(keys) and len(found.begin):
                spans = _spans(found, index)
            text, item, start, stop = spans.T
            bounds = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            names = pa.array(index["names"], pa.string()).take(pa.array(item)) if len(item) else pa.array([], pa.string())
            entries = pa.StructArray.from_arrays([names, pa.array(start), pa.array(stop)], ["item", "start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:end], pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds), entries)],
                ["doc_id", "n_words", "spans"],
            )


def _spans(found: Words, index: dict) -> np.ndarray:
    """Rows (text, item, first word, end word) of the windows in these texts, overlapping ones merged."""
    words, keys = found.hashes(), index["keys"]
    place = members(words, keys)
    low, high = np.searchsorted(keys, words[place]), np.searchsorted(keys, words[place], "right")
    kept = []
    # A frequent key can have many windows: take its places in runs, so memory stays bounded.
    runs = np.cumsum(high - low) // 500_000
    for run in np.split(np.arange(len(place)), np.flatnonzero(np.diff(runs)) + 1):
        n = high[run] - low[run]
        window = np.arange(n.sum()) + np.repeat(low[run] - np.concatenate(([0], np.cumsum(n)[:-1])), n)
        at = np.repeat(place[run], n)
        text = np.searchsorted(found.first, at, "right") - 1
        start, size = at - index["offset"][window], index["size"][window]
        fits = (start >= found.first[text]) & (start + size <= found.first[text + 1])
        for k in range(index["words"].shape[1]):
            window, text, start, size = window[fits], text[fits], start[fits], size[fits]
            fits = (k >= size) | (words[np.minimum(start + k, len(words) - 1)] == index["words"][window, k])
        window, text, start, size = window[fits], text[fits], start[fits], size[fits]
        begin = start - found.first[text]
        kept.append(np.stack([text, index["item"][window], begin, begin + size], axis=1))
    spans = np.unique(np.concatenate(kept), axis=0) if kept else np.empty((0, 4), np.int64)
    if not len(spans):
        return spans
    same = (spans[1:, :2] == spans[:-1, :2]).all(axis=1)
    new = np.concatenate(([True], ~same | (spans[1:, 2] > spans[:-1, 3])))
    first = np.flatnonzero(new)
    merged = spans[first].copy()
    merged[:, 3] = np.maximum.reduceat(spans[:, 3], first)
    return merged
