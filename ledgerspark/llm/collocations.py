"""Phrases whose words keep company, mined from a prefix-free parse of the corpus.

Texts are cut into chunks after each word whose hash is a multiple of a fixed number. So
equal passages are cut alike wherever they stand, and the distinct chunks with their
frequencies are a dictionary of the corpus: a passage that a thousand documents repeat is
counted once, with its weight. A chunk goes on for three
words into its successor, but only phrases that start in its own words count for it; so
each occurrence counts once.

Phrases never cross punctuation. They are counted over the dictionary in four passes: words,
pairs of frequent words, longer phrases made of frequent pairs, all of these by their
hashes, and at last the texts of what was found frequent. What is frequent is handed on as
a bitmap of hashes of fixed size. A hash that meets another by chance costs some needless
counting and changes no result, since phrases are at last counted by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.rows import prepare, short_shuffles
from ledgerspark.llm.words import CHUNK_BYTES, Words, mix, text_chunks
from ledgerspark.session import work_dir

LONGEST = 4
LEAST_COUNT = 30
LISTED = 2000
CUT_EVERY = 32  # on average, in words
BITS = 1 << 28
HASH_BITS = 40  # what a count by hash keeps of it; short keys make small shuffles
PENDING = 2_000_000
RUN_BYTES = 4 * CHUNK_BYTES

_BREAKS = np.array([b in b".,;:!?\n\x0b\x0c\r" for b in range(256)])
_SEPARATORS = _BREAKS | np.array([b in b" \t" for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def collocations(documents: DataFrame, listed: int = LISTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of two to four words of each language.

    a counts a phrase, l and r the two parts it is weakest held together by, and n all words
    of the language. The score is the Dice coefficient a / (l + r), times two million and
    rounded down. A phrase occurs at least LEAST_COUNT times and is left out if four fifths
    of its occurrences lie in one longer phrase. Equal scores stand by falling a, then by
    the phrase's bytes. Rows without a language belong to `und`; a null text has no words.
    """
    spark = documents.sparkSession
    prepare(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    with short_shuffles(spark):
        single, phrases = _counted(texts)
    counts = phrases.union(single.select("lang", "phrase", "n"))
    words = F.split("phrase", " ")
    size = F.size("words")
    cut = phrases.withColumn("words", words).withColumn("first", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.select(
        "lang", "phrase", F.col("n").alias("a"), "first",
        F.array_join(F.slice("words", F.lit(1), F.col("first")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("first") + 1, size), " ").alias("right"),
    )
    for part, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "first", "l", "r")).alias("cut"))

    inner = phrases.withColumn("words", words).where(size > 2).select("lang", "n", F.explode(_inner_phrases(F.col("words"))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    held = F.col("longer") * F.lit(5).cast("decimal(20,0)") >= F.col("a") * F.lit(4).cast("decimal(20,0)")
    total = single.where("phrase = ''").select("lang", F.col("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(longer, ["lang", "phrase"], "left")
        .where(~F.coalesce(held, F.lit(False)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= listed)
        .join(F.broadcast(total), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _counted(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, hash, n) of the frequent words and (lang, phrase, n) of the frequent phrases, both stored."""
    folder = work_dir(texts.sparkSession, "phrases")
    chunks = texts.mapInArrow(_chunks, "lang string, text string").groupBy("lang", "text").agg(F.count("*").alias("n"))
    chunks.write.option("compression", "zstd").parquet(folder)
    chunks = texts.sparkSession.read.parquet(folder)

    def made_of(sizes: tuple[int, ...], part: int, known: np.ndarray) -> np.ndarray:
        found = chunks.mapInArrow(partial(_hashed, sizes=sizes, part=part, known=known), "hash long, n long")
        return _bitmap(_summed(found, "hash"))

    single = _summed(chunks.mapInArrow(_words, "lang string, phrase string, hash long, n long"), "lang", "phrase", "hash").checkpoint()
    pairs = made_of((2,), 1, _bitmap(single))
    known = pairs | made_of(tuple(range(3, LONGEST + 1)), 2, pairs)
    found = chunks.mapInArrow(partial(_phrases, known=known), "lang string, phrase string, n long")
    return single, _summed(found, "lang", "phrase").checkpoint()


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _inner_phrases(words: Column) -> Column:
    """All phrases of two words or more that lie inside a longer one."""
    size = F.size(words)
    spans = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda k: F.array_join(F.slice(words, k, n), " ")),
    )
    return F.array_distinct(F.flatten(spans))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of BITS bits in which the bit of each hash is set; 32 MB, whatever the number of hashes."""
    bit = F.pmod("hash", F.lit(BITS)) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    found = blocks.toArrow()
    for block, bits in zip(found.column(0).to_pylist(), found.column(1)):
        part = np.frombuffer(bits.as_buffer(), np.uint8)
        out[(block - 1) * 4096 : (block - 1) * 4096 + len(part)] = part
    return out


def _in(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _combined(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of each distinct key's first occurrence, sum of n)."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.flatnonzero(new)
    return order[at], np.add.reduceat(n[order], at) if len(at) else n[:0]


def _slices(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts at these byte ranges, which may overlap."""
    offsets = np.concatenate(([0], np.cumsum(end - begin)))
    at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _cuts(hashes: np.ndarray) -> np.ndarray:
    return hashes % np.uint64(CUT_EVERY) == 0


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of every text: lower-case words, each with a space after it, or a line end before punctuation."""
    for batch in batches:
        for row, _, data, starts in text_chunks(batch):
            words = Words(data, starts, _SEPARATORS)
            if not len(words.begin):
                continue
            new = np.zeros(len(words.begin), bool)
            new[1:] = _cuts(words.hashes())[:-1]
            new[words.first[:-1][np.diff(words.first) > 0]] = True
            first = np.flatnonzero(new)
            text = np.searchsorted(words.first, first, "right") - 1
            end = np.minimum(np.append(first[1:], len(new)) + LONGEST - 1, words.first[text + 1])
            plain, offsets = _spaced(data, words)
            columns = [batch.column(0).take(pa.array(text + row)), _slices(plain, offsets[first], offsets[end])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "text"])


def _spaced(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in lower case, each with one byte after it that tells whether punctuation follows, and where each begins."""
    length = words.end - words.begin
    offsets = np.concatenate(([0], np.cumsum(length + 1)))
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))
    broken = breaks[np.append(words.begin[1:], len(data))] != breaks[words.end]
    plain = np.empty(offsets[-1], np.uint8)
    plain[offsets[1:] - 1] = np.where(broken, 10, 32)
    inside = np.ones(offsets[-1], bool)
    inside[offsets[1:] - 1] = False
    plain[inside] = _LOWER[data[~_SEPARATORS[data]]]
    return plain, offsets


class _Run(NamedTuple):
    """Some rows of the dictionary."""

    langs: pa.DictionaryArray
    data: np.ndarray
    words: Words
    hashes: np.ndarray  # per word, other ones in each language
    row: np.ndarray  # of each word
    near: np.ndarray  # whether a word and the next one stand together
    own: np.ndarray  # whether a word belongs to its chunk and not to the next
    weight: np.ndarray  # how often a word's chunk occurs


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    def gathered() -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size > RUN_BYTES:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, size = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    for batch in gathered():
        for start, end, data, starts in text_chunks(batch, size=RUN_BYTES):
            words = Words(data, starts, _SEPARATORS)
            hashes = words.hashes()
            row = np.repeat(np.arange(end - start), np.diff(words.first))
            cuts = np.concatenate(([0], np.cumsum(_cuts(hashes))))
            own = cuts[:-1] == cuts[words.first[row]]
            near = (row[:-1] == row[1:]) & (data[words.end[:-1]] == 32)
            langs = batch.column(0).slice(start, end - start).dictionary_encode()
            salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()], np.uint64)
            hashes = mix(hashes ^ salts[langs.indices.to_numpy()][row]) >> np.uint64(64 - HASH_BITS)
            yield _Run(langs, data, words, hashes, row, near, own, batch.column(2).slice(start, end - start).to_numpy()[row])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted words, and under the empty word all words of a language."""
    for run in _dictionary(batches):
        at = np.flatnonzero(run.own)
        first, n = _combined(run.hashes[at], run.weight[at])
        at = at[first]
        totals = np.bincount(run.langs.indices.to_numpy()[run.row[run.own]], run.weight[run.own], minlength=len(run.langs.dictionary))
        none = np.zeros(len(totals), np.int64)
        columns = [
            pa.concat_arrays([run.langs.take(pa.array(run.row[at])).dictionary_decode(), run.langs.dictionary]),
            _slices(run.data, np.concatenate([run.words.begin[at], none]), np.concatenate([run.words.end[at], none])),
            pa.array(np.concatenate([run.hashes[at].view(np.int64), none])),
            pa.array(np.concatenate([n, totals.astype(np.int64)])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash", "n"])


def _keys(run: _Run, size: int) -> np.ndarray:
    """A hash for each `size` neighbouring words, by their first."""
    key = run.hashes
    for k in range(1, size):
        key = mix(key[:-1] * np.uint64(3) + run.hashes[k:]) >> np.uint64(64 - HASH_BITS)
    return key


def _made_of(run: _Run, size: int, part: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each phrase of `size` words in which every `part` neighbours are in `known`."""
    count = max(len(run.hashes) - size + 1, 0)
    fits = run.own[:count].copy()
    for k in range(size - 1):
        fits &= run.near[k : k + count]
    parts = _in(_keys(run, part), known)
    for k in range(size - part + 1):
        fits &= parts[k : k + count]
    at = np.flatnonzero(fits)
    return at, _keys(run, size)[at]


def _hashed(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], part: int, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Weighted hashes of the phrases of these sizes that are made of known parts."""

    def summed() -> pa.RecordBatch:
        keys, n = np.concatenate(waiting[0]), np.concatenate(waiting[1])
        first, n = _combined(keys, n)
        return pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(n)], ["hash", "n"])

    waiting: tuple[list, list] = ([], [])
    for run in _dictionary(batches):
        for size in sizes:
            at, keys = _made_of(run, size, part, known)
            waiting[0].append(keys)
            waiting[1].append(run.weight[at])
        if sum(map(len, waiting[0])) > PENDING:
            yield summed()
            waiting = ([], [])
    if waiting[0]:
        yield summed()


def _phrases(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Weighted texts of the known phrases of two words or more."""
    for run in _dictionary(batches):
        for size in range(2, LONGEST + 1):
            at, keys = _made_of(run, size, size, known)
            first, n = _combined(keys, run.weight[at])
            at = at[first]
            texts = _slices(run.data, run.words.begin[at], run.words.end[at + size - 1])
            yield pa.RecordBatch.from_arrays([run.langs.take(pa.array(run.row[at])).dictionary_decode(), texts, pa.array(n)], ["lang", "phrase", "n"])
