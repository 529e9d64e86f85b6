"""Mixing sources to target shares by Sainte-Laguë apportionment.

Sources get target sizes in words. The targets are handed out as blocks of equal size:
each next block goes to the source with the highest quotient target / (2 * blocks + 1).
A source's blocks are apportioned to its shards in the same way, by the shards' sizes,
which gives every shard an integer quota. Inside a shard the documents stand in a
seeded random order and are cut into blocks; the quota takes the leading blocks, and
begins again from the first when it asks for more than the shard holds.

So every document of a shard is taken equally often, but for one cut-off point, and a
source's words miss its target by little more than half a block.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ranking import with_position
from ledgerspark.llm.rows import KEY, keyed, prepare, sized

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_ROWS = 5000


def apportion(weights: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Laguë: give `blocks` one by one to the highest weight / (2 * given + 1), ties to the earlier.

    The bulk follows from a common divisor; only the last few blocks are given singly.
    """
    weights = np.asarray(weights, np.float64)
    given = np.zeros(len(weights), np.int64)
    if blocks <= 0 or not weights.sum():
        return given
    # With this divisor, rounding hands out at most `blocks`, and exactly the first ones of the sequence.
    low, high = weights.sum() / blocks / 2, weights.sum() * 4
    for _ in range(100):
        middle = (low + high) / 2
        if np.floor(weights / middle + 0.5).sum() > blocks:
            low = middle
        else:
            high = middle
    given = np.floor(weights / high + 0.5).astype(np.int64)
    heap = [(-w / (2 * n + 1), k) for k, (w, n) in enumerate(zip(weights.tolist(), given.tolist())) if w > 0]
    heapq.heapify(heap)
    for _ in range(blocks - int(given.sum())):
        _, k = heap[0]
        given[k] += 1
        heapq.heapreplace(heap, (-weights[k] / (2 * given[k] + 1), k))
    return given


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of `documents`.

    size counts a text's words and taken the words that the mix takes of it, repeats
    counted; together the sources keep the corpus' size. Sources take the `weights` in
    turn, in code point order with the null source last. A text that is null or blank
    has no words and none are taken. Rows that repeat a doc_id are taken one by one.
    """
    return _mixed(documents, [], weights, most_repeats, seed)


def _mixed(documents: DataFrame, keys: list[str], weights: tuple[float, ...], most_repeats: int, seed: int) -> DataFrame:
    """The result of `mix_sources` with the columns `keys` of `documents` before it."""
    prepare(documents.sparkSession)
    rows = documents.select(
        *keys,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    shares = _shares(rows, weights, most_repeats)
    shards = F.ceil(F.col("documents") / SHARD_ROWS).cast("int")
    dealt = rows.join(sized(shares), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), shards).cast("int")
    )
    sums = dealt.groupBy("name", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    quotas = sums.groupBy("name").applyInPandas(_quotas, "name string, shard int, words long, quota long")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", *keys)
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.drop("name", "blocks", "documents").withColumn("before", before).alias("d")
    limit = F.least(F.col("quota") * BLOCK_WORDS, F.col("words") * most_repeats)
    rest = F.greatest(F.lit(0), F.least("size", F.pmod(limit, F.greatest("words", F.lit(1))) - F.col("before")))
    taken = F.floor(limit / F.greatest("words", F.lit(1))) * F.col("size") + rest
    matching = F.col("source").eqNullSafe(F.col("name")) & (F.col("d.shard") == F.col("q.shard"))
    return placed.join(quotas.alias("q"), matching).select(
        *keys, "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def _shares(rows: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Per source its size, documents, target and number of blocks.

    Blocks are rounded from the targets with the block size as divisor, which is the
    apportionment by highest quotients for as many blocks as come out in all.
    """
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    placed = with_position(sums, [F.col("source").isNull(), F.col("source")], name="_at")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_at") - 1) % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * most_repeats).cast("double").alias("most")
    sources = placed.select(F.col("source").alias("name"), "source_size", "documents", weight.alias("weight"), most).checkpoint()
    target = F.least(F.col("weight") * _level(sources), "most")
    return sources.select("name", "source_size", "documents", target.alias("target")).withColumn(
        "blocks", F.floor(F.col("target") / BLOCK_WORDS + 0.5)
    )


def _level(sources: DataFrame) -> float:
    """The words per unit of weight at which all targets together keep the corpus' size.

    Sources that reach their `most` leave the rest to the others, which lifts the level and
    may fill more sources, until it stays.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level > F.col("most")
        row = sources.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("most"))).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        risen = ((row.words or 0) - (row.given or 0)) / row.open if row.open else level
        if risen <= level:
            return level
        level = risen


def _quotas(shards: pd.DataFrame) -> pd.DataFrame:
    shards = shards.sort_values("shard")
    shards["quota"] = apportion(shards["words"].to_numpy(), int(shards["blocks"].iloc[0]))
    return shards[["name", "shard", "words", "quota"]]


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself, with the columns of `documents`: a whole row for each time a text is taken.

    Where the mix would take a part of a text, the text is taken whole if that part is at
    least half of it, else left. Documents of which nothing is taken are left out.
    """
    rows = keyed(documents)
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    found = _mixed(rows, [KEY], WEIGHTS, MOST_REPEATS, 0).select(F.col(KEY).alias("_taken_row"), times.alias("_times")).where("_times > 0")
    taken = rows.join(sized(found), F.col(KEY) == F.col("_taken_row"))
    return taken.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(documents.columns)
