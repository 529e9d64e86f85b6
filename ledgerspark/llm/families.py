"""Exact comparison of documents inside families of candidates.

A family is a set of documents that some signature brought together. Every pair in it is
compared on the full shingle sets. A large family is dealt out as pairs of blocks; each
task returns only a spanning forest of its links, so the output never grows with the
number of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.rows import sized
from ledgerspark.llm.words import SPACES, Words, shingles, text_chunks

BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 500_000


def links_within(texts: DataFrame, families: DataFrame, percent: int, width: int) -> DataFrame:
    """Spanning links (a, b) between the documents of each family whose sets are similar enough.

    `texts` has doc_id and text, `families` the columns node (a doc_id) and family. Two sets
    of `width`-word shingles are linked when their Jaccard similarity reaches `percent`.
    """
    members = texts.join(sized(families), F.col("doc_id") == F.col("node")).select("family", "doc_id", "text").checkpoint()
    words = F.length("text") / 6
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum(words) / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (
        members.join(sizes, "family")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .where("blocks = 1 or other != block")
        .select(
            "family",
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
            "doc_id",
            "text",
        )
    )

    def linked(table: pa.Table) -> pa.Table:
        return _linked(table, percent, width)

    return dealt.groupBy("family", "left", "right").applyInArrow(linked, "a long, b long")


def _linked(table: pa.Table, percent: int, width: int) -> pa.Table:
    """Compare all documents of one task through an inverted index of their shingles."""
    batch = table.select(["doc_id", "text"]).combine_chunks().to_batches()
    values, owners, ids, sizes = [], [], [], []
    for part in batch:
        for row, end, data, starts in text_chunks(part):
            words = Words(data, starts, SPACES)
            found, bounds = shingles(words.hashes(), words.first, width)
            owners.append(np.repeat(np.arange(end - row) + len(ids), np.diff(bounds)))
            values.append(found)
            sizes.extend(np.diff(bounds))
            ids.extend(part.column(0)[row:end].to_numpy())
    ids, sizes, owners = np.array(ids, np.int64), np.array(sizes, np.int64), np.concatenate(owners)
    _, shingle, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    by_shingle = owners[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(counts)
    of_document = np.split(shingle[counts[shingle] > 1], np.cumsum(np.bincount(owners[counts[shingle] > 1], minlength=len(ids)))[:-1])
    group = np.arange(len(ids))
    for i, own in enumerate(of_document):
        length = counts[own]
        at = np.arange(length.sum()) + np.repeat(ends[own] - np.cumsum(length), length)
        common = np.bincount(by_shingle[at], minlength=len(ids))
        near = np.unique(group[(100 * common >= percent * (sizes + sizes[i] - common)) & (common > 0)])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]
    first = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(first, group, ids)
    joined = first[group] != ids
    return pa.table({"a": ids[joined], "b": first[group][joined]})
