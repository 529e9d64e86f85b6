"""Near-duplicate documents by min-max hashing.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; groups are the connected components of these links.

1. One pass over the texts takes each document's shingle set, a 128-bit fingerprint
   of it and its band keys. Each permutation of the hashes gives two signature
   values, the minimum and the maximum, so 180 permutations fill 60 bands of 6
   values. A pair at the threshold shares no band with a chance of 8 in a million.
2. Documents with equal sets collapse to the one with the smallest id.
3. Documents that share a band, directly or through others, form a family.
4. Inside a family every pair is compared on the full sets. A large family is dealt
   out as pairs of blocks; each task returns only a spanning forest of its links, so
   the output never grows with the number of pairs.

Text travels only for the few documents that are in a family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.families import links_within
from ledgerspark.llm.rows import KEY, keyed, prepare, without
from ledgerspark.llm.words import SPACES, Words, mix, shingles, text_chunks
from ledgerspark.operators.components import components

WIDTH = 5
BANDS = 60
BAND_VALUES = 6
PERCENT = 75

_PERMUTATIONS = np.random.default_rng(7).integers(0, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents`.

    component_id is the smallest id of the row's group and kept is true on that row.
    A null or blank text has no shingles and stands alone. Rows without an id are
    compared with nothing: their component_id is null and they are kept. Rows that
    repeat an id count as one document holding the links of each.
    """
    spark = documents.sparkSession
    prepare(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketch = texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, low long, high long, bands array<long>"
    ).checkpoint()
    known = sketch.where("doc_id is not null and n_shingles > 0")
    sets = known.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("twin"))
    twins = known.select("doc_id", "n_shingles", "low", "high").join(sets, ["n_shingles", "low", "high"]).select("doc_id", "twin")
    twins = twins.checkpoint()

    first_of_each = twins.where("doc_id = twin").select("doc_id").distinct()
    keys = known.join(first_of_each, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    nearest = keys.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = keys.join(nearest, "band").where("doc_id != first").select("doc_id", "first")
    families = components(shared).withColumnRenamed("component", "family")
    links = links_within(texts, families, PERCENT, WIDTH)

    groups = components(twins.union(links))
    return (
        sketch.select("doc_id", "n_shingles")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """`documents` without the near copies: of each group one row with the smallest doc_id stays.

    Rows that repeat an id or have none are compared like all others.
    """
    rows = keyed(documents)
    groups = near_duplicates(rows, KEY).select(F.col("doc_id").alias("_member"), "component_id").checkpoint()
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    members = groups.join(several, "component_id")
    ids = rows.select(KEY, F.col("doc_id").cast("long").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    members = members.join(ids, F.col("_member") == F.col(KEY)).select("component_id", KEY, order.alias("order")).checkpoint()
    first = members.groupBy("component_id").agg(F.min("order").alias("first"))
    return without(rows, members.join(first, "component_id").where(F.col(KEY) != F.col(f"first.{KEY}")).select(KEY))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            words = Words(data, starts, SPACES)
            values, bounds = shingles(words.hashes(), words.first, WIDTH)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            low, high = np.zeros((2, len(sizes)), np.uint64)
            keys = np.zeros((len(filled), BANDS), np.uint64)
            if len(filled):
                at = bounds[:-1][filled]
                low[filled] = np.add.reduceat(values, at)
                high[filled] = np.add.reduceat(mix(values), at)
                for k, odd in enumerate(_PERMUTATIONS):
                    permuted = values * odd
                    band = k * 2 // BAND_VALUES
                    for part in (np.minimum, np.maximum):
                        keys[:, band] = mix(keys[:, band] ^ part.reduceat(permuted, at)) + np.uint64(band)
            lists = np.zeros(len(sizes) + 1, np.int32)
            np.cumsum((sizes > 0) * BANDS, out=lists[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[row:end],
                    pa.array(sizes),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "low", "high", "bands"],
            )
