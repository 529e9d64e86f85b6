"""Toxicity as a severity grade, by cumulative-link ordinal regression.

Features are a text's words and their first 4, 5 and 6 bytes, so inflected or unseen
forms of a known stem count too. The fit keeps those that labelled toxic documents hold
far more often than others; near copies in the sample count once, else the plain words
of a much-copied toxic text would look toxic. Labels only say whether a document is
toxic; its grade among the toxic ones follows from how many different such features it
holds. One weight vector is shared by all thresholds between grades, and the score is
the expected grade.

Features are counted on executors, so the driver's memory does not grow with the texts:
it gets three hashes of each text in the sample, the chosen features and who holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.labels import labelled_sample
from ledgerspark.llm.rows import KEY, keyed, prepare, without
from ledgerspark.llm.words import NON_ALPHANUMERIC, Words, members, shingles, text_chunks

SAMPLE_ROWS = 8000
GRADES = 4
MOST_FEATURES = 4096
LEAST_Z = 5.0
PREFIXES = (None, 4, 5, 6)


class Model(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id") -> DataFrame:
    """(doc_id, severity, toxic) for every row of `documents`.

    severity is the expected grade from 0 to 3; toxic says that a grade above 0 is more
    likely than grade 0. A text that is null or has no words gets the lowest severity.
    Without both toxic and other labels nothing can be learned: severity is then 0.
    The model is fitted on at most `sample_rows` labelled documents. The result's doc_id
    is taken from `id_column`; labels always belong to a doc_id.
    """
    prepare(documents.sparkSession)
    sample = labelled_sample(documents, labels, "toxic", sample_rows, distinct=True).select("doc_id", "text", "label")
    model = fit(sample.mapInArrow(_features, "label int, copies array<long>, features array<long>"))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_score, model=model), "doc_id long, severity double, toxic boolean")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`documents` without the toxic rows."""
    rows = keyed(documents)
    return without(rows, toxicity(rows, labels, id_column=KEY).where("toxic").select("doc_id"))


def _hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, Words]:
    words = Words(data, starts, NON_ALPHANUMERIC)
    return np.stack([words.hashes(p) + np.uint64(p or 0) for p in PREFIXES]), words


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            hashes, words = _hashes(data, starts)
            runs, bounds = shingles(words.hashes(), words.first, 5)
            own = [np.unique(hashes[:, a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
            copies = [runs[a : min(b, a + 3)].view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch.column(2)[row:end], pa.array(copies, pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "copies", "features"])


def fit(sample: DataFrame) -> Model:
    """Choose features and fit weights and thresholds to (label, copies, features) rows."""
    spark = sample.sparkSession
    rows = sample.checkpoint().withColumn(KEY, F.monotonically_increasing_id())
    kept = _without_copies(rows.select(KEY, "label", "copies").toArrow().sort_by(KEY))
    keys, labels = (kept.column(name).to_numpy() for name in (KEY, "label"))
    none = Model(np.empty(0, np.uint64), np.empty(0), np.full(GRADES - 1, np.inf))
    toxic = int(labels.sum())
    if not 0 < toxic < len(labels):
        return none
    rows = rows.join(F.broadcast(spark.createDataFrame(kept.select([KEY]))), KEY)
    features = rows.select(KEY, "label", F.explode("features").alias("feature"))
    chosen = _telling(features, toxic, len(labels)).toArrow()
    vocabulary = np.sort(chosen.column("feature").to_numpy().view(np.uint64))
    if not len(vocabulary):
        return none
    held = features.join(F.broadcast(spark.createDataFrame(chosen)), "feature").select(KEY, "feature").toArrow()
    row = np.searchsorted(keys, held.column(KEY).to_numpy())
    column = np.searchsorted(vocabulary, held.column("feature").to_numpy().view(np.uint64))
    found = np.bincount(row, minlength=len(keys))
    cuts = np.quantile(found[labels == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = labels * (1 + (found[:, None] > cuts).sum(axis=1))
    weights, thresholds = _ordinal(row, column, grades, len(vocabulary))
    return Model(vocabulary, weights, thresholds)


def _without_copies(rows: pa.Table) -> pa.Table:
    """The rows that share none of their `copies` hashes with an earlier row."""
    seen: set[int] = set()
    first = []
    for copies in rows.column("copies").to_pylist():
        first.append(seen.isdisjoint(copies))
        seen.update(copies)
    return rows.filter(pa.array(first, pa.bool_()))


def _telling(features: DataFrame, toxic: int, texts: int) -> DataFrame:
    """The features that toxic texts hold far more often than others, MOST_FEATURES at most."""
    share = toxic / texts
    total, hits = F.col("total"), F.col("hits")
    z = (hits - total * share) / F.sqrt(total * share * (1 - share))
    least = min(LEAST_Z, 0.6 * (toxic / share) ** 0.5)
    counts = features.groupBy("feature").agg(F.count("*").alias("total"), F.sum("label").alias("hits"))
    telling = counts.where((z >= least) & (hits >= 3) & (hits >= 0.9 * total))
    return telling.orderBy(z.desc(), F.col("feature") < 0, "feature").limit(MOST_FEATURES).select("feature")


def _ordinal(row: np.ndarray, column: np.ndarray, grades: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum a posteriori weights and rising thresholds of P(grade > k) = s(x.w - t[k]), by Adam.

    Thresholds are the first one plus positive steps, so they keep their order.
    """
    n = len(grades)
    w, steps = np.zeros(size), np.array([1.0] + [0.5] * (GRADES - 2))
    moments = [np.zeros((2, size)), np.zeros((2, len(steps)))]
    for t in range(1, 601):
        widths = np.concatenate((steps[:1], np.exp(steps[1:])))
        cuts = np.cumsum(widths)
        score = np.bincount(row, w[column], minlength=n)
        p = _sigmoid(score[:, None] - cuts)
        # P(grade = k) is the difference of neighbouring p; its log's derivatives follow.
        edges = np.concatenate((np.ones((n, 1)), p, np.zeros((n, 1))), axis=1)
        slope = edges * (1 - edges)
        mine = np.arange(n)
        likely = np.maximum(edges[mine, grades] - edges[mine, grades + 1], 1e-12)
        by_cut = np.zeros((n, GRADES + 1))
        by_cut[mine, grades] += slope[mine, grades] / likely
        by_cut[mine, grades + 1] -= slope[mine, grades + 1] / likely
        pull = by_cut[:, 1:-1]
        down_w = -np.bincount(column, pull.sum(axis=1)[row], minlength=size) + 0.01 * w
        down_cuts = pull.sum(axis=0)
        down_steps = np.cumsum(down_cuts[::-1])[::-1] * np.concatenate(([1.0], widths[1:])) + 0.01 * steps
        for value, down, m in ((w, down_w, moments[0]), (steps, down_steps, moments[1])):
            m[0] = 0.9 * m[0] + 0.1 * down
            m[1] = 0.999 * m[1] + 0.001 * down**2
            value -= 0.05 * m[0] / (1 - 0.9**t) / (np.sqrt(m[1] / (1 - 0.999**t)) + 1e-8)
    return w, np.cumsum(np.concatenate((steps[:1], np.exp(steps[1:]))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            score = np.zeros(end - row)
            if len(model.features):
                hashes, words = _hashes(data, starts)
                text = np.repeat(np.arange(end - row), np.diff(words.first))
                for own in hashes:
                    at = members(own, model.features)
                    pairs = np.unique(np.stack([text[at], np.searchsorted(model.features, own[at])]), axis=1)
                    score += np.bincount(pairs[0], model.weights[pairs[1]], minlength=end - row)
            above = _sigmoid(score[:, None] - model.thresholds)
            columns = [batch.column(0)[row:end], pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic"])
