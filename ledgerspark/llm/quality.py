"""Text quality by naive Bayes support vectors.

A text's features are indicators of its byte trigrams, and of a word that follows
itself once or twice, a bigram and trigram of equal words. Each indicator is scaled by
the log ratio of its counts in good and poor documents; a linear hinge-loss model on the
scaled features is fitted by dual coordinate descent, and its margin is turned into a
probability on part of the sample that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.labels import labelled_sample
from ledgerspark.llm.rows import prepare
from ledgerspark.llm.words import SPACES, Words, text_chunks

SAMPLE_ROWS = 6000
BUCKETS = 1 << 18
EPOCHS = 20
COST = 0.1


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `documents`.

    score is the probability of quality label 1 and predicted is 1 from 0.5 on. Labels
    of rows for which `held_out`, an expression of doc_id, is true are never used. A null
    text counts as empty. At most `sample_rows` labelled documents are used; without
    both kinds of labels every score is the share of good ones, or 0.5.
    """
    prepare(documents.sparkSession)
    sample = labelled_sample(documents, labels, "quality", sample_rows, ~held_out).select("doc_id", "text", "label")
    model = fit(sample.mapInArrow(_features, "doc_id long, label int, features array<int>").toArrow())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(partial(_score, model=model), "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def indicators(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct features, as bucket numbers."""
    wide = data.astype(np.uint32)
    codes = np.zeros(len(data), np.int64)
    if len(data) > 2:
        joined = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
        codes[:-2] = joined * np.uint32(2654435769) >> np.uint32(14)
    words = Words(data, starts, SPACES)
    hashes = words.hashes()
    twice = np.concatenate((hashes[1:] == hashes[:-1], [False]))[: len(hashes)]
    thrice = twice & np.concatenate((twice[1:], [False]))[: len(hashes)]
    present = np.zeros(BUCKETS + 2, bool)
    for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        present[codes[a : max(a, b - 2)]] = True
        first, last = words.first[k : k + 2]
        present[BUCKETS] = twice[first : max(first, last - 1)].any()
        present[BUCKETS + 1] = thrice[first : max(first, last - 2)].any()
        found = np.flatnonzero(present)
        present[found] = False
        yield found


def fit(sample: pa.Table) -> Model:
    """Fit the model to (doc_id, label, features) rows."""
    order = np.argsort(sample.column(0).to_numpy(), kind="stable")
    y = np.where(sample.column(1).to_numpy()[order] == 1, 1.0, -1.0)
    lists = sample.column(2)
    rows = [lists[int(k)].values.to_numpy() for k in order]
    good = float((y > 0).mean()) if len(y) else 0.5
    if not 0 < good < 1:
        return Model(np.zeros(BUCKETS + 2), 0.0, 0.0, float(np.log((good + 0.01) / (1.01 - good))))
    counts = np.ones((2, BUCKETS + 2))
    for label, features in zip(y, rows):
        counts[int(label > 0), features] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    learn = np.random.default_rng(0).permutation(len(rows))
    held, learn = learn[: len(rows) // 4], learn[len(rows) // 4 :]
    weights, bias = _descend([rows[k] for k in learn], y[learn], ratio)
    weights = weights * ratio
    if len(held) < 20 or len(set(y[held])) < 2:
        held = np.arange(len(rows))
    margins = np.array([weights[rows[k]].sum() + bias for k in held])
    slope, shift = _calibrate(margins, y[held])
    return Model(weights, bias, slope, shift)


def _descend(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularized hinge loss; rows are scaled to unit length."""
    values = [ratio[r] for r in rows]
    norms = [1 / np.sqrt((v**2).sum() + 1) for v in values]
    w, bias = np.zeros(len(ratio)), 0.0
    alpha = np.zeros(len(rows))
    rng = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            r, v = rows[k], values[k]
            gradient = y[k] * (w[r] @ v + bias) * norms[k] - 1
            new = min(max(alpha[k] - gradient, 0.0), COST * len(rows) / 100)
            if new != alpha[k]:
                step = (new - alpha[k]) * y[k] * norms[k]
                w[r] += step * v
                bias += step
                alpha[k] = new
    return w, bias


def _calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by damped Newton steps."""
    scale = margins.std() or 1.0
    x = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    # Smoothed targets keep the curve finite when the margins part the labels.
    n, m = (y > 0).sum(), (y < 0).sum()
    goal = np.where(y > 0, (n + 1) / (n + 2), 1 / (m + 2))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (goal - p) - 1e-3 * beta), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            lists = pa.array([f.astype(np.int32) for f in indicators(data, starts)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], batch.column(2)[row:end], lists], ["doc_id", "label", "features"])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in text_chunks(batch):
            margins = np.array([model.weights[f].sum() for f in indicators(data, starts)]) + model.bias
            score = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(score)], ["doc_id", "score"])
