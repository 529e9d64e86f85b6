"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None, distinct: bool = False
) -> DataFrame:
    """(doc_id, text, label) of at most `rows` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 and rows without an id are left out; `usable` narrows the
    labels further by their doc_id. With `distinct`, a text counts once however often it
    repeats, so copies take no places of the sample. At most `rows` ids are broadcast.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    if distinct:
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.lower("text")).alias("copy"))
        known = known.join(texts, "doc_id").groupBy("copy").agg(F.min_by(F.struct("doc_id", "label"), "doc_id").alias("row")).select("row.*")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
