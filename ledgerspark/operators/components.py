"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the first two columns of `edges`.

    A component is named after its smallest node. Alternates two star steps until
    each component is one star: every node first points its larger neighbours, then
    its smaller ones, to the smallest node it knows. A node's smallest neighbour is
    a grouped minimum combined map-side, so a node with very many edges fills no
    task. Every step is checkpointed to the shared folder. Self-loops and repeated
    edges are fine; edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    stars = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull())
        .distinct()
        .checkpoint()
    )
    while True:
        inner = stars.where("node != low")
        settled = inner.groupBy(F.col("node").alias("at")).agg(F.count("*").alias("n"))
        if settled.where("n > 1").isEmpty() and inner.join(settled, F.col("low") == F.col("at"), "left_semi").isEmpty():
            named = stars.union(stars.select("low", "low"))
            return named.groupBy("node").agg(F.min("low").alias("component"))
        stars = _small_star(_large_star(stars)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy(F.col("node").alias("at")).agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("at", "least"))
    joined = both.join(least, F.col("node") == F.col("at"))
    moved = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(edges.where("node = low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("node").alias("at")).agg(F.min("low").alias("least"))
    joined = edges.join(least, F.col("node") == F.col("at"))
    moved = joined.select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least).distinct()
