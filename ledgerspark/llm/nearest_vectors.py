"""Exact top-k inner-product search as a Voronoi join.

1. A bounded sample of the vectors, the pivots, splits the space into cells: a vector
   belongs to its nearest pivot. Each cell is summed up by its size and radius.
2. Every pivot is a candidate itself, so a query's k-th best score over the pivots is
   a score it reaches for certain. No vector x of a cell with pivot p and radius r can
   score more than q.p + |q| r. Cells below the certain score are never read.
3. Queries are grouped by their own cell. A cell's rows go, in blocks of bounded size,
   only to the query groups for which some query needs the cell, and each task solves
   one block of queries against one block of rows with a matrix product.

Scores are integers, so a product of doubles is exact while it stays below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.rows import prepare


MOST_PIVOTS = 256
CELL_ROWS = 4096
BLOCK_ROWS = 8192

_NEEDS = "id long, vector array<long>, cell int, distance double, needs array<int>"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's `k` highest scores among all other rows.

    `vectors` has vec_id and embedding; `is_query` picks the queries by columns of it.
    Components x become floor(scale * x) and the score is the inner product. Equal
    scores go to the smaller vec_id. Vectors that are null, empty or hold null or
    non-finite components, and rows without an id, take no part; neither do those
    whose length is not the most common one. Rows that repeat a vec_id are candidates
    one by one, except for the query of that id.
    """
    spark = vectors.sparkSession
    prepare(spark)
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
        F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector"),
    )
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usable = usable.where(F.size("vector") == lengths["n"])
    pivots = min(MOST_PIVOTS, -(-lengths["count"] // CELL_ROWS) + k)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).select("id", "vector").toPandas()
    pivot_ids, centres = sample["id"].to_numpy(), np.array(sample["vector"].tolist(), np.float64)

    placed = usable.mapInArrow(partial(_place, centres=centres), "id long, query boolean, vector array<long>, cell int, distance double").checkpoint()
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n"), F.count_if("query").alias("queries"))
    summary = cells.toPandas()  # a row for each pivot at most
    radius = np.full(len(centres), -1.0)
    radius[summary["cell"]] = summary["radius"]
    blocks = spark.createDataFrame(
        [(int(c), -(-int(n) // BLOCK_ROWS), -(-int(q) // BLOCK_ROWS)) for c, n, q in zip(summary["cell"], summary["n"], summary["queries"])],
        "cell int, blocks int, query_blocks int",
    )
    need = partial(_need, pivot_ids=pivot_ids, centres=centres, radius=radius, k=k)
    queries = placed.where("query").select("id", "vector", "cell", "distance").mapInArrow(need, _NEEDS).checkpoint()
    # Pairs of cells, at most the square of MOST_PIVOTS.
    wanted = queries.select(F.col("cell").alias("asking"), F.explode("needs").alias("cell")).distinct()
    asking = F.broadcast(blocks.select(F.col("cell").alias("asking"), "query_blocks"))
    wanted = wanted.join(asking, "asking").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    rows = (
        placed.join(F.broadcast(blocks), "cell")
        .select("id", "vector", "cell", own_block)
        .join(F.broadcast(wanted.select("asking", "part", "cell")), "cell")
        .select("asking", "part", "cell", "block", "id", "vector")
    )
    asked = (
        queries.join(F.broadcast(blocks.select("cell", "query_blocks")), "cell")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("query_blocks")).cast("int"))
        .select(F.col("cell").alias("asking"), "part", "id", "vector", F.explode("needs").alias("cell"))
        .join(F.broadcast(blocks.select("cell", "blocks")), "cell")
        .select("asking", "part", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector")
    )
    keys = ["asking", "part", "cell", "block"]
    local = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(partial(_solve, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = local.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _place(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest pivot and the distance to it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(2))
        squares = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
        cell = squares.argmin(axis=1)
        distance = np.sqrt(np.maximum(squares[np.arange(len(x)), cell], 0))
        columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "query", "vector", "cell", "distance"])


def _need(
    batches: Iterator[pa.RecordBatch], pivot_ids: np.ndarray, centres: np.ndarray, radius: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Add the cells that can hold one of each query's `k` best."""
    for batch in batches:
        if not batch.num_rows:
            continue
        q = _matrix(batch.column(1))
        scores = q @ centres.T
        certain = np.where(batch.column(0).to_numpy()[:, None] == pivot_ids, -np.inf, scores)
        certain = np.sort(certain, axis=1)[:, -k] if certain.shape[1] >= k else np.full(len(q), -np.inf)
        most = scores + np.sqrt((q**2).sum(axis=1))[:, None] * radius
        # One unit of slack covers rounding in the distances; scores are whole numbers.
        needed = (most + 1 >= certain[:, None]) & (radius >= 0)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(needed.sum(axis=1)))).astype(np.int32)), pa.array(np.nonzero(needed)[1].astype(np.int32))
        )
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "cell", "distance", "needs"])


def _solve(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` best rows of one block for each query of one block."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id")
        ids, x = rows["id"].to_numpy(), np.array(rows["vector"].tolist(), np.float64)
        for some in np.array_split(np.arange(len(queries)), -(-len(queries) // 512)):
            own = queries["id"].to_numpy()[some]
            scores = np.array(queries["vector"].iloc[some].tolist(), np.float64) @ x.T
            scores[own[:, None] == ids] = -np.inf
            for query, line in zip(own, scores):
                least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
                best = np.flatnonzero((line >= least) & (line > -np.inf))
                best = best[np.argsort(-line[best], kind="stable")[:k]]  # ids ascend, so ties keep the smaller
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": line[best].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
