"""Positions in a total order without funnelling the table through one task.

``Window.orderBy(...)`` with no partitioning moves every row into a single
partition. Here the rows are range-partitioned on the order, sorted inside each
partition, numbered by their offset inside the partition, and shifted by the row
counts of the partitions before them. Only one count per partition is
aggregated, so the cost is one range shuffle, one write of the numbered rows
and a tiny aggregate whatever the table size.

The numbered rows are checkpointed to the session's checkpoint folder before
they are counted: range bounds come from sampling, so two separate executions
of the range shuffle could split the rows differently. Reading one
materialized copy keeps partition ids and counts consistent, also when an
executor is lost and work is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(
    df: DataFrame,
    keys: list[Column],
    ascending: list[bool] | None = None,
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row ordered by ``keys``.

    The order must be total (ties broken by a unique key) for the result to be
    deterministic. NULL keys sort first when ascending, last when descending.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    asc = ascending or [True] * len(keys)
    names = [f"_rk{i}" for i in range(len(keys))]
    order = [F.col(k).asc() if a else F.col(k).desc() for k, a in zip(names, asc)]
    keyed = df.select("*", *[k.alias(nm) for k, nm in zip(keys, names)])
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ensure_checkpoint_dir(spark)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + local + F.lit(1)).cast("bigint")
    )
    return out.drop("_part", "_mid", "_off", *names)


def with_rank(df: DataFrame, value: Column, tie_key: Column, name: str = "rank", descending: bool = True) -> DataFrame:
    """Competition rank: 1 + number of rows with a strictly better ``value``."""
    positioned = with_position(df, [value, tie_key], [not descending, True], name="_pos").withColumn("_rank_value", value)
    # The rank of a tie group is its first position: a grouped minimum (combined map-side)
    # joined back, so a value shared by a large share of the rows never fills one task.
    firsts = positioned.groupBy(F.col("_rank_value").alias("_rv")).agg(F.min("_pos").cast("int").alias(name))
    return (
        positioned.join(firsts, F.col("_rank_value").eqNullSafe(F.col("_rv")))
        .drop("_pos", "_rank_value", "_rv")
    )
