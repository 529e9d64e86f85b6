"""Joins of whole documents with what was found out about them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir, ship_package, work_dir

BROADCAST_ROWS = 1_000_000
BATCH_ROWS = 1000
KEY = "_row"


def prepare(spark: SparkSession) -> None:
    """Make Python code usable on executors and hand it whole texts in small batches.

    Spark's default batch of 10,000 rows is made for numbers; of texts it holds tens of
    megabytes, several times over in each task. A smaller setting of the session stays.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove a query's shuffle files as soon as it ends, for steps that each write their result.

    Spark else keeps them until the driver collects garbage, so the disk fills with every
    step. A step run twice would have to make them anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sized(small: DataFrame) -> DataFrame:
    """`small`, computed once and marked for broadcast if it has at most BROADCAST_ROWS rows.

    So the texts it is joined with stay where they are; a larger side is joined by a shuffle.
    """
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def keyed(rows: DataFrame) -> DataFrame:
    """`rows` with a key of its own for each row in the column KEY, whatever their ids are.

    They are written under the checkpoint folder first, so every use sees the same keys.
    """
    path = work_dir(rows.sparkSession, "rows")
    rows.withColumn(KEY, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The `keyed` rows whose key is not in the one column of `keys`, without their keys."""
    dropped = sized(keys.toDF("_dropped"))
    return rows.join(dropped, F.col(KEY) == F.col("_dropped"), "left_anti").drop(KEY)
