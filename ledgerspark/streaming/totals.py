"""Daily totals kept current while sale lines and ledger entries stream in.

Both jobs are stateful aggregations by calendar day with no lateness cut-off:
a line dated months back still updates its day. The state holds one row per
day, so it grows with the calendar, not with the data. Each micro-batch's
changed days are merged into a versioned snapshot table (``v=<batch id>``);
progress and state live in the checkpoint, so a restart resumes where it
stopped and a replayed batch rewrites its own version instead of adding
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.sources import snapshots
from ledgerspark.streaming.sources import stream_table

SUM_MONEY = "decimal(20,2)"
DAILY_SALES_SCHEMA = (
    "day date, offline_revenue decimal(20,2), online_revenue decimal(20,2), offline_lines bigint, online_lines bigint"
)
DAILY_CASH_SCHEMA = "day date, debit decimal(20,2), kredit decimal(20,2), entries bigint"


# Versions that a running stream leaves for readers of an older state.
KEPT_VERSIONS = 3


def _sink(path: str, keys: list[str], schema: str):
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.upsert_version(batch, path, batch_id, keys, schema)
        written.append(batch_id)
        if len(written) > KEPT_VERSIONS:
            snapshots.drop_version(batch.sparkSession, path, written.pop(0))

    return write


def _start(agg: DataFrame, output: str, checkpoint: str, keys: list[str], schema: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_sink(output, keys, schema))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_sales_aggregate(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Per sale day: revenue and lines of both channels (works on streams and batches)."""
    lines = offline.select(
        "sale_date",
        F.col("total_price").alias("off_v"), F.lit(1).alias("off_n"),
        F.lit(None).cast("decimal(10,2)").alias("on_v"), F.lit(0).alias("on_n"),
    ).unionByName(
        online.select(
            "sale_date",
            F.lit(None).cast("decimal(10,2)").alias("off_v"), F.lit(0).alias("off_n"),
            F.col("total_price").alias("on_v"), F.lit(1).alias("on_n"),
        )
    )
    return lines.where(F.col("sale_date").isNotNull()).groupBy(F.to_date("sale_date").alias("day")).agg(
        F.coalesce(F.sum("off_v"), F.lit(0)).cast(SUM_MONEY).alias("offline_revenue"),
        F.coalesce(F.sum("on_v"), F.lit(0)).cast(SUM_MONEY).alias("online_revenue"),
        F.sum("off_n").cast("bigint").alias("offline_lines"),
        F.sum("on_n").cast("bigint").alias("online_lines"),
    )


def daily_cash_aggregate(cash: DataFrame) -> DataFrame:
    """Per record day: cash in, cash out and entry count (works on streams and batches)."""
    return cash.groupBy(F.col("record_date").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("type") == "debit", F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("debit"),
        F.coalesce(F.sum(F.when(F.col("type") == "kredit", F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("kredit"),
        F.count(F.lit(1)).alias("entries"),
    )


def start_daily_sales(spark: SparkSession, offline_root: str, online_root: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily sales stream from the two sales tables into ``output``."""
    off = stream_table(spark, offline_root, "offline_sales", max_files_per_trigger)
    on = stream_table(spark, online_root, "online_sales", max_files_per_trigger)
    agg = daily_sales_aggregate(off, on)
    return _start(agg, output, checkpoint, ["day"], DAILY_SALES_SCHEMA, available_now, "daily_sales")


def start_daily_cash(spark: SparkSession, cash_root: str, output: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily cash stream from the ledger into ``output``."""
    agg = daily_cash_aggregate(stream_table(spark, cash_root, "cash_records", max_files_per_trigger))
    return _start(agg, output, checkpoint, ["day"], DAILY_CASH_SCHEMA, available_now, "daily_cash")


def read_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    latest = snapshots.read_latest(spark, output, DAILY_SALES_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], DAILY_SALES_SCHEMA)


def read_daily_cash(spark: SparkSession, output: str) -> DataFrame:
    latest = snapshots.read_latest(spark, output, DAILY_CASH_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], DAILY_CASH_SCHEMA)
