"""Streaming jobs run to completion over the tables under ``root``.

Each run uses a fresh folder under the session's checkpoint directory for
its checkpoint and output, consumes every available file, and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import ship_package, work_dir
from ledgerspark.sources.tables import Tables, table_path
from ledgerspark.streaming import edited_totals, intake, totals


def streaming_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "daily-sales")
    q = totals.start_daily_sales(spark, root, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return totals.read_daily_sales(spark, f"{base}/table")


def streaming_cash_totals(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "daily-cash")
    q = totals.start_daily_cash(spark, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return totals.read_daily_cash(spark, f"{base}/table")


def streaming_order_intake(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    t = Tables(spark, root)
    base = work_dir(spark, "order-intake")
    store = f"{base}/store"
    intake.create_store(spark, store, {name: table_path(spark, root, name) for name in intake.SALES.values()})
    q = intake.start_order_intake(spark, root, t.books, t.offline_buyers, store, f"{base}/checkpoint")
    q.awaitTermination()
    return intake.read_intake_lines(spark, store)


def streaming_totals_after_edits(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and cash totals after all streamed edits and deletions."""
    t = Tables(spark, root)
    base = work_dir(spark, "edited-totals")
    store = f"{base}/store"
    edited_totals.create_store(spark, store, {name: table_path(spark, root, name) for name in edited_totals.TABLES})
    q = edited_totals.start_totals(spark, root, t.books, t.offline_buyers, store, f"{base}/checkpoint")
    q.awaitTermination()
    return edited_totals.read_totals(spark, store)
