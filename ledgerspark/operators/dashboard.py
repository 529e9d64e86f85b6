"""Dashboard figures: the gap-filled daily chart, monthly KPIs and reporting periods.

Sales tables are read without their dimensions: revenue needs no buyer or book
name, and the foreign keys make the joins unnecessary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, filter_day_range, month_bounds, reporting_period_columns

SUM_MONEY = "decimal(20,2)"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day from start to end inclusive; none if start > end."""
    s, e = as_date(start), as_date(end)
    if s is None or e is None or s > e:
        return spark.createDataFrame([], "day date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))


def daily_sales_series(offline: DataFrame, online: DataFrame, start, end) -> DataFrame:
    """Revenue per day of both channels, every day of [start, end] present.

    Online lines count only when their transfer date is also in range, and they
    land on their sale day. Days without sales give 0.
    """
    spark = offline.sparkSession
    off_days = (
        filter_day_range(offline.select("sale_date", "total_price"), "sale_date", start, end)
        .groupBy(F.to_date("sale_date").alias("day"))
        .agg(F.sum("total_price").alias("offline_revenue"))
    )
    on = filter_day_range(online.select("sale_date", "transfer_date", "total_price"), "sale_date", start, end)
    on = filter_day_range(on, "transfer_date", start, end).where(F.col("transfer_date").isNotNull())
    on_days = on.groupBy(F.to_date("sale_date").alias("day")).agg(F.sum("total_price").alias("online_revenue"))
    spine = date_spine(spark, start, end)
    return spine.join(off_days, "day", "left").join(on_days, "day", "left").select(
        "day",
        F.coalesce("offline_revenue", F.lit(0)).cast(SUM_MONEY).alias("offline_revenue"),
        F.coalesce("online_revenue", F.lit(0)).cast(SUM_MONEY).alias("online_revenue"),
    )


def catalog_count(books: DataFrame) -> DataFrame:
    """Number of catalog titles, available or not."""
    return books.agg(F.count(F.lit(1)).alias("books"))


def monthly_kpis(books: DataFrame, offline: DataFrame, online: DataFrame, as_of) -> DataFrame:
    """One row of figures for the calendar month of ``as_of``.

    Offline revenue is by sale date; online revenue (shipping included) and
    shipping are by transfer date. Empty sums are 0.
    """
    first, last = month_bounds(as_of)
    off = filter_day_range(offline.select("sale_date", "total_price"), "sale_date", first, last).agg(
        _money_sum("total_price").alias("offline_revenue")
    )
    on = filter_day_range(online.select("transfer_date", "total_price", "shipping_cost"), "transfer_date", first, last).agg(
        _money_sum("total_price").alias("online_revenue"), _money_sum("shipping_cost").alias("shipping")
    )
    # Each side is a single-row global aggregate, so the cross product is one row.
    return catalog_count(books).crossJoin(off).crossJoin(on)


def reporting_periods(offline: DataFrame) -> DataFrame:
    """For every sale day: its month bounds and the default one-month chart range."""
    days = offline.select(F.to_date("sale_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.select("day", *reporting_period_columns(F.col("day")))


def monthly_channel_revenue(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Revenue and line counts per calendar month over the whole history.

    Offline lines are bucketed by sale month, online lines and shipping by
    transfer month; rows with a NULL date count nowhere.
    """
    off = (
        offline.where(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "MM").alias("month"))
        .agg(F.sum("total_price").alias("offline_revenue"), F.count(F.lit(1)).alias("offline_lines"))
    )
    on = (
        online.where(F.col("transfer_date").isNotNull())
        .groupBy(F.trunc("transfer_date", "MM").alias("month"))
        .agg(
            F.sum("total_price").alias("online_revenue"),
            F.sum("shipping_cost").alias("shipping"),
            F.count(F.lit(1)).alias("online_lines"),
        )
    )
    return off.join(on, "month", "full_outer").select(
        "month",
        F.coalesce("offline_revenue", F.lit(0)).cast(SUM_MONEY).alias("offline_revenue"),
        F.coalesce("online_revenue", F.lit(0)).cast(SUM_MONEY).alias("online_revenue"),
        F.coalesce("shipping", F.lit(0)).cast(SUM_MONEY).alias("shipping"),
        F.coalesce("offline_lines", F.lit(0)).cast("bigint").alias("offline_lines"),
        F.coalesce("online_lines", F.lit(0)).cast("bigint").alias("online_lines"),
    )


def default_chart_range(as_of) -> tuple[dt.date, dt.date]:
    """The dashboard's default chart range: one calendar month back to ``as_of``."""
    d = as_date(as_of)
    month = d.month - 1 or 12
    year = d.year if d.month > 1 else d.year - 1
    last_day = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day)), d
