"""Estimate, identity, forecast and risk jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import as_date
from ledgerspark.operators import analytics
from ledgerspark.sources.tables import Tables


def approx_distinct_online_buyers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_online_buyers(Tables(spark, root).online_sales)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.approx_order_value_quantiles(t.offline_sales, t.online_sales)


def heavy_hitter_books(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.heavy_hitter_books(t.offline_sales, t.online_sales)


def buyer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.buyer_identity_resolution(t.offline_buyers, t.online_sales)


def daily_revenue_forecast(spark: SparkSession, root: str, train_end="2026-03-31", horizon=30) -> DataFrame:
    t = Tables(spark, root)
    return analytics.daily_revenue_forecast(t.offline_sales, t.online_sales, train_end, horizon)


def book_demand_forecast(spark: SparkSession, root: str, month="2026-04-01") -> DataFrame:
    t = Tables(spark, root)
    return analytics.book_demand_forecast(t.books, t.offline_sales, t.online_sales, as_date(month))


def unpaid_sale_risk(spark: SparkSession, root: str, cutoff="2026-01-01") -> DataFrame:
    return analytics.unpaid_sale_risk(Tables(spark, root).offline_sales, cutoff)
