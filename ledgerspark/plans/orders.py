"""Order jobs: read order requests and the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import orders
from ledgerspark.sources.tables import Tables


def parse_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return orders.parse_order_requests(Tables(spark, root).order_requests)


def order_retry_dedup(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_retry_dedup(Tables(spark, root).order_requests)


def allocate_shipping(spark: SparkSession, root: str) -> DataFrame:
    return orders.allocate_shipping(Tables(spark, root).order_requests)


def offline_order_entry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.offline_order_entry(t.order_requests, t.books, t.offline_buyers, t.offline_sales)


def online_order_entry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.online_order_entry(t.order_requests, t.books, t.online_sales)


def offline_basket_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.offline_basket_totals(t.order_requests, t.books)


def online_basket_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.online_basket_totals(t.order_requests, t.books)


def books_bought_together(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.books_bought_together(t.order_requests, t.books)
