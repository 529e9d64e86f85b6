"""Report jobs: each reads the tables under ``root`` and returns the report DataFrame.

Parameters default to the standard dashboard settings and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import cash, catalog, dashboard, sales
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import Tables


def daily_sales_series(spark: SparkSession, root: str, start="2025-01-01", end="2025-03-31") -> DataFrame:
    t = Tables(spark, root)
    return dashboard.daily_sales_series(t.offline_sales, t.online_sales, start, end)


def monthly_kpis(spark: SparkSession, root: str, as_of="2026-03-15") -> DataFrame:
    t = Tables(spark, root)
    return dashboard.monthly_kpis(t.books, t.offline_sales, t.online_sales, as_of)


def catalog_count(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.catalog_count(Tables(spark, root).books)


def reporting_periods(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.reporting_periods(Tables(spark, root).offline_sales)


def monthly_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard.monthly_channel_revenue(t.offline_sales, t.online_sales)


# Cash ledger


def cash_ledger(spark: SparkSession, root: str, start="2025-01-01", end="2025-06-30", type_="kredit") -> DataFrame:
    return cash.cash_ledger(Tables(spark, root).cash_records, start, end, type_)


def cash_ledger_summary(spark: SparkSession, root: str, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """The summary shown beside the ledger listing: same dates, no type filter."""
    return cash.cash_summary(Tables(spark, root).cash_records, start, end)


def cash_totals_by_type(spark: SparkSession, root: str, start="2025-01-01", end="2025-06-30") -> DataFrame:
    return cash.cash_totals_by_type(Tables(spark, root).cash_records, start, end)


def cash_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return cash.cash_summary(Tables(spark, root).cash_records, start, end)


def lookup_cash_records_by_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cash.lookup_cash_records_by_id(t.cash_records, t.record_changes)


def cash_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return cash.cash_running_balance(Tables(spark, root).cash_records)


def cash_monthly_by_category(spark: SparkSession, root: str) -> DataFrame:
    return cash.cash_monthly_by_category(Tables(spark, root).cash_records)


def cash_report(spark: SparkSession, root: str) -> DataFrame:
    return cash.cash_report(Tables(spark, root).cash_records)


# Catalog


def available_books(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_books(Tables(spark, root).books)


def lookup_books_by_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.lookup_books_by_id(t.books, t.record_changes)


def categorize_books(spark: SparkSession, root: str, keyword="pelajaran", hit="pelajaran", miss="pesantren") -> DataFrame:
    return catalog.categorize_books(Tables(spark, root).books, keyword, hit, miss)


def search_catalog(spark: SparkSession, root: str, term="JILID 2", facet="available") -> DataFrame:
    return catalog.search_catalog(Tables(spark, root).books, term, facet)


# Search terms the shop's search box is checked with.
SEARCH_TERMS = ["jilid", "NUR", "ṣafwah", "%", "", " kitab", "tidak ada judul ini"]


def search_hit_counts(spark: SparkSession, root: str, terms=None, facets=None) -> DataFrame:
    return catalog.search_hit_counts(
        Tables(spark, root).books, terms or SEARCH_TERMS, facets or list(catalog.FACETS)
    )


def catalog_badges(spark: SparkSession, root: str, n=3) -> DataFrame:
    return catalog.catalog_badges(Tables(spark, root).books, n)


def list_books(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_books(Tables(spark, root).books)


def list_buyers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_buyers(Tables(spark, root).offline_buyers)


# Sales reports


def offline_sales_history(spark: SparkSession, root: str, status="Belum Lunas", start="2025-01-01", end="2025-03-31") -> DataFrame:
    t = Tables(spark, root)
    return sales.offline_sales_history(t.offline_sales, t.offline_buyers, t.books, status, start, end)


def online_sales_history(spark: SparkSession, root: str, start="2025-01-01", end="2025-03-31") -> DataFrame:
    t = Tables(spark, root)
    return sales.online_sales_history(t.online_sales, t.books, start, end)


def offline_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ids = sales.sale_detail_ids(t.record_changes, "offline_sales")
    return sales.offline_sale_detail(t.offline_sales, t.offline_buyers, t.books, ids)


def online_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ids = sales.sale_detail_ids(t.record_changes, "online_sales")
    return sales.online_sale_detail(t.online_sales, t.books, ids)


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.display_labels(t.offline_sales, t.offline_buyers)


def format_money_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.format_money_columns(t.offline_sales, t.online_sales)


def price_drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.price_drift_report(t.offline_sales, t.online_sales, t.books)


def book_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.book_sales_ranking(t.books, t.offline_sales, t.online_sales)


def buyer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.buyer_purchase_summary(t.offline_buyers, t.offline_sales)


def unpaid_receivables(spark: SparkSession, root: str, as_of="2026-07-01") -> DataFrame:
    t = Tables(spark, root)
    return sales.unpaid_receivables(t.offline_buyers, t.offline_sales, as_of)


def online_buyers(spark: SparkSession, root: str) -> DataFrame:
    return sales.online_buyers(Tables(spark, root).online_sales)


def buyer_sale_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.buyer_sale_counts(t.offline_buyers, t.offline_sales)


def sales_of_unavailable_books(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.sales_of_unavailable_books(t.books, t.offline_sales, t.online_sales)


def sales_history_json_export(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.sales_history_json(t.offline_sales, t.offline_buyers, t.books, t.online_sales)


def write_sales_history(spark: SparkSession, root: str, target: str) -> None:
    """Write both histories as JSON Lines files to the new folder ``target``."""
    sales.write_json_lines(sales_history_json_export(spark, root), target)


def online_order_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    return sales.online_order_reconstruction(Tables(spark, root).online_sales)


def offline_sales_report(spark: SparkSession, root: str, status=None, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return sales.offline_sales_report(t.offline_sales, t.offline_buyers, t.books, status, start, end)


def online_sales_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return sales.online_sales_report(t.online_sales, t.books, start, end)


# History and reporting tables


def admin_list_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.admin_list_labels(t.books, t.online_sales, t.cash_records)


def book_price_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.book_price_history(t.offline_sales, t.online_sales)


def cash_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cash.cash_sales_reconciliation(t.cash_records, t.offline_sales, t.online_sales)


def online_buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.online_buyer_retention(Tables(spark, root).online_sales)


def sales_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the sales mart, a folder per month, to the new folder ``target`` and read it back.

    Without a target it goes under the checkpoint folder. Rows meet by month before they
    are written, so a month has few files; a large month is split over several tasks.
    """
    t = Tables(spark, root)
    mart = sales.sales_mart(t.offline_sales, t.offline_buyers, t.online_sales, t.books)
    path = target or work_dir(spark, "sales-mart")
    mart.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return spark.read.schema(mart.schema).parquet(path).select(mart.columns)
