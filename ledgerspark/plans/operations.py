"""Shipping, image, data-quality and backfill jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import assets, quality, sales, shipping
from ledgerspark.sources.snapshots import write_table
from ledgerspark.sources.tables import BUSINESS_TABLES, Tables, scan_table

# Terms typed into the destination picker.
AREA_SEARCH_TERMS = ["sumber", "KOTA SEKAR", "ci", "", "kec", "tidak ada"]


def quote_shipping(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shipping.quote_shipping(t.quote_log, t.rate_card)


def search_areas(spark: SparkSession, root: str, terms=None) -> DataFrame:
    return shipping.search_areas(Tables(spark, root).areas, terms or AREA_SEARCH_TERMS)


def unpack_quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return shipping.unpack_quote_responses(Tables(spark, root).quote_log)


def rank_quotes(spark: SparkSession, root: str) -> DataFrame:
    return shipping.rank_quotes(Tables(spark, root).quote_log)


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    return shipping.normalize_quotes(Tables(spark, root).quote_log)


def cheapest_courier_per_area(spark: SparkSession, root: str) -> DataFrame:
    return shipping.cheapest_courier_per_area(Tables(spark, root).rate_card)


def shipping_by_destination(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shipping.shipping_by_destination(sales.online_orders(t.online_sales), t.areas, t.rate_card)


def refresh_rate_card(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shipping.refresh_rate_card(t.rate_card, t.quote_log)


def write_refreshed_rate_card(spark: SparkSession, root: str, target: str) -> None:
    """Write the refreshed card to the new folder ``target``/rate_card and offers without a row to ``target``/unlisted_offers."""
    t = Tables(spark, root)
    write_table(shipping.unlisted_offers(t.rate_card, t.quote_log), f"{target}/unlisted_offers")
    write_table(refresh_rate_card(spark, root).select(t.rate_card.columns), f"{target}/rate_card")


def ingest_uploads(spark: SparkSession, root: str) -> DataFrame:
    return assets.ingest_uploads(Tables(spark, root).uploads)


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    return assets.upload_manifest(Tables(spark, root).uploads)


def stale_assets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assets.stale_assets(t.uploads, t.books)


def validate_business_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.validate_business_tables({name: getattr(t, name) for name in BUSINESS_TABLES})


def migrate_sale_timestamps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.migrate_sale_timestamps({name: getattr(t, name) for name in quality.TIMES})


def restore_local_timestamps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.restore_local_timestamps({name: getattr(t, name) for name in quality.TIMES})


def write_converted_tables(spark: SparkSession, root: str, target: str, convert=quality.to_utc) -> None:
    """Write the tables with their times converted (``to_utc`` or ``to_local``) under the new folder ``target``."""
    for name in quality.TIMES:
        write_table(quality.converted_snapshot(scan_table(spark, root, name), name, convert), f"{target}/{name}")


def form_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.form_rule_violations(t.offline_sales, t.online_sales, t.cash_records, t.quote_log, t.order_requests, t.books)
