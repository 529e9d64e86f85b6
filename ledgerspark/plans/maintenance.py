"""Change-batch jobs: apply the recorded change requests to the tables under ``root``.

Each job returns the resulting table; ``*_outcomes`` return one outcome per change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import changes, versions
from ledgerspark.session import work_dir
from ledgerspark.sources import history
from ledgerspark.sources.tables import Tables, table_path


def _books(spark, root):
    t = Tables(spark, root)
    return changes.apply_book_changes(t.books, t.record_changes, t.offline_sales, t.online_sales)


def apply_book_changes(spark: SparkSession, root: str) -> DataFrame:
    return _books(spark, root).table


def apply_book_changes_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _books(spark, root).outcomes


def _buyers(spark, root):
    t = Tables(spark, root)
    return changes.apply_buyer_changes(t.offline_buyers, t.record_changes, t.offline_sales)


def apply_buyer_changes(spark: SparkSession, root: str) -> DataFrame:
    return _buyers(spark, root).table


def apply_buyer_changes_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _buyers(spark, root).outcomes


def _sales(t: Tables) -> dict[str, changes.Resolved]:
    return {
        "offline_sales": changes.apply_offline_sale_changes(t.offline_sales, t.record_changes, t.books, t.offline_buyers),
        "online_sales": changes.apply_online_sale_changes(t.online_sales, t.record_changes, t.books),
    }


def apply_offline_sale_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.apply_offline_sale_changes(t.offline_sales, t.record_changes, t.books, t.offline_buyers).table


def apply_online_sale_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.apply_online_sale_changes(t.online_sales, t.record_changes, t.books).table


def write_sales_history(spark: SparkSession, root: str, store: str) -> None:
    """Make `store` a history of both sales tables with a version for each day that changed lines.

    The tables under `root` are its first version and stay where they are; only changed lines
    are written. Read a day's tables with `sources.history.read_version` and a number such as 20260131.
    """
    t = Tables(spark, root)
    found = _sales(t)
    history.replace_tables(spark, store, {name: table_path(spark, root, name) for name in found}, version=0)
    edits = {name: versions.line_edits(getattr(t, name), done, t.record_changes) for name, done in found.items()}
    history.append_edits(spark, store, edits)


def sales_daily_versions(spark: SparkSession, root: str) -> DataFrame:
    """Lines edited, deleted and left in both sales tables for each day with change requests."""
    store = work_dir(spark, "sales-history")
    write_sales_history(spark, root, store)
    asked = Tables(spark, root).record_changes.where(F.col("target").isin("offline_sales", "online_sales"))
    days = asked.select(versions.day_number("submitted_at").alias("version")).where("version is not null").distinct()
    offline, online = (
        versions.daily_versions(name, history.read_version(spark, store, name, 0), history.read_edits(spark, store, name), days)
        for name in ("offline_sales", "online_sales")
    )
    return offline.union(online)


def apply_cash_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.apply_cash_changes(t.cash_records, t.record_changes).table


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.assign_ids(t.books, t.record_changes)


def purge_buyers(spark: SparkSession, root: str, confirm: str = changes.PURGE_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    return changes.purge_buyers(t.offline_buyers, t.offline_sales, confirm)[0]


def write_purged_tables(spark: SparkSession, root: str, target: str, confirm: str) -> None:
    """Write the in-store sales and buyers to the history ``target`` as one version: empty if ``confirm`` is the token."""
    t = Tables(spark, root)
    _, sales, buyers = changes.purge_buyers(t.offline_buyers, t.offline_sales, confirm)
    history.replace_tables(spark, target, {"offline_sales": sales, "offline_buyers": buyers})
