"""The whole back office run once: uploads, orders and change requests become new snapshots.

The run writes into a new folder: the five business tables under their names, so that
the folder is itself a root for every other job; what was refused, with reasons; one
outcome per change request; and last of all `summary`. A reader takes a folder only if its
summary is complete, so the five tables appear together or not at all. The tables under
`root` are only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import changes, imports, orders
from ledgerspark.plans.intake import IMPORT_AS_OF
from ledgerspark.session import work_dir
from ledgerspark.sources.snapshots import write_table
from ledgerspark.sources.tables import BUSINESS_TABLES, Tables, scan_table

MONEY_COLUMNS = {"books": "price", "offline_sales": "total_price", "online_sales": "total_price", "cash_records": "amount"}


def nightly_table_refresh(spark: SparkSession, root: str, target: str | None = None, as_of=IMPORT_AS_OF) -> DataFrame:
    """Refresh all tables into the new folder ``target``; returns the row counts and changes per table."""
    target = target or work_dir(spark, "refresh")
    t = Tables(spark, root)
    staged, requests, batch = t.workbook_rows, t.order_requests, t.record_changes

    books = imports.import_books(t.books, staged).checkpoint()
    buyers = imports.import_buyers(t.offline_buyers, staged).checkpoint()
    in_store = imports.import_offline_sales(t.offline_sales, buyers, books, staged, as_of)
    buyers = buyers.unionByName(in_store["buyers"]).checkpoint()
    offline = _appended(t.offline_sales, in_store["sales"])
    shipped = imports.import_online_sales(t.online_sales, books, staged, as_of)
    online = _appended(t.online_sales, shipped["sales"])
    row_rejects = [imports.master_import_rejects(staged), in_store["rejected"], shipped["rejected"]]
    write_table(reduce(DataFrame.unionByName, row_rejects), f"{target}/rejected_rows")

    accepted, refused = orders.price_offline_orders(requests, books, buyers)
    offline = _appended(offline, orders.with_sale_ids(accepted, offline))
    accepted, refused_online = orders.price_online_orders(requests, books)
    online = _appended(online, orders.with_sale_ids(accepted, online))
    write_table(refused.unionByName(refused_online), f"{target}/rejected_requests")

    applied = {"books": changes.apply_book_changes(books, batch, offline, online)}
    books = _written(spark, applied["books"].table, target, "books")
    applied["offline_buyers"] = changes.apply_buyer_changes(buyers, batch, offline)
    buyers = _written(spark, applied["offline_buyers"].table, target, "offline_buyers")
    applied["offline_sales"] = changes.apply_offline_sale_changes(offline, batch, books, buyers)
    applied["online_sales"] = changes.apply_online_sale_changes(online, batch, books)
    applied["cash_records"] = changes.apply_cash_changes(t.cash_records, batch)
    for name in ("offline_sales", "online_sales", "cash_records"):
        _written(spark, applied[name].table, target, name)
    outcomes = [done.outcomes.withColumn("target", F.lit(name)) for name, done in applied.items()]
    write_table(reduce(DataFrame.unionByName, outcomes), f"{target}/change_outcomes")

    compared = [_compared(name, scan_table(spark, root, name), scan_table(spark, target, name)) for name in BUSINESS_TABLES]
    write_table(reduce(DataFrame.unionByName, compared), f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")


def _appended(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """``sales`` with new lines; only these are stored in between, never the whole table."""
    return sales.unionByName(lines.select(sales.columns).checkpoint())


def _written(spark: SparkSession, table: DataFrame, target: str, name: str) -> DataFrame:
    write_table(table, f"{target}/{name}")
    return scan_table(spark, target, name)


def _compared(name: str, first: DataFrame, last: DataFrame) -> DataFrame:
    """One row: what changed by id between two states of a table.

    Both states meet as ids and row hashes in one aggregation, so no wide row is shuffled.
    """
    content = F.xxhash64(*first.columns, *(F.col(c).isNull() for c in first.columns))
    money = F.col(MONEY_COLUMNS[name]) if name in MONEY_COLUMNS else F.lit(None)
    nothing = F.lit(None)
    states = first.select("id", content.alias("old"), nothing.cast("bigint").alias("new"), nothing.cast("decimal(20,2)").alias("amount")).unionByName(
        last.select("id", nothing.cast("bigint").alias("old"), content.alias("new"), money.cast("decimal(20,2)").alias("amount"))
    )
    by_id = states.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.sum("amount").alias("amount"))
    return by_id.agg(
        F.lit(name).alias("table"),
        F.count("old").alias("before"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count("new").alias("after"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
