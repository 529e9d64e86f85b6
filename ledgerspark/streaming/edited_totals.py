"""Daily revenue and cash totals that stay right while edits and deletions stream in.

Totals are kept as signed rows: a batch of change requests adds, for each day it touches,
what its records count for now less what they counted for before, and reading sums the rows
up. Requests may come late or twice and apply in the order they were submitted, so a
batch replays all requests so far for the records it names, and no others. Ids of new ledger
entries depend on every insert before them; inserts and the requests for their ids are
therefore one group that is replayed together, and only when a batch holds any of them.

The requests taken in and the totals are tables of one history store (`sources.history`), and
each batch is one commit: a batch that stops midway counts for nothing, and one that is
replayed after its commit adds nothing. Nothing else may write to the store meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.numbers import read_id
from ledgerspark.operators import changes
from ledgerspark.sources import history
from ledgerspark.sources.tables import SCHEMAS
from ledgerspark.streaming.sources import stream_table

TABLES = ("offline_sales", "online_sales", "cash_records")
MONEY = ("offline_revenue", "online_revenue", "cash_in", "cash_out")
NEW_ENTRIES = -1  # stands for all ids that the starting table does not reach


def signed_totals(parts: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """Sums per day and the number of entries over (table name, rows, sign), the sign being 1 or -1."""
    entries = []
    for name, rows, sign in parts:
        money = {
            "offline_sales": {"offline_revenue": F.col("total_price")},
            "online_sales": {"online_revenue": F.col("total_price")},
            "cash_records": {
                "cash_in": F.when(F.col("type") == "debit", F.col("amount")),
                "cash_out": F.when(F.col("type") == "kredit", F.col("amount")),
            },
        }[name]
        day = F.col("record_date") if name == "cash_records" else F.to_date("sale_date")
        amounts = [(F.coalesce(money.get(c, F.lit(0)), F.lit(0)) * sign).cast("decimal(20,2)").alias(c) for c in MONEY]
        entries.append(rows.select(day.alias("day"), *amounts, F.lit(sign).cast("bigint").alias("entries")))
    every = entries[0]
    for more in entries[1:]:
        every = every.unionByName(more)
    return _summed(every.where(F.col("day").isNotNull()))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*[F.sum(c).cast("decimal(20,2)").alias(c) for c in MONEY], F.sum("entries").alias("entries"))


def create_store(spark: SparkSession, store: str, tables: dict[str, DataFrame | str]) -> None:
    """Begin the totals from the three tables, given as rows or as paths of files to take as they are."""
    history.replace_tables(spark, store, {name: tables[name] for name in TABLES})
    start = {name: history.read_version(spark, store, name) for name in TABLES}
    tops = None
    for name, rows in start.items():
        top = rows.select(F.lit(name).alias("name"), F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last"))
        tops = top if tops is None else tops.union(top)
    history.replace_tables(spark, store, {
        "last_ids": tops,
        "changes": spark.createDataFrame([], SCHEMAS["record_changes"]),
        "day_totals": signed_totals([(name, rows, 1) for name, rows in start.items()]),
    })


def take_changes(requests: DataFrame, books: DataFrame, buyers: DataFrame, store: str) -> None:
    """Bring the totals of `store` up to date with all `requests` that it has not taken in yet."""
    spark = requests.sparkSession
    seen = history.read_version(spark, store, "changes")
    # Ids rise with time, so a range of them leaves most files of older requests unread.
    low, high = requests.agg(F.min("change_id"), F.max("change_id")).first()
    known = seen.where(F.col("change_id").between(F.lit(low), F.lit(high))).select("change_id")
    fresh = requests.dropDuplicates(["change_id"]).join(known, "change_id", "left_anti").select(seen.columns).persist()
    held = [fresh]
    try:
        named = {r.target for r in fresh.select("target").distinct().collect()}  # a handful of table names
        if not named:
            return
        last = {r.name: r.last for r in history.read_version(spark, store, "last_ids").collect()}
        parts = []
        for name in TABLES:
            if name not in named:
                continue
            new = fresh.where(F.col("target") == name)
            touched = new.select(_record(last[name]).alias("record")).distinct()
            older = seen.where(F.col("target") == name).join(touched, _record(last[name]) == F.col("record"), "left_semi").persist()
            # The row with the largest id comes along, since new ids follow it.
            ids = touched.union(spark.range(1).select(F.lit(last[name]).cast("bigint"))).distinct()
            rows = history.read_version(spark, store, name).join(ids, F.col("id") == F.col("record"), "left_semi").persist()
            held += [older, rows]
            before = rows if older.isEmpty() else _applied(name, rows, older, books, buyers)
            parts += [(name, _applied(name, rows, older.union(new), books, buyers), 1), (name, before, -1)]
        added = {"changes": fresh}
        if parts:
            added["day_totals"] = signed_totals(parts)
        history.append_rows(spark, store, added)
    finally:
        for rows in held:
            rows.unpersist()


def _record(last: int) -> Column:
    """The record whose requests have to be replayed with this one."""
    ref = read_id("target_ref")
    return F.coalesce(F.when((F.col("action") != "insert") & (ref <= last), ref), F.lit(NEW_ENTRIES)).cast("bigint")


def _applied(name: str, rows: DataFrame, log: DataFrame, books: DataFrame, buyers: DataFrame) -> DataFrame:
    if name == "offline_sales":
        return changes.apply_offline_sale_changes(rows, log, books, buyers).table
    if name == "online_sales":
        return changes.apply_online_sale_changes(rows, log, books).table
    return changes.apply_cash_changes(rows, log).table


def start_totals(spark: SparkSession, changes_root: str, books: DataFrame, buyers: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream of change requests into the totals of `store`, made with `create_store`."""
    stream = stream_table(spark, changes_root, "record_changes", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName("totals_after_edits")
    writer = writer.foreachBatch(lambda batch, _: take_changes(batch, books, buyers, store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """(day, offline_revenue, online_revenue, cash_in, cash_out) of each day that still has an entry."""
    return _summed(history.read_version(spark, store, "day_totals")).where(F.col("entries") > 0).drop("entries")
