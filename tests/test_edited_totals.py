"""Totals kept by day while edits arrive: late, repeated, across restarts, against a full recount."""

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import changes
from ledgerspark.plans import streams
from ledgerspark.sources.tables import Tables, table_path
from ledgerspark.streaming import edited_totals


def recount(t):
    """Totals over the tables that the change batches return, summed in Python."""
    off = changes.apply_offline_sale_changes(t.offline_sales, t.record_changes, t.books, t.offline_buyers).table
    on = changes.apply_online_sale_changes(t.online_sales, t.record_changes, t.books).table
    cash = changes.apply_cash_changes(t.cash_records, t.record_changes).table
    entries = [(r.d, 0, r.total_price) for r in off.select(F.to_date("sale_date").alias("d"), "total_price").collect()]
    entries += [(r.d, 1, r.total_price) for r in on.select(F.to_date("sale_date").alias("d"), "total_price").collect()]
    entries += [(r.record_date, {"debit": 2, "kredit": 3}.get(r.type), r.amount) for r in cash.collect()]
    days = {}
    for day, column, amount in entries:
        if day is not None:
            sums = days.setdefault(day, [0, 0, 0, 0])
            if column is not None:
                sums[column] += amount or 0
    return {day: tuple(sums) for day, sums in days.items()}


def by_day(totals):
    rows = totals.collect()
    assert len({r.day for r in rows}) == len(rows)
    return {r.day: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_totals_equal_a_full_recount(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    assert by_day(streams.streaming_totals_after_edits(spark, root)) == recount(Tables(spark, root))


def test_late_and_repeated_requests_over_restarts(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    store, folder = str(tmp_path / "store"), str(tmp_path / "in" / "record_changes")
    edited_totals.create_store(spark, store, {name: table_path(spark, root, name) for name in edited_totals.TABLES})
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    # Each file mixes early and late requests; the second run gets the first file again.
    for parts in ([0], [0, 1], [2]):
        t.record_changes.where(part.isin(parts)).coalesce(1).write.mode("append").parquet(folder)
        query = edited_totals.start_totals(spark, str(tmp_path / "in"), t.books, t.offline_buyers, store, str(tmp_path / "state"))
        query.awaitTermination()
    whole = recount(t)
    assert by_day(edited_totals.read_totals(spark, store)) == whole
    edited_totals.take_changes(t.record_changes, t.books, t.offline_buyers, store)
    assert by_day(edited_totals.read_totals(spark, store)) == whole
