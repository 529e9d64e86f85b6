"""Stored versions of tables: merged reads, commits over several tables, and the daily sales versions."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerspark.operators import changes
from ledgerspark.plans import maintenance
from ledgerspark.sources import history
from ledgerspark.sources.tables import Tables

EDITS = "id long, price int, deleted boolean, version long"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_versions_read_as_written_also_after_compacting(spark, tmp_path):
    store = str(tmp_path / "store")
    table = spark.createDataFrame([(k, 10) for k in range(100)], "id long, price int")
    history.replace_tables(spark, store, {"a": table, "b": table.limit(1)})
    history.append_edits(spark, store, {"a": spark.createDataFrame([(1, 11, False, 1), (2, None, True, 1), (1, 12, False, 3)], EDITS)})
    history.append_edits(spark, store, {"a": spark.createDataFrame([(1, None, True, 4), (500, 1, False, 4)], EDITS)})
    start = dict(rows(table))
    second = {k: v for k, v in start.items() if k != 2}
    expected = {0: start, 1: second | {1: 11}, 2: second | {1: 11}, 3: second | {1: 12}}
    expected[4] = {k: v for k, v in second.items() if k != 1} | {500: 1}
    for _ in range(2):
        assert {v: dict(rows(history.read_version(spark, store, "a", v))) for v in expected} == expected
        assert rows(history.read_version(spark, store, "a")) == sorted(expected[4].items())
        assert history.read_version(spark, store, "b").count() == 1
        history.compact(spark, store)
    history.append_edits(spark, store, {"a": spark.createDataFrame([(500, 2, False, 5)], EDITS)})
    assert dict(rows(history.read_version(spark, store, "a"))) == expected[4] | {500: 2}
    with pytest.raises(ValueError):
        history.append_edits(spark, store, {"a": spark.createDataFrame([(3, 2, False, 5)], EDITS)})


def test_a_write_that_stops_midway_changes_no_table(spark, tmp_path):
    store = str(tmp_path / "store")
    table = spark.createDataFrame([(1, 10)], "id long, price int")
    history.replace_tables(spark, store, {"a": table, "b": table})
    edit = spark.createDataFrame([(1, 11, False, 1)], EDITS)
    broken = edit.withColumn("price", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(PySparkException):
        history.append_edits(spark, store, {"a": edit, "b": broken})
    with pytest.raises(PySparkException):
        history.replace_tables(spark, store, {"a": table.limit(0), "b": table.withColumn("price", F.raise_error(F.lit("made to fail")).cast("int"))})
    assert rows(history.read_version(spark, store, "a")) == rows(history.read_version(spark, store, "b")) == [(1, 10)]


def test_each_day_reads_as_if_its_requests_were_the_last(spark, data_dir, tmp_path):
    root, store = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    t = Tables(spark, root)
    maintenance.write_sales_history(spark, root, store)
    found = {(r.day, r.table): r for r in maintenance.sales_daily_versions(spark, root).collect()}
    days = sorted({day for day, _ in found})
    asked = t.record_changes.where(F.col("target").isin("offline_sales", "online_sales")).select(F.to_date("submitted_at")).distinct()
    assert days == [r[0] for r in rows(asked)]
    before = {name: {r.id: tuple(r) for r in getattr(t, name).collect()} for name in ("offline_sales", "online_sales")}
    for day in [days[0], days[len(days) // 2], days[-1]]:
        upto = t.record_changes.where(F.col("submitted_at") < dt.datetime.combine(day + dt.timedelta(1), dt.time()))
        tables = {
            "offline_sales": changes.apply_offline_sale_changes(t.offline_sales, upto, t.books, t.offline_buyers).table,
            "online_sales": changes.apply_online_sale_changes(t.online_sales, upto, t.books).table,
        }
        for name, table in tables.items():
            now = {r.id: tuple(r) for r in table.collect()}
            assert {r.id: tuple(r) for r in history.read_version(spark, store, name, int(day.strftime("%Y%m%d"))).collect()} == now
            row = found[day, name]
            prices = table.agg(F.sum("total_price")).first()[0] or 0
            assert (row.lines, row.amount) == (len(now), prices)
            if day == days[0]:
                edited = sum(before[name][k] != v for k, v in now.items())
                assert (row.edited, row.deleted) == (edited, len(before[name]) - len(now))
    stored = history.read_edits(spark, store, "online_sales").count()
    assert 0 < stored <= t.record_changes.where("target = 'online_sales'").count()
