"""Sorted outputs keep their order, and positions do not depend on partitioning."""

import os

from pyspark.sql import functions as F

from ledgerspark.functions.ranking import with_position
from ledgerspark.plans import reports


def test_ledger_is_newest_first(spark, data_dir):
    rows = reports.cash_ledger(spark, os.path.join(data_dir, "sf0.01")).collect()
    keys = [(r.record_date, r.id) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_histories_are_newest_entry_first(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for fn in (reports.offline_sales_history, reports.online_sales_history):
        ids = [r.id for r in fn(spark, root).collect()]
        assert ids == sorted(ids, reverse=True)


def test_position_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    expected = {r.id: r.pos for r in with_position(df, [F.col("k"), F.col("id")], num_partitions=1).collect()}
    for parts in (3, 8, 17):
        got = {r.id: r.pos for r in with_position(df.repartition(parts), [F.col("k"), F.col("id")], num_partitions=parts).collect()}
        assert got == expected
    assert sorted(expected.values()) == list(range(1, 5001))


def test_descending_position(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 20), (4, 30)], "id long, v int")
    got = {r.id: r.pos for r in with_position(df, [F.col("v"), F.col("id")], [False, True]).collect()}
    assert got == {2: 1, 4: 2, 3: 3, 1: 4}


def test_list_books_positions_follow_collated_names(spark, data_dir):
    rows = reports.list_books(spark, os.path.join(data_dir, "odd")).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
