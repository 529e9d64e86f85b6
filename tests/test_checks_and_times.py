"""Table constraints, form rules, time zones, ids and the purge, on small made-up tables."""

import datetime as dt
import json
from decimal import Decimal as D

from ledgerspark.operators import changes, quality
from ledgerspark.plans import operations
from ledgerspark.sources.snapshots import write_table
from ledgerspark.sources.tables import SCHEMAS, scan_table

DAY, NOON = dt.date(2025, 8, 1), dt.datetime(2025, 8, 1, 12, 0, 0, 7)


def tables(spark):
    long = "x" * 256
    data = {
        "books": [
            (1, "Kitab", D(1), "Tersedia", None, None, None, None, None),
            (2, "KITÁB", D(1), "y" * 51, long, None, None, None, long),
            (3, None, None, "tersedia", "x" * 255, None, None, None, None),
        ],
        "offline_buyers": [(1, "Ani", None, "z" * 101), (2, "ani", None, None), (3, "Budi", None, None)],
        "offline_sales": [(1, 3, 1, 0, D(1), None, NOON), (2, 8, 9, 1, D(1), "lunas", None), (3, None, None, None, None, "Lunas", NOON)],
        "online_sales": [(1, long, None, 9, -1, D(-5), D(1), None, NOON), (2, "", "", 1, 1, None, D(1), None, NOON)],
        "cash_records": [(1, "Debit", "", D(-1), "c" * 101, DAY, NOON), (2, None, None, None, None, None, None)],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


def test_every_constraint_is_checked(spark):
    found = quality.validate_business_tables(tables(spark))
    assert {tuple(r) for r in found.collect()} == {
        ("books", 3, "not_null", "name"), ("books", 3, "not_null", "price"), ("books", 2, "length", "availability"),
        ("books", 2, "length", "link_ig"), ("books", 2, "length", "image_filename"),
        ("books", 1, "unique", "name"), ("books", 2, "unique", "name"),
        ("offline_buyers", 1, "length", "dormitory"), ("offline_buyers", 1, "unique", "name"), ("offline_buyers", 2, "unique", "name"),
        ("offline_sales", 2, "enum", "payment_status"), ("offline_sales", 2, "foreign_key", "book_id"), ("offline_sales", 2, "foreign_key", "buyer_id"),
        *(("offline_sales", 3, "not_null", c) for c in ("buyer_id", "book_id", "quantity", "total_price")),
        ("online_sales", 1, "length", "buyer_name"), ("online_sales", 1, "not_null", "buyer_address"), ("online_sales", 1, "foreign_key", "book_id"),
        ("cash_records", 1, "enum", "type"), ("cash_records", 1, "length", "category"),
        *(("cash_records", 2, "not_null", c) for c in ("type", "description", "amount", "record_date")),
    }
    clean, bad = quality.quarantine(tables(spark)["offline_sales"], "offline_sales", found)
    assert [r.id for r in clean.collect()] == [1] and sorted(r.id for r in bad.collect()) == [2, 3]


def test_each_table_is_validated_in_few_scans(spark, tmp_path):
    for name, df in tables(spark).items():
        df.write.parquet(str(tmp_path / name))
    plan = operations.validate_business_tables(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") <= 15


def test_form_rules(spark):
    t = tables(spark)
    quotes = [(n, NOON, "x", grams, None) for n, grams in enumerate([99, 100, 30000, 30001, None], 1)]
    bodies = [{"items": [{"book_id": b, "quantity": 1} for b in ids]} for ids in ([1], [1, 3, 2], [9])]
    requests = [(n, "offline", NOON, json.dumps(b)) for n, b in enumerate(bodies, 1)]
    found = quality.form_rule_violations(
        t["offline_sales"], t["online_sales"], t["cash_records"], spark.createDataFrame(quotes, SCHEMAS["quote_log"]),
        spark.createDataFrame(requests * 2, SCHEMAS["order_requests"]), t["books"],
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("cash_records", 1, "amount"), ("offline_sales", 1, "quantity"), ("online_sales", 1, "quantity"), ("online_sales", 1, "shipping"),
        ("order_requests", 2, "book"), ("quote_log", 1, "weight"), ("quote_log", 4, "weight"),
    ]


def test_times_are_written_in_utc_and_back(spark, tmp_path):
    for name, df in tables(spark).items():
        write_table(df, f"{tmp_path}/first/{name}")
    operations.write_converted_tables(spark, f"{tmp_path}/first", f"{tmp_path}/utc")
    operations.write_converted_tables(spark, f"{tmp_path}/utc", f"{tmp_path}/back", quality.to_local)
    in_utc = scan_table(spark, f"{tmp_path}/utc", "offline_sales").orderBy("id").collect()
    assert [r.sale_date for r in in_utc] == [NOON - dt.timedelta(hours=7), None, NOON - dt.timedelta(hours=7)]
    for name in quality.TIMES:
        first, back = (scan_table(spark, f"{tmp_path}/{place}", name) for place in ("first", "back"))
        assert first.exceptAll(back).count() == 0 and back.count() == first.count()


def test_new_ids_follow_arrival(spark):
    late, early = NOON, NOON - dt.timedelta(days=1)
    data = [(7, late, "insert", "books"), (5, late, "insert", "books"), (9, early, "insert", "books"), (1, early, "update", "books"), (2, early, "insert", "cash_records")]
    log = spark.createDataFrame([(n, 1, at, target, action, "", "{}") for n, at, action, target in data * 2], SCHEMAS["record_changes"])
    assert sorted(tuple(r) for r in changes.assign_ids(tables(spark)["books"], log).collect()) == [(5, 5), (7, 6), (9, 4)]


def test_purge_needs_the_exact_token(spark):
    t = tables(spark)
    report, sales, buyers = changes.purge_buyers(t["offline_buyers"], t["offline_sales"], "DELETE_ALL_BUYERS")
    assert [tuple(r) for r in report.collect()] == [(True, 3, 3)] and sales.count() == buyers.count() == 0
    report, sales, buyers = changes.purge_buyers(t["offline_buyers"], t["offline_sales"], "delete_all_buyers")
    assert [tuple(r) for r in report.collect()] == [(False, 0, 0)] and sales.count() == buyers.count() == 3
