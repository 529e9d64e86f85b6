"""What the jobs leave on disk, read back. All tables are small and made up for the tests."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerspark.operators.changes import PURGE_TOKEN
from ledgerspark.plans import maintenance, refresh, reports
from ledgerspark.sources.history import read_version
from ledgerspark.sources.snapshots import versions
from ledgerspark.sources.tables import SCHEMAS, scan_table
from ledgerspark.streaming.totals import KEPT_VERSIONS, read_daily_cash, start_daily_cash

AT, DAY = dt.datetime(2025, 8, 1, 9), dt.date(2025, 8, 1)


def book(number, name, price):
    return number, name, D(price), "Tersedia", None, None, None, None, None


def staged(kind, row_no, **cells):
    return 1, "f.xlsx", kind, AT, row_no, [(h.replace("_", " "), v) for h, v in cells.items()]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    order = {"buyer_id": 1, "items": [{"book_id": 3, "quantity": 1}]}
    shipped = {"buyer_name": "Eka", "buyer_address": "x", "transfer_date": "2025-08-02", "shipping_cost": 5, "book_id": 1}
    change = lambda n, target, action, ref, body=None: (n, 1, AT, target, action, ref, body and json.dumps(body))
    data = {
        "books": [book(1, "Alpha", 10), book(2, "Beta", 20)],
        "offline_buyers": [(1, "Ani", None, None), (2, "Budi", None, None)],
        "offline_sales": [(1, 1, 1, 1, D(10), "Lunas", AT), (2, 1, 1, 2, D(20), None, None)],
        "online_sales": [(1, "Caca", "x", 1, 1, D(5), D(15), DAY, AT), (2, "Caca", "x", 7, 1, None, D(15), None, AT)],
        "cash_records": [(1, "debit", "", D(7), "", DAY, AT)],
        "workbook_rows": [
            staged("books", 2, Nama="Gamma", Harga="30"), staged("books", 3, Nama="ALPHA", Harga="11"), staged("books", 4, Nama=""),
            staged("offline_sales", 5, Nama_Pembeli="Dodi", Nama_Kitab="gamma", Jumlah="2"), staged("offline_sales", 6, Nama_Pembeli="Dodi", Nama_Kitab="?", Jumlah="2"),
        ],
        "order_requests": [(1, "offline", AT, json.dumps(order)), (2, "online", AT, json.dumps(shipped)), (3, "online", AT, "{")],
        "record_changes": [
            change(1, "books", "delete", "2"), change(2, "books", "delete", "3"), change(3, "offline_buyers", "delete", "2"),
            change(4, "offline_sales", "update", "1", {"buyer_id": 3, "book_id": 3, "quantity": 1, "payment_status": "Lunas"}),
            change(5, "cash_records", "insert", "", {"type": "kredit", "amount": "2", "record_date": "2025-08-02"}),
        ],
    }
    folder = tmp_path_factory.mktemp("shop")
    for name, rows in data.items():
        twice = name in ("order_requests", "record_changes")
        spark.createDataFrame(rows * (1 + twice), SCHEMAS[name]).write.parquet(str(folder / name))
    return str(folder)


def test_refresh_writes_all_tables_rejects_and_outcomes(spark, root, tmp_path):
    target = str(tmp_path / "next")
    got = {r.table: tuple(r)[1:] for r in refresh.nightly_table_refresh(spark, root, target).collect()}
    assert got == {  # before, added, changed, removed, after, amount
        "books": (2, 1, 1, 1, 2, D("41.00")),
        "offline_buyers": (2, 1, 0, 1, 2, None),
        "offline_sales": (2, 2, 1, 0, 4, D("140.00")),
        "online_sales": (2, 1, 0, 0, 3, D("46.00")),
        "cash_records": (1, 1, 0, 0, 2, D("9.00")),
    }
    sold = {r.id: (r.buyer_id, r.book_id, r.total_price) for r in scan_table(spark, target, "offline_sales").collect()}
    assert sold == {1: (3, 3, D("30.00")), 2: (1, 1, D("20.00")), 3: (3, 3, D("60.00")), 4: (1, 3, D("30.00"))}
    rejected = spark.read.parquet(f"{target}/rejected_rows").select("row_no", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(4, "Nama kosong"), (6, "Kitab '?' tidak ditemukan")]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/rejected_requests").select("request_id", "reason").collect()] == [(3, "body_not_json_object")]
    outcomes = {r.change_id: r.outcome for r in spark.read.parquet(f"{target}/change_outcomes").collect()}
    assert outcomes == {1: "applied", 2: "blocked", 3: "applied", 4: "applied", 5: "applied"}


def test_sales_mart_has_a_folder_per_month(spark, root, tmp_path):
    target = tmp_path / "mart"
    assert reports.sales_mart(spark, root, str(target)).count() == 4
    assert sorted(p.name for p in target.iterdir() if p.is_dir()) == ["month=2025-08-01", "month=__HIVE_DEFAULT_PARTITION__"]


def test_sales_history_is_written_as_json_lines(spark, root, tmp_path):
    reports.write_sales_history(spark, root, str(tmp_path / "json"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "json")).collect()]
    assert len(lines) == 3  # the sale of an unknown book has no history row
    assert {"id": 2, "payment_status": None, "total_price": "20.00"}.items() <= next(x for x in lines if "address" in x and x["id"] == 2).items()


def test_purge_writes_empty_tables(spark, root, tmp_path):
    for confirm, left in ((PURGE_TOKEN, 0), ("no", 2)):
        target = str(tmp_path / confirm)
        maintenance.write_purged_tables(spark, root, target, confirm)
        assert [read_version(spark, target, name).count() for name in ("offline_sales", "offline_buyers")] == [left, left]


def test_a_stream_keeps_its_last_versions_only(spark, tmp_path):
    for n in range(6):
        entry = [(n, "debit", "", D(n), "", DAY, AT)]
        spark.createDataFrame(entry, SCHEMAS["cash_records"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "cash_records"))
    start_daily_cash(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"), max_files_per_trigger=1).awaitTermination()
    assert [tuple(r) for r in read_daily_cash(spark, str(tmp_path / "out")).collect()] == [(DAY, D("15.00"), D("0.00"), 6)]
    assert len(versions(spark, str(tmp_path / "out"))) == KEPT_VERSIONS
