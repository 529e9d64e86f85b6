"""Small hand-made tables with known answers, one case per business rule.

All names, addresses and amounts below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.money import format_amount, format_rupiah
from ledgerspark.operators import cash, catalog, changes, dashboard, imports, orders, sales
from ledgerspark.sources.tables import SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def t(spark):
    books = spark.createDataFrame(
        [
            (1, "Alpha Primer", D("25000.00"), "Tersedia", None, None, None, None, None),
            (2, "beta reader", D("12500.50"), "Tidak Tersedia", None, None, None, None, None),
            (3, "Gamma Primer", D("40000.00"), "Tersedia", None, None, None, None, None),
            (4, "Delta Notes", D("1999.99"), "Tersedia", None, None, None, None, None),
        ],
        SCHEMAS["books"],
    )
    buyers = spark.createDataFrame([(1, "Ani", "Jl. Satu", None), (2, "Budi", None, None), (3, "Citra", "", None)], SCHEMAS["offline_buyers"])
    offline = spark.createDataFrame(
        [
            (1, 1, 1, 2, D("50000.00"), "Lunas", T(2025, 8, 1, 9)),
            (2, 2, 3, 1, D("38000.00"), "Belum Lunas", T(2025, 8, 3, 23, 59, 59)),
            (3, 1, 1, 1, D("25000.00"), None, T(2025, 8, 4)),
        ],
        SCHEMAS["offline_sales"],
    )
    online = spark.createDataFrame(
        [
            (1, "Dewi", "x", 1, 1, D("5000.00"), D("30000.00"), dt.date(2025, 8, 1), T(2025, 8, 3, 10)),
            (2, "dewi", "x", 3, 1, D("10000.00"), D("50000.00"), dt.date(2025, 7, 31), T(2025, 8, 1, 10)),
            (3, "Eka", "x", 1, 2, D("8000.00"), D("58000.00"), dt.date(2025, 8, 3), T(2025, 8, 4, 10)),
            (4, "Eka", "x", 1, 1, None, D("25000.00"), None, T(2025, 8, 2, 10)),
        ],
        SCHEMAS["online_sales"],
    )
    ledger = spark.createDataFrame(
        [
            (1, "debit", "x", D("100000.00"), "Penjualan", dt.date(2025, 8, 1), None),
            (2, "kredit", "x", D("30000.00"), "Listrik", dt.date(2025, 8, 1), None),
            (3, "kredit", "x", D("90000.00"), "", dt.date(2025, 8, 2), None),
        ],
        SCHEMAS["cash_records"],
    )
    return dict(books=books, buyers=buyers, offline=offline, online=online, cash=ledger)


def test_daily_series_counts_online_lines_on_sale_day_when_transfer_in_range(t):
    rows = dashboard.daily_sales_series(t["offline"], t["online"], "2025-08-01", "2025-08-03").orderBy("day").collect()
    assert [(r.offline_revenue, r.online_revenue) for r in rows] == [
        (D("50000.00"), D("0.00")),
        (D("0.00"), D("0.00")),
        (D("38000.00"), D("30000.00")),
    ]


def test_daily_series_reversed_range_is_empty(t):
    assert dashboard.daily_sales_series(t["offline"], t["online"], "2025-08-03", "2025-08-01").count() == 0


def test_monthly_kpis_for_august(t):
    r = dashboard.monthly_kpis(t["books"], t["offline"], t["online"], "2025-08-15").collect()[0]
    assert (r.books, r.offline_revenue, r.online_revenue, r.shipping) == (4, D("113000.00"), D("88000.00"), D("13000.00"))


def test_cash_summary_whole_ledger_and_empty_month(t):
    r = cash.cash_summary(t["cash"]).collect()[0]
    assert (r.total_debit, r.total_kredit, r.total_kas, r.label) == (D("100000.00"), D("120000.00"), D("-20000.00"), "Saldo Negatif")
    r = cash.cash_summary(t["cash"], "2025-09-01", "2025-09-30").collect()[0]
    assert (r.total_debit, r.total_kredit, r.total_kas, r.label) == (D("0.00"), D("0.00"), D("0.00"), "Saldo Positif")


def test_ledger_order_and_report_footer(t):
    assert [r.id for r in cash.cash_ledger(t["cash"]).collect()] == [3, 2, 1]
    report = cash.cash_report(t["cash"]).collect()
    assert len(report) == 8
    assert report[0].__fields__ == ["Tanggal", "Jenis Transaksi", "Keterangan", "Kategori", "Jumlah"]
    assert [r["Tanggal"] for r in report[:3]] == ["02-08-2025", "01-08-2025", "01-08-2025"]
    assert [r["Tanggal"] for r in report[3:]] == ["", "RINGKASAN", "Total Debit", "Total Kredit", "Saldo Akhir"]
    assert report[7]["Jumlah"] == D("-20000.00") and report[4]["Jumlah"] is None


def test_online_buyers_ignore_case(t):
    assert [r.name for r in sales.online_buyers(t["online"]).collect()] == ["Dewi", "Eka"]


def test_badges_by_collated_name(t):
    got = {r.id: r.badge for r in catalog.catalog_badges(t["books"], 3).collect()}
    assert got == {1: "Baru", 2: "Stok Habis", 4: "Baru", 3: None}


def test_search_is_literal_and_case_insensitive(t):
    assert sorted(r.id for r in catalog.search_catalog(t["books"], "PRIMER", "all").collect()) == [1, 3]
    assert catalog.search_catalog(t["books"], "%", "all").count() == 0
    assert catalog.search_catalog(t["books"], "", "all").count() == 4


def test_search_hit_counts_zero_fill(t):
    got = {(r.term, r.facet): r.hits for r in catalog.search_hit_counts(t["books"], ["primer", "zzz"], ["all", "available"]).collect()}
    assert got == {("primer", "all"): 2, ("primer", "available"): 2, ("zzz", "all"): 0, ("zzz", "available"): 0}


def test_money_formats(spark):
    df = spark.createDataFrame([(D("1999.99"),), (D("12500.50"),), (D("40000.00"),), (D("-1999.99"),), (None,)], "v decimal(10,2)")
    got = [(r.a, r.b) for r in df.select(format_rupiah("v").alias("a"), format_amount("v").alias("b")).collect()]
    assert got[:4] == [("1.999", "Rp 1.999,99"), ("12.500", "Rp 12.500,5"), ("40.000", "Rp 40.000"), ("-1.999", "Rp -1.999,99")]
    assert got[4][0] == ""


def _requests(spark, bodies):
    rows = [(i + 1, ch, T(2025, 8, 1, 10, i), json.dumps(b) if isinstance(b, dict) else b) for i, (ch, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["order_requests"])


def test_online_order_splits_shipping_by_lines(spark, t):
    # A made-up order: three lines, shipping 10000.
    req = _requests(spark, [("online", {
        "buyer_name": "Fajar", "buyer_address": "x", "transfer_date": "2025-08-01", "shipping_cost": "10000",
        "items": [{"book_id": "1", "quantity": 2}, {"book_id": 3, "quantity": "1"}, {"book_id": 1, "quantity": 1}],
    })])
    rows = orders.online_order_entry(req, t["books"], t["online"]).orderBy("pos").collect()
    assert [r.shipping_cost for r in rows] == [D("3333.33")] * 3
    assert [r.total_price for r in rows] == [D("53333.33"), D("43333.33"), D("28333.33")]
    assert [r.id for r in rows] == [5, 6, 7]


def test_offline_order_with_unknown_book_is_rejected_whole(spark, t):
    req = _requests(spark, [("offline", {"buyer_id": "1", "items": [{"book_id": 1, "quantity": 1}, {"book_id": 99, "quantity": 1}]})])
    accepted, rejected = orders.price_offline_orders(req, t["books"], t["buyers"])
    assert accepted.count() == 0
    assert [r.reason for r in rejected.collect()] == ["book_unknown"]


def test_offline_order_defaults_and_empty_basket(spark, t):
    req = _requests(spark, [
        ("offline", {"buyer_id": 2, "items": [{"book_id": "3", "quantity": "2"}, {"book_id": "3", "quantity": "1"}]}),
        ("offline", {"buyer_id": 2, "items": []}),
        ("offline", "{not json"),
    ])
    rows = orders.offline_order_entry(req, t["books"], t["buyers"], t["offline"]).orderBy("pos").collect()
    assert [(r.book_id, r.quantity, r.total_price, r.payment_status) for r in rows] == [
        (3, 2, D("80000.00"), "Lunas"), (3, 1, D("40000.00"), "Lunas"),
    ]


def _workbook(spark, kind, header, rows, file_id=1):
    # Made-up workbook rows; the first data row of a sheet is row 2.
    data = [
        (file_id, f"f{file_id}.xlsx", kind, T(2025, 8, 1, 8, file_id), i + 2, [(h, v) for h, v in zip(header, r)])
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMAS["workbook_rows"])


def test_book_import_upserts_by_collated_name(spark, t):
    wb = _workbook(spark, "books", ["Nama", "Harga"], [("New", "10"), ("NEW", "20"), ("New", ""), ("alpha primer", "26000"), ("", "5")])
    books = {r.id: r for r in imports.import_books(t["books"], wb).collect()}
    assert books[5].name == "New" and books[5].price == D("20.00") and books[5].availability == "Tersedia"
    assert books[1].name == "Alpha Primer" and books[1].price == D("26000.00")
    outcomes = [r.outcome for r in imports.import_books_outcomes(t["books"], wb).orderBy("row_no").collect()]
    assert outcomes == ["imported", "updated", "dropped", "updated", "dropped"]


def test_offline_import_creates_buyer_at_first_checked_row(spark, t):
    wb = _workbook(
        spark, "offline_sales", ["Nama Pembeli", "Nama Kitab", "Jumlah", "Alamat"],
        [("Fajar", "Missing", "1", "address A"), ("Fajar", "Alpha Primer", "2", "address B"), ("Gita", "Alpha Primer", "")],
    )
    out = imports.import_offline_sales(t["offline"], t["buyers"], t["books"], wb, "2026-07-01")
    new_buyers = [(r.id, r.name, r.address) for r in out["buyers"].collect()]
    assert new_buyers == [(4, "Fajar", "address A")]
    sold = out["sales"].collect()
    assert [(r.id, r.buyer_id, r.total_price, r.payment_status) for r in sold] == [(4, 4, D("50000.00"), "Lunas")]
    warnings = sorted(r.warning for r in imports.import_warnings(out["rejected"]).collect())
    assert warnings == ["Baris 2: Kitab 'Missing' tidak ditemukan", "Baris 4: Jumlah kosong"]


def test_online_import_defaults(spark, t):
    wb = _workbook(spark, "online_sales", ["Nama Pembeli", "Nama Kitab", "Jumlah"], [("Hana", "alpha primer", "2.9")])
    r = imports.import_online_sales(t["online"], t["books"], wb, "2026-07-01")["sales"].collect()[0]
    assert (r.quantity, r.shipping_cost, r.total_price, r.transfer_date, r.buyer_address) == (
        2, D("15000.00"), D("65000.00"), dt.date(2026, 7, 1), "",
    )


def _changes(spark, rows):
    data = [
        (i + 1, 1, T(2025, 9, 1, 10, i), target, action, ref, json.dumps(body) if body is not None else None)
        for i, (target, action, ref, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMAS["record_changes"])


def test_edit_reprices_at_todays_price(spark, t):
    ch = _changes(spark, [("offline_sales", "update", " 2 ", {"buyer_id": "2", "book_id": "3", "quantity": "1", "payment_status": "Lunas"})])
    res = changes.apply_offline_sale_changes(t["offline"], ch, t["books"], t["buyers"])
    row = [r for r in res.table.collect() if r.id == 2][0]
    assert (row.total_price, row.payment_status, row.sale_date) == (D("40000.00"), "Lunas", T(2025, 8, 3, 23, 59, 59))


def test_edited_table_stays_spread_over_tasks(spark, t):
    # All rows come from the first of eight parts, as from a file with a single row group.
    given = {"buyer_id": 1, "book_id": 1, "quantity": 1, "total_price": 5, "payment_status": "Lunas", "sale_date": None}
    types = {f.name: f.dataType for f in t["offline"].schema}
    sales = spark.range(0, 64_000, 1, 8).where("id < 8000").select("id", *[F.lit(v).cast(types[c]).alias(c) for c, v in given.items()])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        table = changes.apply_offline_sale_changes(sales, _changes(spark, [("offline_sales", "delete", "5", None)]), t["books"], t["buyers"]).table
        sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sum(sizes) == 7999 and max(sizes) < 2000


def test_buyer_delete_guard(spark, t):
    ch = _changes(spark, [("offline_buyers", "delete", "1", None), ("offline_buyers", "delete", "3", None)])
    res = changes.apply_buyer_changes(t["buyers"], ch, t["offline"])
    assert sorted(r.id for r in res.table.collect()) == [1, 2]
    got = {r.id: (r.outcome, r.guard_count) for r in res.outcomes.collect()}
    assert got == {1: ("refused", 2), 3: ("applied", None)}


def test_book_delete_guard_and_unknown_id(spark, t):
    ch = _changes(spark, [("books", "delete", "1", None), ("books", "delete", "4", None), ("books", "delete", "99", None)])
    res = changes.apply_book_changes(t["books"], ch, t["offline"], t["online"])
    assert sorted(r.id for r in res.table.collect()) == [1, 2, 3]
    assert {r.id: r.outcome for r in res.outcomes.collect()} == {1: "blocked", 4: "applied", 99: "not_found"}


def test_rename_to_a_taken_name_is_rejected_until_freed(spark, t):
    ch = _changes(spark, [
        ("books", "update", "2", {"name": "ALPHA primer", "price": "1", "availability": "Tersedia"}),
        ("books", "update", "1", {"name": "Omega", "price": "1", "availability": "Tersedia"}),
        ("books", "update", "2", {"name": "Álpha Primer", "price": "2", "availability": "Tersedia"}),
        ("books", "insert", "", {"name": "omega", "price": "3", "availability": "Tersedia"}),
        ("books", "insert", "", {"name": "Zeta", "price": "4", "availability": "Tersedia"}),
    ])
    res = changes.apply_book_changes(t["books"], ch, t["offline"], t["online"])
    assert [r.outcome for r in res.outcomes.orderBy("o").collect()] == ["rejected", "applied", "applied", "rejected", "applied"]
    names = {r.id: r.name for r in res.table.collect()}
    assert names == {1: "Omega", 2: "Álpha Primer", 3: "Gamma Primer", 4: "Delta Notes", 5: "Zeta"}


def test_cash_changes_insert_update_delete(spark, t):
    ch = _changes(spark, [
        ("cash_records", "insert", "", {"type": "debit", "amount": "500", "description": "d", "record_date": "2025-09-01"}),
        ("cash_records", "update", "4", {"type": "kredit", "amount": "7", "description": "e", "record_date": "2025-09-02"}),
        ("cash_records", "update", "1", {"type": "other", "amount": "7", "description": "e", "record_date": "2025-09-02"}),
        ("cash_records", "delete", "2", None),
        ("cash_records", "delete", "2", None),
    ])
    res = changes.apply_cash_changes(t["cash"], ch)
    rows = {r.id: r for r in res.table.collect()}
    assert sorted(rows) == [1, 3, 4]
    assert (rows[4].type, rows[4].amount, rows[4].category, rows[4].created_at) == ("kredit", D("7.00"), "", T(2025, 9, 1, 10, 0))
    assert rows[1].type == "debit"
    assert [r.outcome for r in res.outcomes.orderBy("o").collect()] == ["applied", "applied", "rejected", "applied", "not_found"]
