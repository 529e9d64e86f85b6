"""Workbook rows read, checked, matched and counted: small made-up workbooks with literal answers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerspark.operators import imports
from ledgerspark.sources.tables import SCHEMAS

SALES = ["Nama Pembeli", "Nama Kitab", "Jumlah"]


def sheet(number, kind, headers, *cells, hour=8):
    at = dt.datetime(2025, 8, 1, hour)
    return [(number, "f.xlsx", kind, at, n, list(zip(headers, row))) for n, row in enumerate(cells, 2)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark):
    data = [
        *sheet(1, "books", ["Nama", "Harga", "Nama"], (" Alpha ", "25.000", "x"), ("beta", "abc", ""), ("ÁLPHA", "", ""), ("", "1", ""), ("Beta", "+2.5", "")),
        *sheet(2, "buyers", ["Nama", "alamat"], ("Ani", "x"), ("ANI", "y"), ("Caca", "z"), hour=9),
        *sheet(3, "offline_sales", [*SALES, "Status Pembayaran", "Alamat"], ("Ani", "alpha", "2.9", "lunas", "a"), ("Dodi", "Alphá", "1", "later", "b"), ("dodi", "none", "1", "Lunas", "c"), ("Eka", "alpha", "x", "Lunas", "d")),
        *sheet(4, "online_sales", [*SALES, "Ongkir", "Tanggal Transfer"], ("F", "alpha", "1", "9.5", "03-08-2025"), ("F", "alpha", "1", "", "25/08/2025"), ("F", "alpha", "1", "5", "2025-08-03 10:00"), ("F", "", "1", "5", "31-31-2025"), ("F", "alpha", "1", "5", "")),
        *sheet(5, "buyers", ["Nama", "alamat"], ("Ani", "x"), ("ANI", "y"), ("Caca", "z"), hour=7),
        *sheet(6, "buyers", ["Nama", "alamat"], ("Ani", "x"), ("ANI", "y"), ("Caca", "Z")),
        *sheet(7, "online_sales", ["Nama Kitab", "Jumlah", "Catatan"], ("alpha", "1", "")),
    ]
    return spark.createDataFrame(data, SCHEMAS["workbook_rows"])


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame([(4, "Alpha", D("10.00"), "Habis", None, None, None, None, None)], SCHEMAS["books"])


@pytest.fixture(scope="module")
def buyers(spark):
    return spark.createDataFrame([(1, "Áni", None, "D1")], SCHEMAS["offline_buyers"])


def test_cells_become_typed_fields(staged):
    got = {(r.file_id, r.row_no): tuple(r)[3:] for r in imports.clean_workbook_cells(staged).collect()}
    assert got[1, 2] == ("Alpha", None, None, D("25.00"), False, False)
    assert got[1, 3] == ("beta", None, None, None, False, True)
    assert got[1, 4] == ("ÁLPHA", None, None, None, False, True)
    assert got[1, 5][4:] == (True, False)
    assert got[3, 2] == ("Ani", "alpha", 2, None, False, False)
    assert got[4, 3] == ("F", "alpha", 1, None, False, True)
    assert got[7, 2] == (None, "alpha", 1, None, True, False)


def test_dates_are_read_month_first_when_unclear(staged):
    day = dt.date(2025, 8, 3)
    assert [r[2:] for r in rows(imports.parse_workbook_dates(staged))] == [
        ("03-08-2025", dt.date(2025, 3, 8)), ("25/08/2025", dt.date(2025, 8, 25)), ("2025-08-03 10:00", day), ("31-31-2025", None), ("", None),
    ]
    assert rows(imports.swapped_transfer_dates(staged)) == [(4, 2, "03-08-2025", dt.date(2025, 3, 8), day)]


def test_first_spelling_and_last_row_of_a_name(staged):
    assert rows(imports.latest_row_per_name(staged)) == [
        ("books", "Alpha", 1, 4, 2), ("books", "beta", 1, 6, 2), ("buyers", "Ani", 2, 3, 6), ("buyers", "Caca", 2, 4, 3),
    ]


def test_layouts_are_checked_and_bad_files_set_apart(staged):
    got = {r.file_id: tuple(r)[2:] for r in imports.validate_workbook_layout(staged).collect()}
    assert got[1] == ([], [], ["Nama"]) and got[2] == ([], ["alamat"], []) and got[7] == (["Nama Pembeli"], ["Catatan"], [])
    good, bad = imports.quarantine_bad_layouts(staged)
    assert {r.file_id for r in bad.collect()} == {7} and good.count() + bad.count() == staged.count()


def test_repeated_uploads_point_to_the_earliest(staged):
    assert rows(imports.repeated_workbook_uploads(staged)) == [(2, 5, "buyers", 3)]


def test_books_and_buyers_are_found_by_name(staged, books, buyers):
    found = {(r.file_id, r.row_no): (r.book_id, r.price) for r in imports.resolve_books(staged, books).collect()}
    assert found[3, 3] == (4, D("10.00")) and found[3, 4] == (None, None) and (4, 5) not in found
    assert rows(imports.resolve_buyers(staged, buyers)) == [("Dodi", "b", 3, 3)]


def test_buyer_import_keeps_id_spelling_and_dormitory(spark, buyers):
    data = sheet(1, "buyers", ["Nama", "Alamat"], ("ANI", "old"), ("Budi", "x"), ("ani", " new "), ("budi", ""), (" ", "y"))
    assert rows(imports.import_buyers(buyers, spark.createDataFrame(data, SCHEMAS["workbook_rows"]))) == [(1, "Áni", "new", "D1"), (2, "Budi", "", None)]


def test_outcomes_add_up_to_the_rows_of_each_file(staged, books, buyers):
    assert rows(imports.master_import_outcomes(staged, books, buyers)) == [
        (1, "books", 1, 1, 3), (2, "buyers", 0, 3, 0), (5, "buyers", 1, 2, 0), (6, "buyers", 0, 3, 0),
    ]
    assert rows(imports.import_outcome_counts(staged, books)) == [(3, "offline_sales", 4, 1, 3), (4, "online_sales", 5, 3, 2), (7, "online_sales", 1, 0, 1)]
    rejects = [(r[0], r[1], r[3]) for r in rows(imports.master_import_rejects(staged))]
    assert rejects == [(1, 3, "Harga tidak valid"), (1, 4, "Harga tidak valid"), (1, 5, "Nama kosong")]


def test_a_quantity_of_any_size_is_a_number(spark, books, buyers):
    upload = sheet(9, "offline_sales", SALES, ("Eka", "alpha", "9000000000"), ("Fitri", "alpha", "9e9"))
    staged = spark.createDataFrame(upload, SCHEMAS["workbook_rows"])
    assert [r.name for r in imports.resolve_buyers(staged, buyers).collect()] == ["Eka"]
    assert rows(imports.import_outcome_counts(staged, books)) == [(9, "offline_sales", 2, 1, 1)]
    reasons = {r.row_no: r.reason for r in imports.offline_import_rejects(staged, books).collect()}
    assert reasons == {2: "Total Harga melebihi batas", 3: "Jumlah tidak valid"}
