"""Order requests, courier quotes and images: small tables with literal answers.

All requests, replies, names and files are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerspark.operators import assets, orders, shipping
from ledgerspark.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 8, 1, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def books(spark):
    data = [(1, "A", D("100.00"), "tersedia"), (2, "B", D("30.50"), "Habis"), (3, "C", D("7.00"), "Tersedia")]
    return spark.createDataFrame([(*b, None, None, None, None, None) for b in data], SCHEMAS["books"])


@pytest.fixture(scope="module")
def requests(spark):
    item = lambda book, quantity: {"book_id": book, "quantity": quantity}
    bodies = [
        (1, "offline", {"buyer_id": 1, "items": [item("1", 2), item(2, "5"), item(3, "x"), item(1, 1)]}),
        (2, "online", {"shipping_cost": "100.99", "items": [item(3, 2), item(1, 1), item(9, 1)]}),
        (3, "online", {"shipping_cost": 10, "book_id": "3", "quantity": "4"}),
        (4, "online", {"shipping_cost": "free", "items": [], "book_id": 1, "quantity": 1}),
        (5, "offline", {"buyer_id": 1}),
        (6, "offline", "[1, 2]"),
        (7, "online", '{"items": [{"boo'),
    ]
    data = [(n, channel, NOON, json.dumps(b) if isinstance(b, dict) else b) for n, channel, b in bodies]
    again = (2, "online", NOON, data[1][3])
    return spark.createDataFrame([*data, again, again], SCHEMAS["order_requests"])


def test_requests_are_read_into_lines(requests):
    assert rows(orders.parse_order_requests(requests)) == [
        (1, "offline", 1, 1, 2), (1, "offline", 2, 2, 5), (1, "offline", 3, 3, None), (1, "offline", 4, 1, 1),
        (2, "online", 1, 3, 2), (2, "online", 2, 1, 1), (2, "online", 3, 9, 1), (3, "online", 1, 3, 4), (4, "online", 1, 1, 1),
    ]
    assert sorted(r.request_id for r in orders.unparsable_requests(requests).collect()) == [6, 7]


def test_repeated_deliveries_are_listed(requests):
    assert rows(orders.order_retry_dedup(requests)) == [(2, "online", 3, NOON)]


def test_shipping_is_split_over_lines_not_units(requests):
    assert rows(orders.allocate_shipping(requests)) == [
        (2, 1, 3, D("33.66")), (2, 2, 3, D("33.66")), (2, 3, 3, D("33.66")), (3, 1, 1, D("10.00")),
    ]


def test_basket_totals_count_available_books_only(requests, books):
    assert rows(orders.offline_basket_totals(requests, books)) == [(1, D("300.00")), (5, D("0.00"))]
    assert rows(orders.online_basket_totals(requests, books)) == [
        (2, D("114.00"), 100, D("214.00")), (3, D("28.00"), 10, D("38.00")), (4, D("100.00"), 0, D("100.00")),
    ]


def test_pairs_of_books_count_once_per_request(requests, books):
    assert rows(orders.books_bought_together(requests, books)) == [(1, 2, 1), (1, 3, 2), (2, 3, 1)]


@pytest.fixture(scope="module")
def quotes(spark):
    offer = lambda company, price, days: {"company": company, "type": "reg", "description": "d", "price": price, "estimation_day": days}
    replies = [
        (1, "X", 500, {"success": True, "pricing": [offer("jne", 9000, "2 hari hari"), offer("jnt", "8000.50", None), offer("tiki", 8000.5, ""), offer("pos", None, "1 - 2 hari")]}),
        (2, "X", 1001, {"success": False, "error": "no such area"}),
        (3, "Y", None, {"success": False}),
        (4, "X", 1000, {"success": True, "pricing": []}),
        (5, "", 5, "oops"),
        (6, "X", 1, None),
    ]
    data = [(n, NOON, area, grams, json.dumps(r) if isinstance(r, dict) else r) for n, area, grams, r in replies]
    return spark.createDataFrame(data, SCHEMAS["quote_log"])


def test_replies_become_services_or_errors(quotes):
    got = rows(shipping.unpack_quote_responses(quotes))
    assert [(r[0], r[1], r[2], r[5], r[7]) for r in got] == [
        (1, 1, "jne", D("9000.00"), None), (1, 2, "jnt", D("8000.50"), None), (1, 3, "tiki", D("8000.50"), None), (1, 4, "pos", None, None),
        (2, None, None, None, "no such area"), (3, None, None, None, "Gagal mengambil data ongkir. Periksa kembali input Anda."),
    ]


def test_services_are_ranked_and_cleaned(quotes):
    assert [(r[1], r[3]) for r in rows(shipping.rank_quotes(quotes))] == [(1, 3), (2, 1), (3, 2), (4, 4)]
    assert rows(shipping.normalize_quotes(quotes)) == [(1, 1, "JNE", "2 hari"), (1, 2, "JNT", "-"), (1, 3, "TIKI", "-"), (1, 4, "POS", "1 - 2")]


@pytest.fixture(scope="module")
def rates(spark):
    data = [
        (1, "AR0000001", "X", "JNE", "reg", "d", 1, 1000, D("9000.00"), "2 hari"),
        (2, "AR0000001", "X", "jnt", "reg", "d", 1, 1000, D("8000.00"), None),
        (3, "AR0000001", "X", "sicepat", "reg", "d", 1, 1000, D("8000.00"), "1 hari"),
        (4, "AR0000001", "X", "jnt", "reg", "d", 1001, 2000, D("9500.00"), ""),
        (5, "AR0000001", "X", "pos", "reg", "d", 1, 2000, D("1.00"), ""),
        (6, "AR0000002", "X", "jnt", "reg", "d", 1, 2000, D("2.00"), ""),
    ]
    return spark.createDataFrame(data, SCHEMAS["rate_card"])


def test_quotes_come_from_the_band_that_holds_the_weight(quotes, rates):
    got = [(r[0], r[1], r[2], r[6], r[7]) for r in rows(shipping.quote_shipping(quotes, rates))]
    light = [(1, "JNE", "2", 3), (2, "JNT", "-", 1), (3, "SICEPAT", "1", 2)]
    assert got == [(1, *r) for r in light] + [(2, 4, "JNT", "-", 1)] + [(4, *r) for r in light] + [(6, *r) for r in light]


def test_cheapest_courier_takes_the_first_of_equal_prices(rates):
    assert rows(shipping.cheapest_courier_per_area(rates)) == [
        ("X", 1, 1000, "jnt", "reg", D("8000.00"), 3), ("X", 1001, 2000, "jnt", "reg", D("9500.00"), 1),
    ]


def test_area_search_is_literal_and_needs_three_characters(spark):
    areas = spark.createDataFrame([("a", "Sumber 50%"), ("b", "KEC SUMBER"), ("c", "Ciamis")], SCHEMAS["areas"])
    got = rows(shipping.search_areas(areas, ["sumBER", "ci", "", "50%", "%%%", "c s"]))
    assert got == [("50%", "a", "Sumber 50%"), ("c s", "b", "KEC SUMBER"), ("sumBER", "a", "Sumber 50%"), ("sumBER", "b", "KEC SUMBER")]


def test_images_are_accepted_named_counted_and_compared_with_books(spark):
    limit = 16 * 1024 * 1024
    data = [
        (1, "../Kitāb  baru.PNG", limit, NOON, 1), (2, "b.jpg", 5, NOON, 2), (3, "c.png", limit + 1, NOON, 1),
        (4, "png", 5, NOON, 1), (5, "d.png.exe", 5, NOON, 1), (6, "e.jpg", 0, NOON, None), (7, "f.png", 1, NOON, 9),
    ]
    uploads = spark.createDataFrame(data, SCHEMAS["uploads"])
    at = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp())
    assert rows(assets.ingest_uploads(uploads)) == [
        (1, 1, f"{at}_Kitab_baru.PNG"), (2, 2, f"{at}_b.jpg"), (6, None, f"{at}_e.jpg"), (7, 9, f"{at}_f.png"),
    ]
    assert [(r[0], r[2]) for r in rows(assets.rejected_uploads(uploads))] == [(3, "too_large"), (4, "no_extension"), (5, "extension_not_allowed")]
    assert rows(assets.upload_manifest(uploads)) == [("jpg", 2, 5), ("png", 2, limit + 1)]
    shown = spark.createDataFrame([(1, None), (2, f"{at}_b.jpg")], "id long, image_filename string")
    assert [(r[0], r[3]) for r in rows(assets.stale_assets(uploads, shown))] == [(1, "replaced"), (7, "book_deleted")]
