"""Order intake over several files, stopped and started again; tables under every kind of root."""

import datetime as dt
import json

import pytest

from ledgerspark.sources import history
from ledgerspark.sources.tables import SCHEMAS, scan_table
from ledgerspark.streaming.intake import create_store, read_intake_lines, start_order_intake, take_orders
from ledgerspark.streaming.sources import stream_table


def request(number, day, items=((1, 2),)):
    body = {"buyer_id": 1, "items": [{"book_id": b, "quantity": q} for b, q in items]}
    return number, "offline", dt.datetime(2026, 3, day, 9), json.dumps(body)


def test_each_request_is_entered_once_however_late(spark, tmp_path):
    # Made-up requests: number 3 is weeks older than the rest, 1 and 5 come again, 5 has no items.
    first = [[request(1, 30)], [request(2, 31)], [request(3, 2)], [request(5, 30, ())]]
    later = [[request(1, 30), request(4, 1)], [request(5, 30, ()), request(6, 31), request(6, 31)]]
    books = spark.createDataFrame([(1, "A", 10, "Tersedia")], "id long, name string, price int, availability string")
    books = books.withColumn("price", books.price.cast("decimal(10,2)"))
    buyers = spark.createDataFrame([(1, "Umum")], "id long, name string")
    store = str(tmp_path / "store")
    sold = spark.createDataFrame([(70, 1, 1, 1, None, "Lunas", None)], SCHEMAS["offline_sales"])
    create_store(spark, store, {"offline_sales": sold, "online_sales": spark.createDataFrame([], SCHEMAS["online_sales"])})
    folder = tmp_path / "in" / "order_requests"
    for files in (first, later):
        for rows in files:
            spark.createDataFrame(rows, SCHEMAS["order_requests"]).coalesce(1).write.mode("append").parquet(str(folder))
        query = start_order_intake(
            spark, str(tmp_path / "in"), books, buyers, store, str(tmp_path / "state"), max_files_per_trigger=1
        )
        query.awaitTermination()
    # A batch that is replayed after its commit adds nothing.
    take_orders(spark.createDataFrame(first[0] + later[0], SCHEMAS["order_requests"]), books, buyers, store)
    assert sorted(r.request_id for r in read_intake_lines(spark, store).collect()) == [1, 2, 3, 4, 6]
    sales = history.read_version(spark, store, "offline_sales")
    assert sorted(r.id for r in sales.collect()) == [70, 71, 72, 73, 74, 75]
    assert [r.total_price for r in sales.where("id > 70").collect()] == [20] * 5
    assert history.read_version(spark, store, "online_sales").count() == 0


def test_a_batch_that_stops_midway_is_taken_in_whole_when_replayed(spark, tmp_path, monkeypatch):
    books = spark.createDataFrame([(1, "A", "10")], "id long, name string, price string").selectExpr("id", "name", "cast(price as decimal(10,2)) price")
    buyers = spark.createDataFrame([(1, "Umum")], "id long, name string")
    store = str(tmp_path / "store")
    create_store(spark, store, {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("offline_sales", "online_sales")})
    batch = spark.createDataFrame([request(1, 30), request(2, 30, ((1, 1), (1, 3)))], SCHEMAS["order_requests"])
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(history, "_commit", lambda *_: 1 / 0)  # after all files are written
        take_orders(batch, books, buyers, store)
    assert history.read_version(spark, store, "offline_sales").count() == 0
    for _ in range(2):
        take_orders(batch, books, buyers, store)
    lines = history.read_version(spark, store, "offline_sales").orderBy("id").collect()
    assert [(r.id, r.quantity) for r in lines] == [(1, 2), (2, 1), (3, 3)]


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("name", ["areas", "areas.parquet"])
def test_tables_are_found_in_both_layouts(spark, tmp_path, scheme, name):
    spark.createDataFrame([("AR1", "x")], SCHEMAS["areas"]).write.parquet(str(tmp_path / name))
    root = f"{scheme}{tmp_path}"
    assert scan_table(spark, root, "areas").count() == 1
    query = stream_table(spark, root, "areas").writeStream.format("memory").queryName("areas").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("areas").count() == 1
