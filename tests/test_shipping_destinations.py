"""Where shipped orders go: places found in free-text addresses, and what shipping lacked."""

from decimal import Decimal

from ledgerspark.operators import sales, shipping


def test_orders_count_once_at_the_longest_place(spark):
    # Made-up addresses, areas and prices.
    lines = [
        ("A", "Jl. Satu, SARI,  Kab. Timur", "5"),
        ("A", "Jl. Satu, SARI,  Kab. Timur", "2"),  # the same order: 7 in all
        ("B", "Jl. Dua, Sari, kab. timur", None),
        ("C", "jl. tiga, sari, kab. barat", "1"),
        ("D", "Ba", "3"),
        ("E", "", "4"),
    ]
    online = spark.createDataFrame(lines, "buyer_name string, buyer_address string, cost string").selectExpr(
        "buyer_name", "buyer_address", "cast(cost as decimal(10,2)) shipping_cost", "date'2026-01-02' transfer_date",
        "timestamp_ntz'2026-01-02 10:00:00' sale_date", "1 quantity", "cast(9 as decimal(10,2)) total_price", "1L id",
    )
    areas = spark.createDataFrame([("a", "Sari, Kab. Timur, Jawa. 1"), ("b", "SARI, kab. timur, Jawa. 2"), ("c", "Sari"), ("d", " , ,x"), ("e", "")], "id string, name string")
    card = [(1, "AR0000001", "a", "JNE", "9"), (2, "AR0000001", "b", "jnt", "8"), (3, "other", "b", "jnt", "1"), (4, "AR0000001", "b", "else", "1")]
    rates = spark.createDataFrame(card, "pos int, origin_area_id string, destination_area_id string, company string, price string")
    rates = rates.withColumn("price", rates.price.cast("decimal(10,2)"))
    found = shipping.shipping_by_destination(sales.online_orders(online), areas, rates).collect()
    assert {r.place: tuple(r)[1:] for r in found} == {
        "sari, kab. timur": (2, Decimal(7), Decimal(8), 1, Decimal(1)),
        "sari": (1, Decimal(1), None, 0, Decimal(0)),
        None: (2, Decimal(7), None, 0, Decimal(0)),
    }
    assert shipping.shipping_by_destination(sales.online_orders(online.limit(0)), areas, rates).count() == 0
    assert [r.orders for r in shipping.shipping_by_destination(sales.online_orders(online), areas.limit(0), rates).collect()] == [5]
