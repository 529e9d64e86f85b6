"""Order entry on both channels: validation, pricing, shipping split and new ids.

An order is accepted or rejected whole. Accepted orders give one sale line per
item, priced at the book's current price; online orders split their shipping
evenly over their lines (not units), each share rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_iso_date
from ledgerspark.functions.numbers import MONEY, line_total, read_decimal, read_id, read_int
from ledgerspark.functions.ranking import with_position
from ledgerspark.operators.catalog import is_available_ci
from ledgerspark.sources.requests import order_lines, parse_bodies

SUM_MONEY = "decimal(20,2)"
PAYMENT_STATUSES = ("Lunas", "Belum Lunas")
DEFAULT_STATUS = "Lunas"


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """Typed item lines of every distinct request whose body is a JSON object."""
    lines = order_lines(parse_bodies(requests).where("parsed"))
    return lines.select(
        "request_id",
        "channel",
        "pos",
        read_id("item_book_id").alias("book_id"),
        read_int("item_quantity").alias("quantity"),
    )


def unparsable_requests(requests: DataFrame) -> DataFrame:
    """Quarantine: distinct requests whose body is not a JSON object."""
    parsed = parse_bodies(requests).where(~F.col("parsed")).select("request_id")
    return requests.dropDuplicates(["request_id"]).join(parsed, "request_id", "left_semi")


def order_retry_dedup(requests: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with the copy count and first arrival."""
    return (
        requests.groupBy("request_id")
        .agg(
            F.first("channel").alias("channel"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def _shipping(parsed_lines: DataFrame):
    """Order shipping as a decimal: 0 when absent, NULL when unreadable."""
    present = F.col("shipping_present") & F.col("shipping_cost").isNotNull()
    return F.when(present, read_decimal("shipping_cost")).otherwise(F.lit(0).cast(MONEY))


def share_of(shipping, lines):
    """shipping ÷ lines rounded half up to cents."""
    return F.round(shipping / lines, 2).cast(MONEY)


def allocate_shipping(requests: DataFrame) -> DataFrame:
    """Each online line's share of its order's shipping; unreadable shipping gives no rows."""
    lines = order_lines(parse_bodies(requests).where("parsed").where(F.col("channel") == "online"))
    ship = _shipping(lines)
    return lines.where(ship.isNotNull()).select(
        "request_id", "pos", "lines", share_of(ship, F.col("lines")).alias("share")
    )


def with_sale_ids(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Ids above the table's largest, rising in (received_at, request_id, pos) order."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    positioned = with_position(lines, [F.col("received_at"), F.col("request_id"), F.col("pos")], name="_n")
    return positioned.crossJoin(F.broadcast(top)).withColumn("id", (F.col("_top") + F.col("_n")).cast("bigint")).drop(
        "_top", "_n"
    )


def _reject_reason(conditions: list[tuple]) -> F.Column:
    expr = None
    for cond, reason in conditions:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def price_offline_orders(requests: DataFrame, books: DataFrame, buyers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted in-store order lines (without ids) and rejected orders with a reason."""
    parsed = parse_bodies(requests).where(F.col("channel") == "offline")
    known_buyers = buyers.select(F.col("id").alias("_buyer"), F.lit(True).alias("_buyer_ok"))
    req = parsed.withColumn("_buyer", read_id("buyer_id")).join(known_buyers, "_buyer", "left")
    lines = order_lines(req.where("parsed"))
    price = books.select(F.col("id").alias("_book"), "price")
    priced = lines.withColumn("_book", read_id("item_book_id")).withColumn("_qty", read_int("item_quantity")).join(
        price, "_book", "left"
    )
    bad_item = priced.groupBy("request_id").agg(
        F.max(F.col("item_quantity").isNull()).alias("_no_qty"),
        F.max(F.col("item_quantity").isNotNull() & F.col("_qty").isNull()).alias("_bad_qty"),
        F.max(F.col("price").isNull()).alias("_bad_book"),
        F.max(line_total(F.col("price"), F.col("_qty")).isNull() & F.col("price").isNotNull() & F.col("_qty").isNotNull()).alias("_overflow"),
    )
    status_bad = F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*PAYMENT_STATUSES)
    verdict = req.join(bad_item, "request_id", "left").select(
        "request_id",
        "received_at",
        _reject_reason(
            [
                (~F.col("parsed"), "body_not_json_object"),
                (F.col("buyer_id").isNull(), "buyer_missing"),
                (F.col("_buyer_ok").isNull(), "buyer_unknown"),
                (status_bad, "payment_status_invalid"),
                (F.coalesce("_no_qty", F.lit(False)), "quantity_missing"),
                (F.coalesce("_bad_qty", F.lit(False)), "quantity_unreadable"),
                (F.coalesce("_bad_book", F.lit(False)), "book_unknown"),
                (F.coalesce("_overflow", F.lit(False)), "total_overflow"),
            ]
        ).alias("reason"),
    )
    rejected = verdict.where(F.col("reason").isNotNull())
    accepted = priced.join(rejected.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "pos",
        "received_at",
        F.col("_buyer").alias("buyer_id"),
        F.col("_book").alias("book_id"),
        F.col("_qty").alias("quantity"),
        line_total(F.col("price"), F.col("_qty")).alias("total_price"),
        F.coalesce("payment_status", F.lit(DEFAULT_STATUS)).alias("payment_status"),
        F.col("received_at").alias("sale_date"),
    )
    return accepted, rejected


def offline_order_entry(requests: DataFrame, books: DataFrame, buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted in-store order lines with new sale ids."""
    accepted, _ = price_offline_orders(requests, books, buyers)
    return with_sale_ids(accepted, sales).select(
        "request_id", "pos", "id", "buyer_id", "book_id", "quantity", "total_price", "payment_status", "sale_date"
    )


def price_online_orders(requests: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted shipped order lines (without ids) and rejected orders with a reason."""
    parsed = parse_bodies(requests).where(F.col("channel") == "online")
    lines = order_lines(parsed.where("parsed"))
    price = books.select(F.col("id").alias("_book"), "price")
    qty_given = F.col("item_quantity").isNotNull()
    priced = (
        lines.withColumn("_book", read_id("item_book_id"))
        .withColumn("_qty", F.when(qty_given, read_int("item_quantity")).otherwise(F.lit(1)))
        .withColumn("_ship", _shipping(lines))
        .join(price, "_book", "left")
    )
    priced = priced.withColumn("_share", share_of(F.col("_ship"), F.col("lines"))).withColumn(
        "_total", line_total(F.col("price"), F.col("_qty"), F.col("_share"))
    )
    bad_item = priced.groupBy("request_id").agg(
        F.max(F.col("_qty").isNull()).alias("_bad_qty"),
        F.max(F.col("price").isNull()).alias("_bad_book"),
        F.max(F.col("_total").isNull() & F.col("price").isNotNull() & F.col("_qty").isNotNull() & F.col("_ship").isNotNull()).alias("_overflow"),
    )
    ship = _shipping(parsed)
    verdict = parsed.join(bad_item, "request_id", "left").select(
        "request_id",
        "received_at",
        _reject_reason(
            [
                (~F.col("parsed"), "body_not_json_object"),
                (F.col("buyer_name").isNull(), "buyer_name_missing"),
                (F.col("buyer_address").isNull(), "buyer_address_missing"),
                (F.col("transfer_date").isNull(), "transfer_date_missing"),
                (parse_iso_date("transfer_date").isNull(), "transfer_date_unreadable"),
                (ship.isNull(), "shipping_cost_unreadable"),
                (F.coalesce("_bad_qty", F.lit(False)), "quantity_unreadable"),
                (F.coalesce("_bad_book", F.lit(False)), "book_unknown"),
                (F.coalesce("_overflow", F.lit(False)), "total_overflow"),
            ]
        ).alias("reason"),
    )
    rejected = verdict.where(F.col("reason").isNotNull())
    accepted = priced.join(rejected.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "pos",
        "received_at",
        "buyer_name",
        "buyer_address",
        F.col("_book").alias("book_id"),
        F.col("_qty").alias("quantity"),
        F.col("_share").alias("shipping_cost"),
        F.col("_total").alias("total_price"),
        parse_iso_date("transfer_date").alias("transfer_date"),
        F.col("received_at").alias("sale_date"),
    )
    return accepted, rejected


def online_order_entry(requests: DataFrame, books: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted shipped order lines with new sale ids."""
    accepted, _ = price_online_orders(requests, books)
    return with_sale_ids(accepted, sales).select(
        "request_id", "pos", "id", "buyer_name", "buyer_address", "book_id", "quantity",
        "shipping_cost", "total_price", "transfer_date", "sale_date",
    )


def _available_prices(books: DataFrame) -> DataFrame:
    return books.where(is_available_ci(F.col("availability"))).select(F.col("id").alias("_book"), "price")


def _goods(requests: DataFrame, books: DataFrame, channel: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_bodies(requests).where("parsed").where(F.col("channel") == channel)
    lines = order_lines(parsed).withColumn("_book", read_id("item_book_id")).withColumn("_qty", read_int("item_quantity"))
    priced = lines.join(_available_prices(books), "_book", "left")
    value = F.coalesce(F.col("price") * F.col("_qty"), F.lit(0))
    goods = priced.groupBy("request_id").agg(F.sum(value).alias("_goods"))
    return parsed, goods


def offline_basket_totals(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Running basket total of each in-store request over available books."""
    parsed, goods = _goods(requests, books, "offline")
    return parsed.select("request_id").join(goods, "request_id", "left").select(
        "request_id", F.coalesce("_goods", F.lit(0)).cast(SUM_MONEY).alias("total")
    )


def online_basket_totals(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Basket total of each shipped request: goods plus shipping once, as a whole number."""
    parsed, goods = _goods(requests, books, "online")
    ship = F.coalesce(read_decimal("shipping_cost", "decimal(38,10)").cast("long"), F.lit(0))
    g = F.coalesce("_goods", F.lit(0)).cast(SUM_MONEY)
    return parsed.join(goods, "request_id", "left").select(
        "request_id", g.alias("goods"), ship.alias("shipping"), (g + ship).cast(SUM_MONEY).alias("total")
    )


def books_bought_together(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct requests holding each unordered pair of different known books.

    A request's pairs come from its own item array (bounded by the body), so
    no join or group ever enumerates pairs across requests. Each book meets only
    the ones after it, so no row holds all pairs of a basket.
    """
    lines = parse_order_requests(requests).where(F.col("book_id").isNotNull())
    known = lines.join(books.select(F.col("id").alias("book_id")), "book_id", "left_semi")
    sets = known.groupBy("request_id").agg(F.array_sort(F.collect_set("book_id")).alias("ids"))
    firsts = sets.select("ids", F.posexplode("ids").alias("at", "book_a"))
    pairs = firsts.select("book_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("book_b"))
    return pairs.groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("orders"))
