"""Shipping: destination search, saved courier replies and rate-card quotes.

Saved replies are JSON objects ``{"success": true, "pricing": [...]}`` or
``{"success": false, "error": ...}``. The rate card is a fixed dimension table;
Catalyst broadcasts it while it stays under the broadcast threshold and falls
back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numbers import read_decimal
from ledgerspark.functions.text import plain

SHOP_ORIGIN = "AR0000001"
COURIERS = ("jnt", "jne", "sicepat")
# Error text for a failed reply that carries none.
DEFAULT_QUOTE_ERROR = "Gagal mengambil data ongkir. Periksa kembali input Anda."
PRICING_SHAPE = "array<struct<company:string,type:string,description:string,price:string,estimation_day:string>>"
MIN_TERM_LENGTH = 3
# Places are looked up by at most this many of their first characters.
PLACE_KEY = 12


def normalized_estimate(c: Column) -> Column:
    """Drop the first ' hari' and trim; '-' when missing or empty."""
    cleaned = F.trim(F.regexp_replace(c, r"(?s)^(.*?) hari", "$1"))
    return F.when(c.isNull() | (c == ""), F.lit("-")).otherwise(cleaned)


def search_areas(areas: DataFrame, terms: list[str]) -> DataFrame:
    """Areas whose lower-cased name holds each term of at least three characters.

    The terms are a short fixed list, tested in one projection per area; the
    matches are exploded, so no join enumerates term × area pairs.
    """
    usable = [t for t in terms if t and len(t) >= MIN_TERM_LENGTH]
    if not usable:
        return areas.sparkSession.createDataFrame([], "term string, id string, name string")
    arr = F.array(*[F.lit(t) for t in usable])
    hits = F.filter(arr, lambda t: F.lower(F.col("name")).contains(F.lower(t)))
    return areas.select(F.explode(hits).alias("term"), "id", "name")


def _replies(quotes: DataFrame, *kept: str) -> DataFrame:
    v = F.try_parse_json(F.col("response"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return quotes.select(
        "request_id",
        *kept,
        is_object.alias("_obj"),
        F.try_variant_get(v, "$.success", "boolean").alias("_success"),
        F.try_variant_get(v, "$.error", "string").alias("_error"),
        F.try_variant_get(v, "$.pricing", PRICING_SHAPE).alias("_pricing"),
    ).where("_obj")


def services(quotes: DataFrame, *kept: str) -> DataFrame:
    """Pricing elements of successful replies with 1-based ``pos`` and the ``kept`` columns of their request."""
    ok = _replies(quotes, *kept).where(F.coalesce(F.col("_success"), F.lit(False)))
    return ok.select("request_id", *kept, F.posexplode("_pricing").alias("_p", "s")).select(
        "request_id",
        *kept,
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("s.company").alias("company"),
        F.col("s.type").alias("type"),
        F.col("s.description").alias("description"),
        read_decimal(F.col("s.price")).alias("price"),
        F.col("s.estimation_day").alias("estimation_day"),
    )


def unpack_quote_responses(quotes: DataFrame) -> DataFrame:
    """One row per offered service, or one error row per failed reply."""
    svc = services(quotes).withColumn("error", F.lit(None).cast("string"))
    failed = _replies(quotes).where(~F.coalesce(F.col("_success"), F.lit(False))).select(
        "request_id",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("decimal(10,2)").alias("price"),
        F.lit(None).cast("string").alias("estimation_day"),
        F.coalesce(F.col("_error"), F.lit(DEFAULT_QUOTE_ERROR)).alias("error"),
    )
    return svc.unionByName(failed)


def rank_quotes(quotes: DataFrame) -> DataFrame:
    """Each reply's services cheapest first, ties by reply order, unpriced last."""
    w = Window.partitionBy("request_id").orderBy(F.col("price").asc_nulls_last(), F.col("pos"))
    return services(quotes).select("request_id", "pos", "price", F.row_number().over(w).cast("int").alias("rank"))


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Upper-case courier and cleaned delivery estimate of every service."""
    return services(quotes).select(
        "request_id", "pos", F.upper("company").alias("company"), normalized_estimate(F.col("estimation_day")).alias("estimation")
    )


def _shop_rates(rates: DataFrame, origin: str, couriers) -> DataFrame:
    return rates.where((F.col("origin_area_id") == origin) & F.lower("company").isin(*couriers))


def quote_shipping(quotes: DataFrame, rates: DataFrame, origin: str = SHOP_ORIGIN, couriers=COURIERS) -> DataFrame:
    """Rate-card services for every saved request, ranked cheapest first per request.

    An equi-join on destination with the weight band as a join filter.
    """
    req = quotes.where(F.col("weight").isNotNull()).select("request_id", "destination_area_id", "weight")
    card = _shop_rates(rates, origin, couriers)
    joined = req.join(
        card,
        (req["destination_area_id"] == card["destination_area_id"]) & F.col("weight").between(F.col("min_weight"), F.col("max_weight")),
    )
    w = Window.partitionBy("request_id").orderBy(F.col("price"), F.col("pos"))
    return joined.select(
        "request_id",
        "pos",
        F.upper("company").alias("company"),
        "type",
        "description",
        "price",
        normalized_estimate(F.col("estimation_day")).alias("estimation"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def cheapest_courier_per_area(rates: DataFrame, origin: str = SHOP_ORIGIN, couriers=COURIERS) -> DataFrame:
    """Cheapest shop service per destination and weight band, ties by listing order."""
    card = _shop_rates(rates, origin, couriers)
    best = card.groupBy("destination_area_id", "min_weight", "max_weight").agg(
        F.min_by(F.struct(F.lower("company").alias("company"), "type", "price"), F.struct("price", "pos")).alias("b"),
        F.count(F.lit(1)).alias("services"),
    )
    return best.select(
        "destination_area_id", "min_weight", "max_weight",
        F.col("b.company").alias("company"), F.col("b.type").alias("type"), F.col("b.price").alias("price"), "services",
    )


def _offers(quotes: DataFrame) -> DataFrame:
    """The newest offer (price, estimation_day, requested_at) per destination, courier, service and weight.

    One request may offer a service twice; then the first in its reply counts. Few rows are
    left of many replies before any join.
    """
    offered = services(quotes, "destination_area_id", "weight", "requested_at").where(
        F.col("company").isNotNull() & F.col("type").isNotNull() & F.col("price").isNotNull()
    )
    service = [F.lower("company").alias("_company"), F.lower("type").alias("_type")]
    age = F.struct("requested_at", "request_id", (-F.col("pos")).alias("place"))
    newest = F.max_by(F.struct("price", "estimation_day", "requested_at"), age)
    return offered.groupBy(F.col("destination_area_id").alias("_area"), *service, "weight").agg(newest.alias("offer"), F.max(age).alias("age"))


def _fits(origin: str) -> Column:
    """Whether an offer belongs to a row of the rate card."""
    return (
        (F.col("origin_area_id") == origin)
        & (F.col("destination_area_id") == F.col("_area"))
        & (F.lower("company") == F.col("_company"))
        & (F.lower("type") == F.col("_type"))
        & F.col("weight").between(F.col("min_weight"), F.col("max_weight"))
    )


def refresh_rate_card(rates: DataFrame, quotes: DataFrame, origin: str = SHOP_ORIGIN) -> DataFrame:
    """The rate card with the price and delivery estimate that couriers last quoted for each row.

    Adds ``old_price`` and ``quoted_at``, the time of the quote, NULL where none fits.
    """
    newest = rates.join(_offers(quotes), _fits(origin)).groupBy("pos").agg(F.max_by("offer", "age").alias("offer"))
    quoted = F.col("offer").isNotNull()
    return rates.join(newest, "pos", "left").select(
        *[c for c in rates.columns if c not in ("price", "estimation_day")],
        F.when(quoted, F.col("offer.price")).otherwise(F.col("price")).alias("price"),
        F.when(quoted, F.col("offer.estimation_day")).otherwise(F.col("estimation_day")).alias("estimation_day"),
        F.col("price").alias("old_price"),
        F.col("offer.requested_at").alias("quoted_at"),
    )


def unlisted_offers(rates: DataFrame, quotes: DataFrame, origin: str = SHOP_ORIGIN) -> DataFrame:
    """Newest offers that fit no row of the rate card, for adding rows to it by hand."""
    return _offers(quotes).join(rates, _fits(origin), "left_anti").select(
        F.col("_area").alias("destination_area_id"), F.col("_company").alias("company"), F.col("_type").alias("type"), "weight", "offer.*"
    )


def places_of_addresses(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """(address, place) with the longest of the ``place`` texts that each distinct ``address`` holds.

    Ties go to the first by code points; addresses without any place are left out. Every piece
    of an address as long as a key is looked up among the places' beginnings, so an address
    meets only places that begin like something in it.
    """
    names = places.select("place").where(F.length("place") > 0).distinct()
    size = names.agg(F.least(F.min(F.length("place")), F.lit(PLACE_KEY)).alias("size"))  # one row
    keyed = names.crossJoin(F.broadcast(size)).select("place", F.left("place", F.col("size")).alias("key"))
    asked = addresses.select("address").distinct().crossJoin(F.broadcast(size)).where(F.length("address") >= F.col("size"))
    starts = F.sequence(F.lit(1), F.length("address") - F.col("size") + 1)
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring("address", at, F.col("size"))))
    held = asked.select("address", F.explode(pieces).alias("key")).join(keyed, "key").where(F.col("address").contains(F.col("place")))
    return held.groupBy("address").agg(F.min_by("place", F.struct(-F.length("place"), "place")).alias("place"))


def shipping_by_destination(orders: DataFrame, areas: DataFrame, rates: DataFrame, origin: str = SHOP_ORIGIN, couriers=COURIERS) -> DataFrame:
    """Orders, shipping charged and the cheapest courier's price for each place that orders go to.

    ``orders`` are those of ``sales.online_orders``. A place is an area's name up to its second
    comma. ``below`` counts the orders charged less than ``floor``, the lowest price of any
    service to the place, and ``shortfall`` sums what they lack; orders with a line without a
    shipping cost are left out of both. Orders to no known place share the row with place NULL.
    """
    located = areas.select(F.col("id").alias("destination_area_id"), F.trim(F.substring_index(plain("name"), ",", 2)).alias("place"))
    cheapest = _shop_rates(rates, origin, couriers).groupBy("destination_area_id").agg(F.min("price").alias("price"))
    floors = located.join(cheapest, "destination_area_id").groupBy("place").agg(F.min("price").alias("floor"))
    # Orders are added up by address and charge first, so a place with very many orders is a few rows.
    charged = orders.groupBy(plain("buyer_address").alias("address"), "shipping", (F.col("no_shipping") == 0).alias("known")).agg(F.count("*").alias("n"))
    sent = charged.join(places_of_addresses(charged, located), "address", "left").join(floors, "place", "left")
    lack = F.when(F.col("known") & (F.col("shipping") < F.col("floor")), F.col("floor") - F.col("shipping"))
    return sent.groupBy("place").agg(
        F.sum("n").alias("orders"),
        F.sum(F.col("shipping") * F.col("n")).cast("decimal(20,2)").alias("shipping"),
        F.min("floor").cast("decimal(10,2)").alias("floor"),
        F.coalesce(F.sum(F.when(lack.isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("below"),
        F.coalesce(F.sum(lack * F.col("n")), F.lit(0)).cast("decimal(20,2)").alias("shortfall"),
    )
