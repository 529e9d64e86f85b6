"""Order request bodies read with a declared schema.

Bodies are JSON objects whose numbers may be quoted or bare. Each body is
parsed once into a VARIANT; fields are then read as text with a declared
shape and converted with ``try_`` casts, so a bad body or cell never fails the
job. Requests delivered twice are identical rows and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared shape of an item inside ``items``.
ITEMS_SHAPE = "array<struct<book_id:string,quantity:string>>"
# Top-level fields of a body, read as text.
BODY_FIELDS = (
    "buyer_id",
    "payment_status",
    "buyer_name",
    "buyer_address",
    "transfer_date",
    "shipping_cost",
    "book_id",
    "quantity",
)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def has_field(v: Column, name: str) -> Column:
    """True when the object has key ``name`` (even with a JSON null)."""
    return F.try_variant_get(v, f"$.{name}", "variant").isNotNull()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``parsed`` (true for a JSON object) and typed-as-text fields.

    Adds ``items`` as an array of (book_id, quantity) text pairs, NULL when
    absent, and ``items_present``.
    """
    v = F.try_parse_json(F.col("body"))
    base = distinct_requests(requests).select("request_id", "channel", "received_at", v.alias("_v"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    fields = [_field(F.col("_v"), f).alias(f) for f in BODY_FIELDS]
    return base.select(
        "request_id",
        "channel",
        "received_at",
        is_object.alias("parsed"),
        *fields,
        has_field(F.col("_v"), "quantity").alias("quantity_present"),
        has_field(F.col("_v"), "shipping_cost").alias("shipping_present"),
        F.try_variant_get(F.col("_v"), "$.items", ITEMS_SHAPE).alias("items"),
    )


def order_lines(parsed: DataFrame) -> DataFrame:
    """Item lines of each parsed request: ``pos`` is 1-based.

    Online bodies with absent or empty ``items`` give one line from the
    top-level book_id and quantity; offline bodies without items give none.
    The lines are exploded from each row's own array, so no shuffle is needed.
    """
    single = F.array(F.struct(F.col("book_id").alias("book_id"), F.col("quantity").alias("quantity")))
    has_items = F.coalesce(F.size("items") > 0, F.lit(False))
    lines = F.when(has_items, F.col("items")).when(F.col("channel") == "online", single)
    return parsed.select("*", F.posexplode(lines).alias("_p", "_item")).select(
        *[c for c in parsed.columns if c not in ("book_id", "quantity")],
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("_item.book_id").alias("item_book_id"),
        F.col("_item.quantity").alias("item_quantity"),
        F.when(has_items, F.size("items")).otherwise(F.lit(1)).cast("int").alias("lines"),
    )
