"""Data-quality checks of the business tables and the time-zone backfill.

The database constraints of the shop (NOT NULL, lengths, enums, unique names
and foreign keys) become one violation row per (table, id, rule, column), so
violating rows can be quarantined apart from clean rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import ci_ai
from ledgerspark.operators.orders import parse_order_requests

NOT_NULL = {
    "books": ["name", "price"],
    "offline_buyers": ["name"],
    "offline_sales": ["buyer_id", "book_id", "quantity", "total_price"],
    "online_sales": ["buyer_name", "buyer_address", "book_id", "quantity", "total_price"],
    "cash_records": ["type", "description", "amount", "record_date"],
}
MAX_LENGTH = {
    "books": {"name": 255, "link_ig": 255, "link_wa": 255, "link_shopee": 255, "link_tiktok": 255, "image_filename": 255, "availability": 50},
    "offline_buyers": {"name": 255, "dormitory": 100},
    "online_sales": {"buyer_name": 255},
    "cash_records": {"category": 100},
}
ENUMS = {
    ("offline_sales", "payment_status"): ("Lunas", "Belum Lunas"),
    ("cash_records", "type"): ("debit", "kredit"),
}
UNIQUE_NAMES = ("books", "offline_buyers")
FOREIGN_KEYS = {
    "offline_sales": [("book_id", "books"), ("buyer_id", "offline_buyers")],
    "online_sales": [("book_id", "books")],
}
AVAILABLE = "Tersedia"
QUOTE_GRAMS = (100, 30000)
SHOP_TIME_ZONE = "Asia/Jakarta"


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per record and failed (rule, column, condition), in a single pass over ``df``."""
    failed = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"))) for rule, column, cond in checks]
    return df.select(F.lit(table).alias("table"), "id", F.inline(F.array_compact(F.array(*failed))))


def validate_business_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint violation of the five business tables."""
    parts = []
    for t, required in NOT_NULL.items():
        checks = [("not_null", c, F.col(c).isNull()) for c in required]
        checks += [("length", c, F.char_length(c) > n) for c, n in MAX_LENGTH.get(t, {}).items()]
        checks += [("enum", c, ~F.col(c).isin(*allowed)) for (owner, c), allowed in ENUMS.items() if owner == t]
        parts.append(_violations(tables[t], t, checks))
    for t in UNIQUE_NAMES:
        df = tables[t].where(F.col("name").isNotNull()).select("id", ci_ai("name").alias("_k"))
        dup = df.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(_violations(df.join(dup, "_k", "left_semi"), t, [("unique", "name", F.lit(True))]))
    for t, fks in FOREIGN_KEYS.items():
        for c, parent in fks:
            keys = tables[parent].select(F.col("id").alias(c))
            orphan = tables[t].where(F.col(c).isNotNull()).join(keys, c, "left_anti")
            parts.append(_violations(orphan, t, [("foreign_key", c, F.lit(True))]))
    return reduce(DataFrame.unionByName, parts)


def form_rule_violations(
    offline: DataFrame, online: DataFrame, cash: DataFrame, quotes: DataFrame, requests: DataFrame, books: DataFrame
) -> DataFrame:
    """Records and requests that the entry forms refuse: (table, id, rule), each once.

    The tables take such rows, so these rules are apart from the table constraints.
    NULL numbers and unknown books break none of them.
    """
    quantity, shipping, amount = F.col("quantity") < 1, F.col("shipping_cost") < 0, F.col("amount") < 0
    weight = ~F.col("weight").between(*QUOTE_GRAMS)
    hidden = books.where(~F.col("availability").eqNullSafe(AVAILABLE)).select(F.col("id").alias("book_id"))
    refused = parse_order_requests(requests).join(hidden, "book_id", "left_semi")
    parts = [
        _violations(offline, "offline_sales", [("quantity", "quantity", quantity)]),
        _violations(online, "online_sales", [("quantity", "quantity", quantity), ("shipping", "shipping_cost", shipping)]),
        _violations(cash, "cash_records", [("amount", "amount", amount)]),
        _violations(quotes.withColumn("id", F.col("request_id")), "quote_log", [("weight", "weight", weight)]),
        _violations(refused.withColumn("id", F.col("request_id")), "order_requests", [("book", "book_id", F.lit(True))]),
    ]
    return reduce(DataFrame.unionByName, parts).select("table", "id", "rule").distinct()


def quarantine(table: DataFrame, name: str, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into clean rows and rows with at least one violation."""
    bad = violations.where(F.col("table") == name).select("id").distinct()
    return table.join(bad, "id", "left_anti"), table.join(bad, "id", "left_semi")


def to_utc(c, zone: str = SHOP_TIME_ZONE):
    """Local wall-clock time in ``zone`` as UTC wall-clock time; NULL stays NULL."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), c)


def to_local(c, zone: str = SHOP_TIME_ZONE):
    """UTC wall-clock time as local wall-clock time in ``zone``; NULL stays NULL."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


# The columns that the time-zone backfill converts, by table.
TIMES = {"offline_sales": "sale_date", "online_sales": "sale_date", "cash_records": "created_at"}


def _both_times(tables: dict[str, DataFrame], stored: str, converted: str, convert) -> DataFrame:
    parts = [
        tables[t].select(F.lit(t).alias("table"), "id", F.col(c).alias(stored), convert(F.col(c)).alias(converted))
        for t, c in TIMES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def migrate_sale_timestamps(tables: dict[str, DataFrame], zone: str = SHOP_TIME_ZONE) -> DataFrame:
    """Stored local sale and creation times with their UTC equivalents."""
    return _both_times(tables, "local", "utc", lambda c: to_utc(c, zone))


def restore_local_timestamps(tables: dict[str, DataFrame], zone: str = SHOP_TIME_ZONE) -> DataFrame:
    """Sale and creation times stored in UTC with their local equivalents."""
    return _both_times(tables, "utc", "local", lambda c: to_local(c, zone))


def converted_snapshot(df: DataFrame, table: str, convert=to_utc) -> DataFrame:
    """``df`` with the table's time column converted, for writing to a new path."""
    return df.withColumn(TIMES[table], convert(F.col(TIMES[table])))
