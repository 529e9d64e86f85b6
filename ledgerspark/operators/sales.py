"""Sales histories, details, screen labels and per-book and per-buyer reports.

Stored totals are always reported as stored: a line's total is fixed at sale
time and never recomputed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import DAY_FIRST, DAY_FIRST_MINUTES, ISO_DATE, filter_day_range
from ledgerspark.functions.money import format_amount, format_rupiah
from ledgerspark.functions.dates import as_date
from ledgerspark.functions.ranking import with_position, with_rank
from ledgerspark.functions.text import ci_ai, strip_ws
from ledgerspark.operators.cash import requested_ids
from ledgerspark.operators.catalog import is_available_ci

SUM_MONEY = "decimal(20,2)"
PAID = "Lunas"
UNPAID = "Belum Lunas"


def _status_matches(status: str | None):
    if status is None or status == "" or status.lower() == "all":
        return None
    return F.lower(F.col("payment_status")) == F.lit(status.lower())


def offline_sales_history(sales: DataFrame, buyers: DataFrame, books: DataFrame, status=None, start=None, end=None) -> DataFrame:
    """In-store sales with buyer and book names, newest entry first; no limit."""
    return _offline_history(sales, buyers, books, status, start, end).orderBy(F.col("id").desc())


def _offline_history(sales: DataFrame, buyers: DataFrame, books: DataFrame, status=None, start=None, end=None) -> DataFrame:
    rows = filter_day_range(sales, "sale_date", start, end)
    cond = _status_matches(status)
    if cond is not None:
        rows = rows.where(cond)
    b = buyers.select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"), "address")
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"))
    return (
        rows.join(b, "buyer_id")
        .join(k, "book_id")
        .select(
            "id",
            "buyer_name",
            "address",
            "book_name",
            "quantity",
            "total_price",
            "payment_status",
            F.date_format("sale_date", DAY_FIRST_MINUTES).alias("sale_date_formatted"),
        )
    )


def online_sales_history(sales: DataFrame, books: DataFrame, start=None, end=None) -> DataFrame:
    """Shipped sales with book names, filtered on the transfer date, newest entry first."""
    return _online_history(sales, books, start, end).orderBy(F.col("id").desc())


def _online_history(sales: DataFrame, books: DataFrame, start=None, end=None) -> DataFrame:
    rows = filter_day_range(sales, "transfer_date", start, end)
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"))
    return (
        rows.join(k, "book_id")
        .select(
            "id",
            "buyer_name",
            "buyer_address",
            "book_name",
            "shipping_cost",
            "total_price",
            "quantity",
            F.date_format("sale_date", DAY_FIRST_MINUTES).alias("sale_date_formatted"),
            F.date_format("transfer_date", DAY_FIRST).alias("transfer_date_formatted"),
        )
    )


OFFLINE_COLUMNS = ["id", "buyer_id", "book_id", "quantity", "total_price", "payment_status", "sale_date"]
ONLINE_COLUMNS = ["id", "buyer_name", "buyer_address", "book_id", "quantity", "shipping_cost", "total_price", "transfer_date", "sale_date"]


def offline_sale_detail(sales: DataFrame, buyers: DataFrame, books: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested in-store sales with every column plus buyer and book names."""
    b = buyers.select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"))
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"))
    return (
        sales.join(ids, "id", "left_semi")
        .join(b, "buyer_id")
        .join(k, "book_id")
        .select(*OFFLINE_COLUMNS, "buyer_name", "book_name")
    )


def online_sale_detail(sales: DataFrame, books: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested shipped sales with every column, the book name and an ISO transfer date."""
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"))
    return (
        sales.join(ids, "id", "left_semi")
        .join(k, "book_id")
        .select(*ONLINE_COLUMNS, "book_name", F.date_format("transfer_date", ISO_DATE).alias("transfer_date_formatted"))
    )


def missing_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids with no row in ``table``."""
    return ids.join(table.select("id"), "id", "left_anti")


def sale_detail_ids(changes: DataFrame, target: str) -> DataFrame:
    return requested_ids(changes, target)


def display_labels(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Labels the sales screens show for each in-store line whose buyer exists."""
    b = buyers.select(F.col("id").alias("buyer_id"), F.col("name").alias("_name"), F.col("address").alias("_addr"))
    addr = F.nullif(F.col("_addr"), F.lit(""))
    return sales.join(b, "buyer_id").select(
        "id",
        F.concat_ws(" - ", F.col("_name"), addr).alias("buyer_label"),
        F.coalesce(addr, F.lit("-")).alias("address_label"),
        F.when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit(1)).otherwise(F.col("quantity")).alias("quantity_label"),
        F.when(F.col("payment_status") == PAID, F.lit(PAID)).otherwise(F.lit(UNPAID)).alias("status_label"),
    )


def admin_list_labels(books: DataFrame, online: DataFrame, cash: DataFrame) -> DataFrame:
    """Labels that the catalog, shipped-sales and cash screens show: (table, id, field, label)."""

    def labelled(rows: DataFrame, table: str, labels: dict) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(name).alias("field"), label.alias("label")) for name, label in labels.items()))
        return rows.select(F.lit(table).alias("table"), "id", F.inline(pairs))

    availability = F.when(F.col("availability") == "Tersedia", "Tersedia").otherwise("Habis")
    quantity = F.when(F.col("quantity") != 0, F.col("quantity")).otherwise(1).cast("string")
    transfer = F.coalesce(F.date_format("transfer_date", DAY_FIRST), F.lit("-"))
    entry = F.when(F.col("type") == "debit", "Debit").otherwise("Kredit")
    category = F.coalesce(F.nullif("category", F.lit("")), F.lit("-"))
    shown = online.join(books.select(F.col("id").alias("book_id")), "book_id", "left_semi")
    return (
        labelled(books, "books", {"availability": availability})
        .unionByName(labelled(shown, "online_sales", {"transfer_date": transfer, "quantity": quantity}))
        .unionByName(labelled(cash, "cash_records", {"type": entry, "category": category}))
    )


def format_money_columns(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Every line's total as truncated dotted rupiah and as the 'Rp' display form."""

    def fmt(df: DataFrame, channel: str) -> DataFrame:
        return df.select(
            F.lit(channel).alias("channel"),
            "id",
            format_rupiah("total_price").alias("rupiah"),
            format_amount("total_price").alias("display"),
        )

    return fmt(offline, "offline").unionByName(fmt(online, "online"))


def price_drift_report(offline: DataFrame, online: DataFrame, books: DataFrame) -> DataFrame:
    """Lines whose stored total differs from today's price × quantity (+ shipping)."""
    price = books.select(F.col("id").alias("book_id"), "price")
    off = offline.join(price, "book_id").select(
        F.lit("offline").alias("channel"), "id", "book_id", F.col("total_price").alias("stored"),
        (F.col("price") * F.col("quantity")).cast(SUM_MONEY).alias("current"),
    )
    on = online.join(price, "book_id").select(
        F.lit("online").alias("channel"), "id", "book_id", F.col("total_price").alias("stored"),
        (F.col("price") * F.col("quantity") + F.coalesce("shipping_cost", F.lit(0))).cast(SUM_MONEY).alias("current"),
    )
    both = off.unionByName(on)
    return both.where(F.col("stored") != F.col("current")).withColumn(
        "difference", (F.col("stored") - F.col("current")).cast(SUM_MONEY)
    )


def book_price_history(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Runs of equal unit price per book, from its sale lines in order of sale.

    Every line gets its place in one order over all books, spread over the cluster; a
    run starts where the line before has another book or price. So a best seller's
    lines never meet in one task, as a window per book would have them do.
    """
    shipping = F.coalesce("shipping_cost", F.lit(0))
    parts = [(offline, 0, F.col("total_price")), (online, 1, F.col("total_price") - shipping)]
    lines = [
        rows.where((F.col("quantity") > 0) & F.col("sale_date").isNotNull()).select(
            "book_id", "sale_date", F.lit(channel).alias("channel"), "id",
            F.round(goods / F.col("quantity"), 2).cast("decimal(10,2)").alias("unit_price"),
        )
        for rows, channel, goods in parts
    ]
    order = ["book_id", "sale_date", "channel", "id", "unit_price"]
    placed = with_position(lines[0].unionByName(lines[1]), [F.col(c) for c in order], name="at")
    before = placed.select((F.col("at") + 1).alias("at"), F.struct("book_id", "unit_price").alias("before"))
    starts = placed.join(before, "at", "left").where(~F.struct("book_id", "unit_price").eqNullSafe(F.col("before")))
    runs = with_position(starts.select("at", "book_id", "unit_price", "sale_date"), [F.col("at")], name="k")
    after = runs.select(
        (F.col("k") - 1).alias("k"), F.col("at").alias("next_at"), F.col("book_id").alias("next_book"), F.col("sale_date").alias("next_date")
    )
    first = runs.groupBy("book_id").agg(F.min("k").alias("first_k"))
    end = placed.agg((F.max("at") + 1).alias("end"))
    same = F.col("next_book").eqNullSafe(F.col("book_id"))
    return (
        runs.join(after, "k", "left")
        .join(first.withColumnRenamed("book_id", "of_book"), F.col("book_id").eqNullSafe(F.col("of_book")))
        .crossJoin(F.broadcast(end))
        .select(
            "book_id",
            (F.col("k") - F.col("first_k") + 1).alias("run"),
            "unit_price",
            F.col("sale_date").alias("valid_from"),
            F.when(same, F.col("next_date")).alias("valid_to"),
            (F.coalesce("next_at", "end") - F.col("at")).alias("lines"),
        )
    )


def sales_mart(offline: DataFrame, buyers: DataFrame, online: DataFrame, books: DataFrame) -> DataFrame:
    """One row per sale line of either channel, with names, month and goods apart from shipping."""
    buyer = buyers.select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"))
    in_store = offline.join(buyer, "buyer_id", "left").select(
        F.lit("offline").alias("channel"), "id", "sale_date", F.lit(None).cast("date").alias("transfer_date"), "book_id", "buyer_name",
        "quantity", F.lit(0).cast("decimal(10,2)").alias("shipping"), "total_price", "payment_status",
    )
    shipped = online.select(
        F.lit("online").alias("channel"), "id", "sale_date", "transfer_date", "book_id", "buyer_name", "quantity",
        F.coalesce("shipping_cost", F.lit(0)).cast("decimal(10,2)").alias("shipping"), "total_price",
        F.lit(None).cast("string").alias("payment_status"),
    )
    book = books.select(F.col("id").alias("book_id"), F.col("name").alias("book_name"))
    return in_store.unionByName(shipped).join(book, "book_id", "left").select(
        "channel", "id", F.trunc("sale_date", "MM").alias("month"), "sale_date", "transfer_date", "book_id", "book_name", "buyer_name",
        "quantity", (F.col("total_price") - F.col("shipping")).cast("decimal(12,2)").alias("goods"), "shipping", "total_price", "payment_status",
    )


def online_buyer_retention(online: DataFrame) -> DataFrame:
    """Buyers who buy again, by month of first purchase and months since.

    Names count without surrounding white space and case; blank ones and the text
    'nan' are no buyers.
    """
    name = F.lower(strip_ws("buyer_name"))
    months = (
        online.where(F.col("sale_date").isNotNull())
        .select(name.alias("buyer"), F.trunc("sale_date", "MM").alias("month"))
        .where(~F.col("buyer").isin("", "nan"))
        .distinct()
    )
    firsts = months.groupBy("buyer").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    counts = months.join(firsts, "buyer").groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("buyers"))
    sizes = counts.where("months_since = 0").select("cohort", F.col("buyers").alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "buyers", "cohort_size")


def book_sales_ranking(books: DataFrame, offline: DataFrame, online: DataFrame) -> DataFrame:
    """Goods revenue and units per channel for every book with sales, ranked by revenue."""
    off = offline.groupBy("book_id").agg(
        F.sum("quantity").alias("offline_units"), F.sum("total_price").alias("_off_rev")
    )
    on = online.groupBy("book_id").agg(
        F.sum("quantity").alias("online_units"),
        F.sum(F.col("total_price") - F.coalesce("shipping_cost", F.lit(0))).alias("_on_rev"),
    )
    per_book = off.join(on, "book_id", "full_outer").join(
        books.select(F.col("id").alias("book_id"), "name"), "book_id"
    ).select(
        "book_id",
        "name",
        F.coalesce("offline_units", F.lit(0)).cast("bigint").alias("offline_units"),
        F.coalesce("online_units", F.lit(0)).cast("bigint").alias("online_units"),
        (F.coalesce("_off_rev", F.lit(0)) + F.coalesce("_on_rev", F.lit(0))).cast(SUM_MONEY).alias("revenue"),
    )
    return with_rank(per_book, F.col("revenue"), F.col("book_id"), "rank", descending=True)


def buyer_purchase_summary(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines, units, amount, unpaid amount and first and last purchase per buyer."""
    per = sales.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("total"),
        F.sum(F.when(F.col("payment_status") == UNPAID, F.col("total_price"))).alias("unpaid"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return buyers.select(F.col("id").alias("buyer_id"), "name").join(per, "buyer_id", "left").select(
        "buyer_id",
        "name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("total", F.lit(0)).cast(SUM_MONEY).alias("total"),
        F.coalesce("unpaid", F.lit(0)).cast(SUM_MONEY).alias("unpaid"),
        "first_sale",
        "last_sale",
    )


def unpaid_receivables(buyers: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """Unpaid lines per buyer, their total, and the age in days of the oldest."""
    per = sales.where(F.col("payment_status") == UNPAID).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("unpaid_lines"),
        F.sum("total_price").cast(SUM_MONEY).alias("unpaid_total"),
        F.min("sale_date").alias("oldest_unpaid"),
    )
    b = buyers.select(F.col("id").alias("buyer_id"), "name", "address")
    return b.join(per, "buyer_id").select(
        "buyer_id", "name", "address", "unpaid_lines", "unpaid_total", "oldest_unpaid",
        F.datediff(F.lit(as_date(as_of)), F.to_date("oldest_unpaid")).cast("int").alias("age_days"),
    )


def buyer_sale_counts(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Sale lines per buyer, 0 for buyers without sales."""
    per = sales.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("sales"))
    return buyers.select(F.col("id").alias("buyer_id")).join(per, "buyer_id", "left").select(
        "buyer_id", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")
    )


def online_buyers(online: DataFrame) -> DataFrame:
    """Distinct online buyer names, case and accents ignored, with the spelling of the lowest id.

    Exact spellings are collapsed first with a hash aggregate that combines
    map-side, so the collation-aware grouping only sees distinct spellings.
    """
    spellings = online.groupBy("buyer_name").agg(F.min("id").alias("first_id"))
    groups = spellings.groupBy(ci_ai("buyer_name").alias("_key")).agg(
        F.min_by("buyer_name", "first_id").alias("name")
    )
    return groups.select("name").orderBy(ci_ai("name"))


def sales_of_unavailable_books(books: DataFrame, offline: DataFrame, online: DataFrame) -> DataFrame:
    """Books not marked available that still have sale lines, with counts and the last sale."""
    unavailable = books.where(~is_available_ci(F.col("availability"))).select(
        F.col("id").alias("book_id"), "name", "availability"
    )
    off = offline.groupBy("book_id").agg(F.count(F.lit(1)).alias("offline_lines"), F.max("sale_date").alias("_off_last"))
    on = online.groupBy("book_id").agg(F.count(F.lit(1)).alias("online_lines"), F.max("sale_date").alias("_on_last"))
    lines = off.join(on, "book_id", "full_outer")
    return unavailable.join(lines, "book_id").select(
        "book_id",
        "name",
        "availability",
        F.coalesce("offline_lines", F.lit(0)).cast("bigint").alias("offline_lines"),
        F.coalesce("online_lines", F.lit(0)).cast("bigint").alias("online_lines"),
        F.greatest("_off_last", "_on_last").alias("last_sale"),
    )


def sales_history_json(offline: DataFrame, buyers: DataFrame, books: DataFrame, online: DataFrame) -> DataFrame:
    """Both histories as one JSON object per line, NULL fields kept, money as two-decimal text."""
    opts = {"ignoreNullFields": "false"}
    off = _offline_history(offline, buyers, books)
    off_json = off.select(
        F.lit("offline").alias("channel"),
        "id",
        F.to_json(
            F.struct(
                "id", "buyer_name", "address", "book_name", "quantity",
                F.col("total_price").cast("string").alias("total_price"),
                "payment_status", "sale_date_formatted",
            ),
            opts,
        ).alias("json"),
    )
    on = _online_history(online, books)
    on_json = on.select(
        F.lit("online").alias("channel"),
        "id",
        F.to_json(
            F.struct(
                "id", "buyer_name", "buyer_address", "book_name",
                F.col("shipping_cost").cast("string").alias("shipping_cost"),
                F.col("total_price").cast("string").alias("total_price"),
                "quantity", "sale_date_formatted", "transfer_date_formatted",
            ),
            opts,
        ).alias("json"),
    )
    return off_json.unionByName(on_json)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON Lines text files under ``path``."""
    df.select("json").write.mode("errorifexists").text(path)


def online_order_reconstruction(online: DataFrame) -> DataFrame:
    """Regroup stored shipped lines into orders: same buyer, address, transfer date and sale second."""
    return online_orders(online).drop("no_shipping")


def online_orders(online: DataFrame) -> DataFrame:
    """The reconstructed orders with ``no_shipping``, their number of lines without a shipping cost."""
    return (
        online.where(F.col("sale_date").isNotNull())
        .groupBy("buyer_name", "buyer_address", "transfer_date", F.date_trunc("second", "sale_date").cast("timestamp_ntz").alias("sale_second"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.coalesce(F.sum("shipping_cost"), F.lit(0)).cast(SUM_MONEY).alias("shipping"),
            F.sum("total_price").cast(SUM_MONEY).alias("total"),
            F.min("id").alias("first_id"),
            F.count_if(F.col("shipping_cost").isNull()).alias("no_shipping"),
        )
    )


def offline_sales_report(sales: DataFrame, buyers: DataFrame, books: DataFrame, status=None, start=None, end=None) -> DataFrame:
    """The in-store sales export sheet, newest entry first.

    Shows today's unit price beside the total stored at sale time, and a NULL
    status as paid, as the export always has.
    """
    rows = filter_day_range(sales, "sale_date", start, end)
    cond = _status_matches(status)
    if cond is not None:
        rows = rows.where(cond)
    b = buyers.select(F.col("id").alias("buyer_id"), F.col("name").alias("_buyer"), F.col("address").alias("_addr"))
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("_book"), F.col("price").alias("_price"))
    return (
        rows.join(b, "buyer_id")
        .join(k, "book_id")
        .select(
            F.date_format("sale_date", DAY_FIRST_MINUTES).alias("Tanggal Transaksi"),
            F.col("_buyer").alias("Nama Pembeli"),
            F.col("_addr").alias("Alamat"),
            F.col("_book").alias("Nama Kitab"),
            F.col("quantity").alias("Jumlah"),
            F.col("_price").alias("Harga Satuan"),
            F.col("total_price").alias("Total Harga"),
            F.coalesce("payment_status", F.lit(PAID)).alias("Status Pembayaran"),
            F.col("id").alias("_id"),
        )
        .orderBy(F.col("_id").desc())
        .drop("_id")
    )


def online_sales_report(sales: DataFrame, books: DataFrame, start=None, end=None) -> DataFrame:
    """The shipped sales export sheet, filtered on the transfer date, newest entry first."""
    rows = filter_day_range(sales, "transfer_date", start, end)
    k = books.select(F.col("id").alias("book_id"), F.col("name").alias("_book"), F.col("price").alias("_price"))
    return (
        rows.join(k, "book_id")
        .select(
            F.date_format("sale_date", DAY_FIRST_MINUTES).alias("Tanggal Transaksi"),
            F.date_format("transfer_date", DAY_FIRST).alias("Tanggal Transfer"),
            F.col("buyer_name").alias("Nama Pembeli"),
            F.col("buyer_address").alias("Alamat Pengiriman"),
            F.col("_book").alias("Nama Kitab"),
            F.col("quantity").alias("Jumlah"),
            F.col("_price").alias("Harga Kitab"),
            F.col("shipping_cost").alias("Ongkir"),
            F.col("total_price").alias("Total Harga"),
            F.col("id").alias("_id"),
        )
        .orderBy(F.col("_id").desc())
        .drop("_id")
    )
