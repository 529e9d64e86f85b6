"""Bulk imports from uploaded workbooks, set at a time.

Row order matters: for catalog and buyer upserts the last valid row of a name
gives the values and the first gives the spelling; a sales import creates a
missing buyer at its first qualifying row. Instead of a loop, every staged row
carries its (uploaded_at, file_id, row_no) order key, and first and last rows
come from ``min_by`` / ``max_by`` aggregates per name. Names group ignoring case
and accents. New ids come from a distributed position in row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_timestamp, ntz, parse_transfer_date
from ledgerspark.functions.numbers import MONEY, is_number, line_total, read_decimal, read_truncated_int
from ledgerspark.functions.ranking import with_position
from ledgerspark.functions.text import ci_ai
from ledgerspark.sources.workbooks import (
    OPTIONAL_HEADERS,
    REQUIRED_HEADERS,
    field,
    field_or,
    filled,
    header_row,
    present,
    row_order,
    with_fields,
)

PAYMENT_STATUSES = ("Lunas", "Belum Lunas")
DEFAULT_STATUS = "Lunas"
DEFAULT_AVAILABILITY = "Tersedia"
# Shipping charged per imported shipped row when the workbook has no Ongkir column.
DEFAULT_IMPORT_SHIPPING = 15000
# Link columns of the catalog sheet and the books columns they fill.
LINK_COLUMNS = {
    "Link Instagram": "link_ig",
    "Link WhatsApp": "link_wa",
    "Link Shopee": "link_shopee",
    "Link TikTok": "link_tiktok",
}
# Warning wording of a skipped sales row: row number, then reason; unknown books are named.
WARNING_FORMAT = "Baris %d: %s"
UNKNOWN_BOOK_FORMAT = "Kitab '%s' tidak ditemukan"

KEY = ["file_id", "row_no"]


def _kind(rows: DataFrame, *kinds: str) -> DataFrame:
    return with_fields(rows.where(F.col("sheet_kind").isin(*kinds)))


def _new_ids(df: DataFrame, existing: DataFrame, order: list[Column], name: str = "id") -> DataFrame:
    """``name`` = largest existing id + position under ``order``."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    positioned = with_position(df, order, name="_n")
    return positioned.crossJoin(F.broadcast(top)).withColumn(name, (F.col("_top") + F.col("_n")).cast("bigint")).drop(
        "_top", "_n"
    )


# Cleaning


def clean_workbook_cells(rows: DataFrame) -> DataFrame:
    """Typed fields of every staged row by the rules of its sheet kind."""
    kind = F.col("sheet_kind")
    is_sales = kind.isin("offline_sales", "online_sales")
    name_header_value = F.when(is_sales, field("Nama Pembeli")).otherwise(field("Nama"))
    name_missing = F.when(is_sales, ~filled("Nama Pembeli")).otherwise(~filled("Nama"))
    amount = (
        F.when(kind == "books", read_decimal(field("Harga")))
        .when(kind == "online_sales", read_decimal(field("Ongkir")))
    )
    amount_present = F.when(kind == "books", present("Harga")).when(kind == "online_sales", present("Ongkir")).otherwise(
        F.lit(False)
    )
    return with_fields(rows).select(
        "file_id",
        "row_no",
        "sheet_kind",
        name_header_value.alias("name"),
        field("Nama Kitab").alias("book_name"),
        read_truncated_int(field("Jumlah")).alias("quantity"),
        amount.cast(MONEY).alias("amount"),
        name_missing.alias("name_missing"),
        (amount_present & amount.isNull()).alias("amount_bad"),
    )


def parse_workbook_dates(rows: DataFrame) -> DataFrame:
    """Transfer-date cells of shipped-sales rows read as the import reads them."""
    return _kind(rows, "online_sales").where(present("Tanggal Transfer")).select(
        "file_id",
        "row_no",
        field("Tanggal Transfer").alias("raw"),
        parse_transfer_date(field("Tanggal Transfer")).alias("transfer_date"),
    )


def swapped_transfer_dates(rows: DataFrame) -> DataFrame:
    """Transfer dates that can be read both ways, with the import's reading and the day-first one."""
    raw = field("Tanggal Transfer")
    parts = [F.regexp_extract(raw, r"^([0-9]{2})[-/]([0-9]{2})[-/]", place).try_cast("int") for place in (1, 2)]
    both = raw.rlike(r"^[0-9]{2}([-/])[0-9]{2}\1[0-9]{4}$") & parts[0].between(1, 12) & parts[1].between(1, 12)
    return _kind(rows, "online_sales").where(both & (parts[0] != parts[1])).select(
        *KEY,
        raw.alias("raw"),
        parse_transfer_date(raw).alias("imported"),
        parse_transfer_date(raw, day_first=True).alias("day_first"),
    )


def latest_row_per_name(rows: DataFrame) -> DataFrame:
    """Per (sheet kind, name): first spelling, last row and row count."""
    named = _kind(rows, "books", "buyers").where(filled("Nama")).select(
        "sheet_kind", "file_id", "row_no", field("Nama").alias("name"), row_order().alias("_o")
    )
    return named.groupBy("sheet_kind", ci_ai("name").alias("_key")).agg(
        F.min_by("name", "_o").alias("name"),
        F.max_by(F.struct("file_id", "row_no"), "_o").alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    ).select("sheet_kind", "name", F.col("_last.file_id").alias("last_file_id"), F.col("_last.row_no").alias("last_row_no"), "rows")


# Layout checks


def validate_workbook_layout(rows: DataFrame) -> DataFrame:
    """Per file: required headers missing, unknown headers and repeated headers."""
    heads = header_row(rows)
    kind = F.col("sheet_kind")

    def by_kind(table: dict) -> Column:
        expr = None
        for k, hs in table.items():
            arr = F.array(*[F.lit(h) for h in hs])
            expr = F.when(kind == k, arr) if expr is None else expr.when(kind == k, arr)
        return F.coalesce(expr, F.array().cast("array<string>"))

    required, optional = by_kind(REQUIRED_HEADERS), by_kind(OPTIONAL_HEADERS)
    h = F.col("headers")
    known = F.array_union(required, optional)
    repeated = F.filter(F.array_distinct(h), lambda x: F.size(F.filter(h, lambda y: y == x)) > 1)
    return heads.select(
        "file_id",
        "sheet_kind",
        F.array_sort(F.array_except(required, h)).alias("missing_required"),
        F.array_sort(F.array_except(h, known)).alias("unknown"),
        F.array_sort(repeated).alias("repeated"),
    )


def quarantine_bad_layouts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into files with every required header and files without."""
    bad = validate_workbook_layout(rows).where(F.size("missing_required") > 0).select("file_id")
    return rows.join(bad, "file_id", "left_anti"), rows.join(bad, "file_id", "left_semi")


def repeated_workbook_uploads(rows: DataFrame) -> DataFrame:
    """Files whose content equals an earlier file's: same kind, row numbers and cells.

    Each file gets an order-independent fingerprint: its row count and two sums
    of per-row 64-bit hashes, computed with partial aggregation and no file
    ever gathered into one array. Files sharing a fingerprint are candidates;
    each candidate is then compared row by row with the earliest file of its
    group, so a hash collision can never merge different files.
    """
    h1 = F.xxhash64("row_no", "cells").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "row_no", "cells").cast("decimal(38,0)")
    per_file = rows.groupBy("file_id").agg(
        F.first("sheet_kind").alias("sheet_kind"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1).alias("_fp1"),
        F.sum(h2).alias("_fp2"),
    )
    fp = ["sheet_kind", "rows", "_fp1", "_fp2"]
    first = per_file.groupBy(*fp).agg(F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("first_file_id"))
    candidates = per_file.join(first, fp).where(F.col("file_id") != F.col("first_file_id"))
    cand_rows = rows.select("file_id", "row_no", "cells").join(candidates.select("file_id", "first_file_id"), "file_id")
    first_rows = rows.select(F.col("file_id").alias("first_file_id"), "row_no", "cells")
    matches = cand_rows.join(first_rows, ["first_file_id", "row_no", "cells"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_same")
    )
    return candidates.join(matches, "file_id").where(F.col("_same") == F.col("rows")).select(
        "file_id", "first_file_id", "sheet_kind", "rows"
    )


# Catalog and buyer upserts


def _book_rows(rows: DataFrame) -> DataFrame:
    price_ok = ~present("Harga") | read_decimal(field("Harga")).isNotNull()
    valid = filled("Nama") & price_ok
    cols = [
        "file_id",
        "row_no",
        "uploaded_at",
        row_order().alias("_o"),
        valid.alias("valid"),
        field("Nama").alias("name"),
        F.when(present("Harga"), read_decimal(field("Harga"))).otherwise(F.lit(0).cast(MONEY)).alias("price"),
        field_or("Ketersediaan", DEFAULT_AVAILABILITY).alias("availability"),
    ] + [field_or(h, "").alias(c) for h, c in LINK_COLUMNS.items()]
    return _kind(rows, "books").select(*cols)


def _buyer_rows(rows: DataFrame) -> DataFrame:
    return _kind(rows, "buyers").select(
        "file_id",
        "row_no",
        "uploaded_at",
        row_order().alias("_o"),
        filled("Nama").alias("valid"),
        field("Nama").alias("name"),
        field_or("Alamat", "").alias("address"),
    )


def _upsert_groups(table: DataFrame, staged: DataFrame, value_cols: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid staged rows grouped by name, the table keyed the same way, and the new names."""
    valid = staged.where("valid").withColumn("_key", ci_ai("name"))
    groups = valid.groupBy("_key").agg(
        F.min_by("name", "_o").alias("_first_name"),
        F.min("_o").alias("_first_o"),
        F.max_by(F.struct(*value_cols), "_o").alias("_last"),
    )
    current = table.withColumn("_key", ci_ai("name"))
    new = groups.join(current.select("_key"), "_key", "left_anti")
    return groups, current, new


def _upsert_outcomes(table: DataFrame, staged: DataFrame, value_cols: list[str]) -> DataFrame:
    """One outcome per staged row: imported (first valid row of a new name), updated or dropped."""
    _, _, new = _upsert_groups(table, staged, value_cols)
    firsts = new.select("_key", F.col("_first_o").alias("_o"), F.lit(True).alias("_is_first"))
    return staged.withColumn("_key", F.when(F.col("valid"), ci_ai("name"))).join(firsts, ["_key", "_o"], "left").select(
        "file_id",
        "row_no",
        F.when(~F.col("valid"), F.lit("dropped"))
        .when(F.col("_is_first"), F.lit("imported"))
        .otherwise(F.lit("updated"))
        .alias("outcome"),
    )


def _upsert_table(table: DataFrame, staged: DataFrame, value_cols: list[str], kept_cols: list[str]) -> DataFrame:
    """Upsert staged rows into ``table`` by name ignoring case and accents.

    Existing rows keep their id, spelling and ``kept_cols``; the last valid
    staged row of a name gives ``value_cols``. New names get the first row's
    spelling and ids in order of their first valid row.
    """
    groups, current, new = _upsert_groups(table, staged, value_cols)
    matched = current.join(groups.select("_key", "_last"), "_key", "left")
    updated = matched.select(
        "id",
        "name",
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        *kept_cols,
    )
    added = _new_ids(new, table, [F.col("_first_o")]).select(
        "id",
        F.col("_first_name").alias("name"),
        *[F.col(f"_last.{c}").alias(c) for c in value_cols],
        *[F.lit(None).cast("string").alias(c) for c in kept_cols],
    )
    return updated.unionByName(added)


BOOK_VALUES = ["price", "availability", *LINK_COLUMNS.values()]


def import_books(books: DataFrame, rows: DataFrame) -> DataFrame:
    """Catalog after upserting every book workbook row."""
    return _upsert_table(books, _book_rows(rows), BOOK_VALUES, ["image_filename"])


def import_books_outcomes(books: DataFrame, rows: DataFrame) -> DataFrame:
    """One outcome per book workbook row: imported, updated or dropped."""
    return _upsert_outcomes(books, _book_rows(rows), BOOK_VALUES)


def import_buyers(buyers: DataFrame, rows: DataFrame) -> DataFrame:
    """Buyers after upserting every buyer workbook row."""
    return _upsert_table(buyers, _buyer_rows(rows), ["address"], ["dormitory"])


def import_buyers_outcomes(buyers: DataFrame, rows: DataFrame) -> DataFrame:
    """One outcome per buyer workbook row: imported, updated or skipped."""
    out = _upsert_outcomes(buyers, _buyer_rows(rows), ["address"])
    return out.replace("dropped", "skipped", subset=["outcome"])


def master_import_rejects(rows: DataFrame) -> DataFrame:
    """Catalog and buyer workbook rows an import skips, with the reason."""
    books = _book_rows(rows).select(*KEY, F.lit("books").alias("sheet_kind"), "name", "valid")
    buyers = _buyer_rows(rows).select(*KEY, F.lit("buyers").alias("sheet_kind"), "name", "valid")
    no_name = F.coalesce("name", F.lit("")) == ""
    return books.unionByName(buyers).where(~F.col("valid")).select(
        *KEY, "sheet_kind", F.when(no_name, "Nama kosong").otherwise("Harga tidak valid").alias("reason")
    )


def master_import_outcomes(rows: DataFrame, books: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per catalog or buyer file: rows imported as new, updated and dropped."""
    both = import_books_outcomes(books, rows).unionByName(
        import_buyers_outcomes(buyers, rows).replace("skipped", "dropped", subset=["outcome"])
    )
    files = _kind(rows, "books", "buyers").select("file_id", "row_no", "sheet_kind")
    return files.join(both, KEY).groupBy("file_id").agg(
        F.first("sheet_kind").alias("sheet_kind"),
        F.count_if(F.col("outcome") == "imported").alias("imported"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
    )


def import_summary(outcomes: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: how many rows had each outcome."""
    return outcomes.join(rows.select("file_id", "row_no"), KEY).groupBy("file_id").pivot("outcome").count().na.fill(0)


# Sales imports


def _sales_columns() -> list[Column]:
    # A number too large for a quantity passes here; its total is then over the limit.
    qty, readable = read_truncated_int(field("Jumlah")), F.coalesce(is_number(field("Jumlah")), F.lit(False))
    base_ok = filled("Nama Pembeli") & filled("Nama Kitab") & filled("Jumlah") & readable
    return [
        "file_id",
        "row_no",
        "uploaded_at",
        "sheet_kind",
        row_order().alias("_o"),
        field("Nama Pembeli").alias("buyer"),
        field("Nama Kitab").alias("book_name"),
        qty.alias("quantity"),
        base_ok.alias("base_ok"),
        F.when(~filled("Nama Pembeli"), F.lit("Nama Pembeli kosong"))
        .when(~filled("Nama Kitab"), F.lit("Nama Kitab kosong"))
        .when(~filled("Jumlah"), F.lit("Jumlah kosong"))
        .when(~readable, F.lit("Jumlah tidak valid"))
        .alias("base_reason"),
    ]


def _offline_status() -> tuple[Column, Column]:
    raw = field("Status Pembayaran")
    canonical = F.when(~present("Status Pembayaran"), F.lit(DEFAULT_STATUS))
    for s in PAYMENT_STATUSES:
        canonical = canonical.when(F.lower(raw) == F.lit(s.lower()), F.lit(s))
    return canonical, canonical.isNotNull()


def _offline_rows(rows: DataFrame) -> DataFrame:
    status, status_ok = _offline_status()
    staged = _kind(rows, "offline_sales").select(
        *_sales_columns(),
        status.alias("payment_status"),
        status_ok.alias("status_ok"),
        field_or("Alamat", "").alias("address"),
    )
    return staged.withColumn("checked", F.col("base_ok") & F.col("status_ok")).withColumn(
        "check_reason", F.coalesce(F.col("base_reason"), F.when(~F.col("status_ok"), F.lit("Status Pembayaran tidak valid")))
    )


def _online_rows(rows: DataFrame, as_of) -> DataFrame:
    ship = F.when(present("Ongkir"), read_decimal(field("Ongkir"))).otherwise(F.lit(DEFAULT_IMPORT_SHIPPING).cast(MONEY))
    tdate_raw = field("Tanggal Transfer")
    parsed = parse_transfer_date(tdate_raw)
    tdate = F.when(~present("Tanggal Transfer"), F.lit(as_timestamp(as_of).date())).when(
        tdate_raw == "", F.lit(None).cast("date")
    ).otherwise(parsed)
    tdate_ok = ~present("Tanggal Transfer") | (tdate_raw == "") | parsed.isNotNull()
    staged = _kind(rows, "online_sales").select(
        *_sales_columns(),
        field_or("Alamat Kirim", "").alias("buyer_address"),
        ship.alias("shipping_cost"),
        tdate.alias("transfer_date"),
        ship.isNotNull().alias("ship_ok"),
        tdate_ok.alias("date_ok"),
    )
    return staged.withColumn("checked", F.col("base_ok") & F.col("ship_ok") & F.col("date_ok")).withColumn(
        "check_reason",
        F.coalesce(
            F.col("base_reason"),
            F.when(~F.col("ship_ok"), F.lit("Ongkir tidak valid")),
            F.when(~F.col("date_ok"), F.lit("Tanggal Transfer tidak valid")),
        ),
    )


def _match_books(staged: DataFrame, books: DataFrame) -> DataFrame:
    catalog = books.select(F.col("id").alias("book_id"), F.col("name").alias("_book_name"), "price")
    return staged.join(catalog, ci_ai(staged["book_name"]) == ci_ai(catalog["_book_name"]), "left").drop("_book_name")


def resolve_books(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Book id and current price for the book name of every sales row; NULL when unknown."""
    staged = _kind(rows, "offline_sales", "online_sales").where(filled("Nama Kitab")).select(
        *KEY, field("Nama Kitab").alias("book_name")
    )
    return _match_books(staged, books).select(*KEY, "book_name", "book_id", "price")


def _buyer_firsts(staged: DataFrame, buyers: DataFrame) -> DataFrame:
    known = buyers.select(ci_ai("name").alias("_key"))
    candidates = staged.withColumn("_key", ci_ai("buyer")).join(known, "_key", "left_anti")
    return candidates.groupBy("_key").agg(
        F.min_by(F.struct("buyer", "address", "file_id", "row_no"), "_o").alias("_f"), F.min("_o").alias("_first_o")
    )


def resolve_buyers(rows: DataFrame, buyers: DataFrame, check_status: bool = False) -> DataFrame:
    """Buyers a sales import must create: unknown names, with their first row's address."""
    staged = _offline_rows(rows).where("checked" if check_status else "base_ok")
    firsts = _buyer_firsts(staged, buyers)
    return firsts.select(
        F.col("_f.buyer").alias("name"),
        F.col("_f.address").alias("address"),
        F.col("_f.file_id").alias("first_file_id"),
        F.col("_f.row_no").alias("first_row_no"),
    )


def _rejects(staged: DataFrame, priced: DataFrame) -> DataFrame:
    """Rows failing the field checks, then checked rows whose book is unknown or whose total overflows."""
    unknown = F.format_string(UNKNOWN_BOOK_FORMAT, F.col("book_name"))
    return staged.where(~F.col("checked")).select(*KEY, "sheet_kind", F.col("check_reason").alias("reason")).unionByName(
        priced.where(F.col("book_id").isNull() | F.col("total_price").isNull()).select(
            *KEY, "sheet_kind",
            F.when(F.col("book_id").isNull(), unknown).otherwise(F.lit("Total Harga melebihi batas")).alias("reason"),
        )
    )


def _offline_priced(staged: DataFrame, books: DataFrame) -> DataFrame:
    return _match_books(staged.where("checked"), books).withColumn("total_price", line_total(F.col("price"), F.col("quantity")))


def _online_priced(staged: DataFrame, books: DataFrame) -> DataFrame:
    return _match_books(staged.where("checked"), books).withColumn(
        "total_price", line_total(F.col("price"), F.col("quantity"), F.col("shipping_cost"))
    )


def offline_import_rejects(rows: DataFrame, books: DataFrame) -> DataFrame:
    """In-store sales rows an import skips, with the reason."""
    staged = _offline_rows(rows)
    return _rejects(staged, _offline_priced(staged, books))


def online_import_rejects(rows: DataFrame, books: DataFrame, as_of) -> DataFrame:
    """Shipped-sales rows an import skips, with the reason."""
    staged = _online_rows(rows, as_of)
    return _rejects(staged, _online_priced(staged, books))


def import_offline_sales(sales: DataFrame, buyers: DataFrame, books: DataFrame, rows: DataFrame, as_of) -> dict[str, DataFrame]:
    """Import in-store sales rows: new buyers, new sale lines and rejected rows.

    A buyer unknown by name is created at its first row that passes the field
    checks, even when its book is then not found.
    """
    staged = _offline_rows(rows)
    checked = staged.where("checked")
    firsts = _buyer_firsts(checked, buyers)
    new_buyers = _new_ids(firsts, buyers, [F.col("_first_o")]).select(
        "id", F.col("_f.buyer").alias("name"), F.col("_f.address").alias("address"),
        F.lit(None).cast("string").alias("dormitory"), "_key",
    )
    all_buyers = buyers.select("id", ci_ai("name").alias("_key")).unionByName(new_buyers.select("id", "_key"))
    priced = _offline_priced(staged, books).withColumn("_key", ci_ai("buyer")).join(
        all_buyers.withColumnRenamed("id", "buyer_id"), "_key", "left"
    )
    ok = F.col("book_id").isNotNull() & F.col("total_price").isNotNull()
    accepted = _new_ids(priced.where(ok), sales, [F.col("_o")]).select(
        "file_id", "row_no", "id", "buyer_id", "book_id", "quantity", "total_price", "payment_status",
        ntz(as_of).alias("sale_date"),
    )
    return {"sales": accepted, "buyers": new_buyers.drop("_key"), "rejected": _rejects(staged, _offline_priced(staged, books))}


def import_online_sales(sales: DataFrame, books: DataFrame, rows: DataFrame, as_of) -> dict[str, DataFrame]:
    """Import shipped-sales rows: each row priced with its own shipping, not split."""
    staged = _online_rows(rows, as_of)
    priced = _online_priced(staged, books)
    ok = F.col("book_id").isNotNull() & F.col("total_price").isNotNull()
    accepted = _new_ids(priced.where(ok), sales, [F.col("_o")]).select(
        "file_id", "row_no", "id", F.col("buyer").alias("buyer_name"), "buyer_address", "book_id", "quantity",
        "shipping_cost", "total_price", "transfer_date", ntz(as_of).alias("sale_date"),
    )
    return {"sales": accepted, "rejected": _rejects(staged, priced)}


def import_warnings(rejected: DataFrame) -> DataFrame:
    """One warning line per skipped row: 'Baris <row>: <reason>'."""
    return rejected.select(*KEY, "sheet_kind", F.format_string(WARNING_FORMAT, F.col("row_no"), F.col("reason")).alias("warning"))


def import_outcome_counts(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Per sales file: rows, rows an import would take, and rows it would skip.

    A row is taken when it passes the field checks of its sheet kind and its
    book name matches the catalog.
    """
    cols = ["file_id", "row_no", "sheet_kind", "book_name", "checked"]
    staged = _offline_rows(rows).select(*cols).unionByName(_online_rows(rows, "1970-01-01").select(*cols))
    matched = _match_books(staged, books.select("id", "name", "price"))
    taken = F.col("checked") & F.col("book_id").isNotNull()
    return matched.groupBy("file_id").agg(
        F.first("sheet_kind").alias("sheet_kind"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(taken).alias("imported"),
        F.count_if(~taken).alias("skipped"),
    )
