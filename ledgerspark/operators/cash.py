"""Cash ledger: listings, totals, balance, monthly budget figures and the report.

``debit`` is cash in and ``kredit`` cash out. Every total is one conditional
aggregate over a single scan, so the listing and its summary share a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import DAY_FIRST, filter_day_range
from ledgerspark.functions.numbers import read_id

SUM_MONEY = "decimal(20,2)"
# Balance labels shown beside the cash summary.
POSITIVE_LABEL = "Saldo Positif"
NEGATIVE_LABEL = "Saldo Negatif"
# Report labels: entry types and the footer rows.
DEBIT_LABEL = "Debit (Kas Masuk)"
KREDIT_LABEL = "Kredit (Kas Keluar)"
FOOTER_TITLE = "RINGKASAN"
FOOTER_DEBIT = "Total Debit"
FOOTER_KREDIT = "Total Kredit"
FOOTER_BALANCE = "Saldo Akhir"


def _typed_sum(t: str):
    return F.coalesce(F.sum(F.when(F.col("type") == t, F.col("amount"))), F.lit(0)).cast(SUM_MONEY)


def cash_ledger(cash: DataFrame, start=None, end=None, type_: str | None = None) -> DataFrame:
    """Entries in the date range and of one type, newest record date first."""
    rows = filter_day_range(cash, "record_date", start, end)
    if type_:
        rows = rows.where(F.col("type") == type_)
    return rows.select(
        "*", F.date_format("record_date", DAY_FIRST).alias("record_date_formatted")
    ).orderBy(F.col("record_date").desc(), F.col("id").desc())


def cash_summary(cash: DataFrame, start=None, end=None) -> DataFrame:
    """Always one row: cash in, cash out, balance and its label. Any type filter is ignored."""
    rows = filter_day_range(cash.select("type", "amount", "record_date"), "record_date", start, end)
    totals = rows.agg(_typed_sum("debit").alias("total_debit"), _typed_sum("kredit").alias("total_kredit"))
    kas = (F.col("total_debit") - F.col("total_kredit")).cast("decimal(21,2)")
    return totals.select(
        "total_debit",
        "total_kredit",
        kas.alias("total_kas"),
        F.when(kas >= 0, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL)).alias("label"),
    )


def cash_totals_by_type(cash: DataFrame, start=None, end=None) -> DataFrame:
    """Sum and count of entries per type present in the range."""
    rows = filter_day_range(cash.select("type", "amount", "record_date"), "record_date", start, end)
    return rows.groupBy("type").agg(
        F.sum("amount").cast(SUM_MONEY).alias("total"), F.count(F.lit(1)).alias("entries")
    )


def requested_ids(changes: DataFrame, target: str) -> DataFrame:
    """Distinct record ids named by change requests on ``target``; unreadable refs are ignored."""
    return (
        changes.where(F.col("target") == target)
        .select(read_id("target_ref").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def lookup_cash_records_by_id(cash: DataFrame, changes: DataFrame) -> DataFrame:
    """Every requested id with whether it exists and its type, amount and date."""
    ids = requested_ids(changes, "cash_records")
    found = cash.select("id", "type", "amount", "record_date", F.lit(True).alias("_hit"))
    return ids.join(found, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("found"), "type", "amount", "record_date"
    )


def daily_cash(cash: DataFrame) -> DataFrame:
    """Cash in and out per record day."""
    return cash.groupBy(F.col("record_date").alias("day")).agg(
        _typed_sum("debit").alias("debit"), _typed_sum("kredit").alias("kredit")
    )


def cash_running_balance(cash: DataFrame) -> DataFrame:
    """Daily cash in, cash out, net and running balance over the whole ledger.

    The running sum runs over one row per day, so its single ordered window is
    bounded by the calendar, not by the number of entries.
    """
    days = daily_cash(cash.where(F.col("record_date").isNotNull()))
    net = (F.col("debit") - F.col("kredit")).cast("decimal(21,2)")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "debit", "kredit", net.alias("net")).withColumn(
        "balance", F.sum("net").over(upto).cast("decimal(22,2)")
    )


def cash_monthly_by_category(cash: DataFrame) -> DataFrame:
    """Entries and totals per (month, type, category); NULL category joins ''."""
    return cash.where(F.col("record_date").isNotNull()).groupBy(
        F.trunc("record_date", "MM").alias("month"),
        "type",
        F.coalesce("category", F.lit("")).alias("category"),
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(SUM_MONEY).alias("total"))


SALES_CATEGORY = "Penjualan"


def cash_sales_reconciliation(cash: DataFrame, offline: DataFrame, online: DataFrame) -> DataFrame:
    """Sales income in the ledger beside paid sales of both channels, per month.

    A NULL payment status counts as paid, and shipped sales count in the month of
    their transfer. Each table is summed per month before the three meet.
    """

    def monthly(rows: DataFrame, day: str, amount: str, name: str) -> DataFrame:
        counted = rows.where(F.col(day).isNotNull()).groupBy(F.trunc(day, "MM").alias("month"))
        return counted.agg(F.sum(amount).cast(SUM_MONEY).alias(name))

    income = cash.where((F.col("type") == "debit") & (F.col("category") == SALES_CATEGORY))
    paid = offline.where(F.coalesce("payment_status", F.lit("Lunas")) == "Lunas")
    parts = (
        monthly(income, "record_date", "amount", "ledger")
        .join(monthly(paid, "sale_date", "total_price", "offline_paid"), "month", "full_outer")
        .join(monthly(online, "transfer_date", "total_price", "online_paid"), "month", "full_outer")
    )
    sums = ["ledger", "offline_paid", "online_paid"]
    filled = parts.select("month", *(F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in sums))
    gap = F.col("ledger") - F.col("offline_paid") - F.col("online_paid")
    return filled.withColumn("difference", gap.cast("decimal(22,2)"))


def cash_report_rows(cash: DataFrame) -> DataFrame:
    """The exported ledger detail with its column titles, newest first."""
    return cash.select(
        F.date_format("record_date", DAY_FIRST).alias("Tanggal"),
        F.when(F.col("type") == "debit", F.lit(DEBIT_LABEL)).otherwise(F.lit(KREDIT_LABEL)).alias("Jenis Transaksi"),
        F.col("description").alias("Keterangan"),
        F.col("category").alias("Kategori"),
        F.col("amount").cast(SUM_MONEY).alias("Jumlah"),
        F.lit(0).alias("section"),
        F.col("record_date").alias("_d"),
        F.col("id").alias("_id"),
    )


def _footer_row(k: int, label: str, value):
    return F.struct(F.lit(k).alias("k"), F.lit(label).alias("label"), value.cast(SUM_MONEY).alias("value"))


def cash_report(cash: DataFrame) -> DataFrame:
    """The full export: every entry, then a blank row and the summary footer.

    Labels sit in Tanggal and totals in Jumlah; the other footer cells are ''.
    """
    detail = cash_report_rows(cash)
    s = cash_summary(cash)
    footer = s.select(
        F.inline(
            F.array(
                _footer_row(1, "", F.lit(None).cast(SUM_MONEY)),
                _footer_row(2, FOOTER_TITLE, F.lit(None).cast(SUM_MONEY)),
                _footer_row(3, FOOTER_DEBIT, F.col("total_debit")),
                _footer_row(4, FOOTER_KREDIT, F.col("total_kredit")),
                _footer_row(5, FOOTER_BALANCE, F.col("total_kas").cast(SUM_MONEY)),
            )
        )
    ).select(
        F.col("label").alias("Tanggal"),
        F.lit("").alias("Jenis Transaksi"),
        F.lit("").alias("Keterangan"),
        F.lit("").alias("Kategori"),
        F.col("value").alias("Jumlah"),
        F.col("k").alias("section"),
        F.lit(None).cast("date").alias("_d"),
        F.lit(None).cast("bigint").alias("_id"),
    )
    both = detail.unionByName(footer)
    return both.orderBy(F.col("section"), F.col("_d").desc(), F.col("_id").desc()).drop("section", "_d", "_id")
