"""Workbook import jobs: read staged workbook rows and the tables under ``root``.

Jobs return the table or report a user sees; the ``*_outputs`` helpers give
every output of an import (new rows, rejects, outcomes) for writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import imports
from ledgerspark.sources.tables import Tables

IMPORT_AS_OF = "2026-07-01 00:00:00"


def clean_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    return imports.clean_workbook_cells(Tables(spark, root).workbook_rows)


def parse_workbook_dates(spark: SparkSession, root: str) -> DataFrame:
    return imports.parse_workbook_dates(Tables(spark, root).workbook_rows)


def swapped_transfer_dates(spark: SparkSession, root: str) -> DataFrame:
    return imports.swapped_transfer_dates(Tables(spark, root).workbook_rows)


def latest_row_per_name(spark: SparkSession, root: str) -> DataFrame:
    return imports.latest_row_per_name(Tables(spark, root).workbook_rows)


def validate_workbook_layout(spark: SparkSession, root: str) -> DataFrame:
    return imports.validate_workbook_layout(Tables(spark, root).workbook_rows)


def repeated_workbook_uploads(spark: SparkSession, root: str) -> DataFrame:
    return imports.repeated_workbook_uploads(Tables(spark, root).workbook_rows)


def import_books_workbooks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.import_books(t.books, t.workbook_rows)


def import_buyers_workbooks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.import_buyers(t.offline_buyers, t.workbook_rows)


def master_import_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.master_import_outcomes(t.workbook_rows, t.books, t.offline_buyers)


def resolve_books(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.resolve_books(t.workbook_rows, t.books)


def resolve_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.resolve_buyers(t.workbook_rows, t.offline_buyers)


def import_offline_sales_outputs(spark: SparkSession, root: str, as_of=IMPORT_AS_OF) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return imports.import_offline_sales(t.offline_sales, t.offline_buyers, t.books, t.workbook_rows, as_of)


def import_online_sales_outputs(spark: SparkSession, root: str, as_of=IMPORT_AS_OF) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return imports.import_online_sales(t.online_sales, t.books, t.workbook_rows, as_of)


def import_offline_sales_workbooks(spark: SparkSession, root: str, as_of=IMPORT_AS_OF) -> DataFrame:
    return import_offline_sales_outputs(spark, root, as_of)["sales"]


def import_online_sales_workbooks(spark: SparkSession, root: str, as_of=IMPORT_AS_OF) -> DataFrame:
    return import_online_sales_outputs(spark, root, as_of)["sales"]


def import_warnings(spark: SparkSession, root: str, as_of=IMPORT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    off = imports.offline_import_rejects(t.workbook_rows, t.books)
    on = imports.online_import_rejects(t.workbook_rows, t.books, as_of)
    return imports.import_warnings(off.unionByName(on))


def import_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imports.import_outcome_counts(t.workbook_rows, t.books)
