"""Scanning the business tables and raw inputs.

Every table is one Parquet dataset named after it under a root folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The business tables and the raw inputs this library reads.
BUSINESS_TABLES = ("books", "offline_buyers", "offline_sales", "online_sales", "cash_records")
RAW_INPUTS = ("workbook_rows", "order_requests", "record_changes", "quote_log", "uploads", "areas", "rate_card")

SCHEMAS = {
    "books": "id BIGINT, name STRING, price DECIMAL(10,2), availability STRING, link_ig STRING, "
    "link_wa STRING, link_shopee STRING, link_tiktok STRING, image_filename STRING",
    "offline_buyers": "id BIGINT, name STRING, address STRING, dormitory STRING",
    "offline_sales": "id BIGINT, buyer_id BIGINT, book_id BIGINT, quantity INT, total_price DECIMAL(10,2), "
    "payment_status STRING, sale_date TIMESTAMP_NTZ",
    "online_sales": "id BIGINT, buyer_name STRING, buyer_address STRING, book_id BIGINT, quantity INT, "
    "shipping_cost DECIMAL(10,2), total_price DECIMAL(10,2), transfer_date DATE, sale_date TIMESTAMP_NTZ",
    "cash_records": "id BIGINT, type STRING, description STRING, amount DECIMAL(10,2), category STRING, "
    "record_date DATE, created_at TIMESTAMP_NTZ",
    "workbook_rows": "file_id BIGINT, file_name STRING, sheet_kind STRING, uploaded_at TIMESTAMP_NTZ, "
    "row_no INT, cells ARRAY<STRUCT<header: STRING, value: STRING>>",
    "order_requests": "request_id BIGINT, channel STRING, received_at TIMESTAMP_NTZ, body STRING",
    "record_changes": "change_id BIGINT, batch_id BIGINT, submitted_at TIMESTAMP_NTZ, target STRING, "
    "action STRING, target_ref STRING, body STRING",
    "quote_log": "request_id BIGINT, requested_at TIMESTAMP_NTZ, destination_area_id STRING, weight INT, "
    "response STRING",
    "uploads": "upload_id BIGINT, file_name STRING, size_bytes BIGINT, uploaded_at TIMESTAMP_NTZ, book_id BIGINT",
    "areas": "id STRING, name STRING",
    "rate_card": "pos INT, origin_area_id STRING, destination_area_id STRING, company STRING, type STRING, "
    "description STRING, min_weight INT, max_weight INT, price DECIMAL(10,2), estimation_day STRING",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    base = root.rstrip("/")
    return f"{base}/{name}.parquet" if path_exists(spark, f"{base}/{name}.parquet") else f"{base}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).books`` scans ``books``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)
