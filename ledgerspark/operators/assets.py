"""Book images: intake of uploads, a manifest per file type, and stale images.

Stored names are ``<epoch seconds>_<safe name>``. Nothing is deleted here:
stale images are listed for a separate clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import epoch_seconds_utc
from ledgerspark.functions.text import safe_file_name
from ledgerspark.session import ship_package

# Image types the shop accepts, by the text after the last '.'.
ALLOWED_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "webp")
MAX_UPLOAD_BYTES = 16 * 1024 * 1024


def _extension():
    return F.lower(F.substring_index(F.col("file_name"), ".", -1))


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload with its lower-cased extension and a rejection reason (NULL when accepted)."""
    has_dot = F.col("file_name").contains(".")
    ext = F.when(has_dot, _extension())
    reason = (
        F.when(~has_dot, F.lit("no_extension"))
        .when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("extension_not_allowed"))
        .when(F.col("size_bytes") > MAX_UPLOAD_BYTES, F.lit("too_large"))
    )
    return uploads.select("*", ext.alias("extension"), reason.alias("reason"))


def ingest_uploads(uploads: DataFrame) -> DataFrame:
    """Accepted uploads with their safe, timestamped stored name."""
    ship_package(uploads.sparkSession)
    accepted = classify_uploads(uploads).where(F.col("reason").isNull())
    stored = F.concat(epoch_seconds_utc("uploaded_at").cast("string"), F.lit("_"), safe_file_name(F.col("file_name")))
    return accepted.select("upload_id", "book_id", stored.alias("stored_name"))


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    return classify_uploads(uploads).where(F.col("reason").isNotNull()).select("upload_id", "file_name", "reason")


def upload_manifest(uploads: DataFrame) -> DataFrame:
    """Accepted images and their bytes per lower-cased extension."""
    accepted = classify_uploads(uploads).where(F.col("reason").isNull())
    return accepted.groupBy("extension").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))


def stale_assets(uploads: DataFrame, books: DataFrame) -> DataFrame:
    """Stored images of deleted books, or of books that now name another image."""
    assets = ingest_uploads(uploads).where(F.col("book_id").isNotNull())
    shown = books.select(F.col("id").alias("book_id"), "image_filename", F.lit(True).alias("_exists"))
    joined = assets.join(shown, "book_id", "left")
    reason = F.when(F.col("_exists").isNull(), F.lit("book_deleted")).when(
        ~F.coalesce(F.col("image_filename") == F.col("stored_name"), F.lit(False)), F.lit("replaced")
    )
    return joined.select("upload_id", "book_id", "stored_name", reason.alias("reason")).where(F.col("reason").isNotNull())
