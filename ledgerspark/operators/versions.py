"""Daily versions of the sales tables: which lines each day's requests changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.changes import Resolved

MONEY = "decimal(20,2)"


def day_number(time: str) -> Column:
    """A day as a rising number such as 20260131, null for no time."""
    return F.date_format(time, "yyyyMMdd").cast("bigint")


def line_edits(lines: DataFrame, resolved: Resolved, changes: DataFrame) -> DataFrame:
    """The lines that each day changed, as they were after its last request.

    Has the columns of `lines`, `deleted` (then only the id counts) and `version`, the day.
    """
    days = changes.select("change_id", day_number("submitted_at").alias("version")).dropDuplicates(["change_id"])
    new = [c for c in lines.columns if c != "id" and c in resolved.applied.columns]
    last = (
        resolved.applied.join(days, "change_id")
        .groupBy("id", "version")
        .agg(F.max_by(F.struct((F.col("action") == "delete").alias("deleted"), *new), "o").alias("new"))
        .select("id", "version", "new.*")
    )
    stored = lines.drop(*new).join(last.select("id").distinct(), "id", "left_semi")
    return last.join(stored, "id").select(*lines.columns, "deleted", "version")


def daily_versions(name: str, lines: DataFrame, edits: DataFrame | None, days: DataFrame) -> DataFrame:
    """(day, table, edited, deleted, lines, amount) for each of `days` (version), from the first state and the edits."""
    per_day = days.select("version", *[F.lit(0).cast("bigint").alias(c) for c in ("edited", "deleted")], F.lit(0).cast(MONEY).alias("moved"))
    if edits is not None:
        row = F.struct(*[c for c in lines.columns if c != "id"]).alias("row")
        first = lines.join(edits.select("id").distinct(), "id", "left_semi")
        states = first.select("id", F.lit(None).cast("bigint").alias("version"), F.lit(False).alias("deleted"), row)
        states = states.union(edits.select("id", "version", "deleted", row))
        before = F.lag("row").over(Window.partitionBy("id").orderBy("version"))
        price = F.when(F.col("deleted"), 0).otherwise(F.col("row.total_price"))
        moves = states.withColumn("before", before).where("version is not null").select(
            "version",
            (~F.col("deleted") & ~F.col("row").eqNullSafe(F.col("before"))).cast("bigint").alias("edited"),
            F.col("deleted").cast("bigint").alias("deleted"),
            (price - F.col("before.total_price")).cast(MONEY).alias("moved"),
        )
        per_day = per_day.union(moves)
    per_day = per_day.groupBy("version").agg(*[F.sum(c).alias(c) for c in ("edited", "deleted", "moved")])
    total = lines.agg(F.count("*").alias("all_lines"), F.coalesce(F.sum("total_price"), F.lit(0)).alias("all_amount"))
    upto = Window.orderBy("version")  # one row per day
    return per_day.crossJoin(F.broadcast(total)).select(
        F.to_date(F.col("version").cast("string"), "yyyyMMdd").alias("day"),
        F.lit(name).alias("table"),
        "edited",
        "deleted",
        (F.col("all_lines") - F.sum("deleted").over(upto)).alias("lines"),
        (F.col("all_amount") + F.sum("moved").over(upto)).cast(MONEY).alias("amount"),
    )
