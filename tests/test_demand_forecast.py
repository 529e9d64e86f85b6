"""Monthly demand per book: literal answers, and accuracy on a month the forecast has not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.analytics import book_demand_forecast
from ledgerspark.plans import analytics
from ledgerspark.sources.tables import Tables

SALES = "book_id long, quantity int, sale_date timestamp_ntz"


def test_mean_and_median_of_whole_months(spark):
    # Made-up sales.
    april = dt.date(2026, 4, 1)
    books = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    day = dt.datetime
    offline = [(1, 4, day(2026, 1, 31, 23)), (1, 1, day(2026, 2, 1)), (2, 9, day(2026, 3, 31, 23, 59)), (1, 99, None), (3, 99, day(2026, 4, 1))]
    online = [(1, 3, day(2026, 2, 28)), (1, 7, day(2026, 3, 1)), (2, -3, day(2026, 3, 2))]
    tables = [spark.createDataFrame(rows, SALES) for rows in (offline, online)]
    found = {r.book_id: r.forecast for r in book_demand_forecast(books, *tables, april).collect()}
    assert found == {1: (5 + 4) / 2, 2: 1.0, 3: 0.0}  # months of 4, 4, 7 and 0, 0, 6
    none = [t.limit(0) for t in tables]
    assert [r.forecast for r in book_demand_forecast(books, *none, april).collect()] == [0, 0, 0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_three_months(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    t = Tables(spark, root)
    lines = t.offline_sales.select("book_id", "quantity", "sale_date").union(t.online_sales.select("book_id", "quantity", "sale_date"))
    month = F.date_format("sale_date", "yyyy-MM")
    units = lines.groupBy("book_id").agg(
        F.coalesce(F.sum(F.when(month == "2026-04", F.col("quantity"))), F.lit(0)).alias("actual"),
        (F.coalesce(F.sum(F.when(month.between("2026-01", "2026-03"), F.col("quantity"))), F.lit(0)) / 3).alias("plain"),
    )
    both = analytics.book_demand_forecast(spark, root).join(units, "book_id", "left").na.fill(0)
    error = both.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("own"), F.sum(F.abs(F.col("plain") - F.col("actual"))).alias("plain")).first()
    assert error.own <= 0.95 * error.plain, error
