"""Estimates and models over the sales history.

Sketches: distinct buyers per month from mergeable HLL sketches, order-value
quantiles from Spark's GK-based ``percentile_approx``, and best sellers from a
partially aggregated count. Buyer identity groups records by folded name.
The forecast and the payment-risk score learn from the history itself.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date, ntz
from ledgerspark.functions.text import fold_text, strip_ws
from ledgerspark.session import ensure_checkpoint_dir, ship_package

# log2 of the HLL sketch size: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14
# GK accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_online_buyers(online: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers per month of sale; '' and 'nan' are not buyers.

    Small months are counted exactly: the sketch keeps exact coupons until it
    fills, and the estimate is rounded to a whole number.
    """
    buyer = F.lower(strip_ws("buyer_name"))
    rows = online.where(F.col("sale_date").isNotNull()).select(F.trunc("sale_date", "MM").alias("month"), buyer.alias("b"))
    buyers = F.when(~F.col("b").isin("", "nan"), F.col("b"))
    sketches = rows.groupBy("month").agg(F.hll_sketch_agg(buyers, lg_k).alias("s"))
    return sketches.select("month", F.round(F.hll_sketch_estimate("s")).cast("double").alias("buyers"))


def approx_order_value_quantiles(offline: DataFrame, online: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p25, p50, p75, p90 and p99 of line totals per channel."""
    lines = offline.select(F.lit("offline").alias("channel"), "total_price").unionByName(
        online.select(F.lit("online").alias("channel"), "total_price")
    )
    q = lines.groupBy("channel").agg(F.percentile_approx("total_price", list(QUANTILES), accuracy).alias("q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return q.select("channel", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def heavy_hitter_books(offline: DataFrame, online: DataFrame, share: float = 0.01) -> DataFrame:
    """Books holding at least ``share`` of all sale lines, with their line counts.

    Counting per book combines map-side, so even a book holding a third of
    all lines costs one partial count per task before the shuffle.
    """
    lines = offline.select("book_id").unionByName(online.select("book_id"))
    per_book = lines.groupBy("book_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_book.agg(F.sum("lines").alias("_n"))
    return per_book.crossJoin(F.broadcast(total)).where(F.col("lines") >= F.lit(share) * F.col("_n")).select(
        "book_id", F.col("lines").cast("double").alias("lines")
    )


def buyer_identity_resolution(buyers: DataFrame, online: DataFrame) -> DataFrame:
    """Person key of each in-store buyer and each distinct online (name, address) pair.

    Records link when folded names are equal and folded addresses are equal or
    one is empty. Within a name, an empty address links every record, so the
    whole name is one person; otherwise each address is its own person. The
    components therefore follow from one aggregate per folded name, with no
    iterative graph search.
    """
    ship_package(buyers.sparkSession)
    records = buyers.select(
        F.lit("offline").alias("kind"), F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"),
        F.col("address").alias("buyer_address"),
    ).unionByName(
        online.select("buyer_name", "buyer_address").distinct().select(
            F.lit("online").alias("kind"), F.lit(None).cast("bigint").alias("buyer_id"), "buyer_name", "buyer_address"
        )
    )

    def folded(c):
        f = F.coalesce(fold_text(c), F.lit(""))
        return F.when(f == "nan", F.lit("")).otherwise(f)

    keyed = records.select("*", folded(F.col("buyer_name")).alias("_n"), folded(F.col("buyer_address")).alias("_a")).where(
        F.col("_n") != ""
    )
    groups = keyed.groupBy("_n").agg(
        F.max(F.col("_a") == "").alias("_has_empty"), F.min(F.when(F.col("_a") != "", F.col("_a"))).alias("_min_a")
    )
    addr = F.when(F.col("_has_empty"), F.coalesce(F.col("_min_a"), F.lit(""))).otherwise(F.col("_a"))
    return keyed.join(groups, "_n").select(
        "kind", "buyer_id", "buyer_name", "buyer_address", F.concat(F.col("_n"), F.lit("|"), addr).alias("person")
    )


# Forecast


def daily_revenue(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Revenue of both channels per day of sale."""
    lines = offline.select("sale_date", "total_price").unionByName(online.select("sale_date", "total_price"))
    return lines.where(F.col("sale_date").isNotNull()).groupBy(F.to_date("sale_date").alias("day")).agg(
        F.sum("total_price").cast("double").alias("revenue")
    )


def _mape(actual: np.ndarray, forecast: np.ndarray) -> float:
    mask = actual != 0
    if not mask.any():
        return float("inf")
    return float(np.mean(np.abs((actual[mask] - forecast[mask]) / actual[mask])))


def _candidates(history: pd.Series, days: pd.DatetimeIndex) -> dict[str, np.ndarray]:
    """Forecasts of several simple models for ``days`` from a daily ``history``."""
    out = {}
    for window in (28, 56, 91, 182, 365):
        tail = history.iloc[-window:]
        out[f"mean_{window}"] = np.full(len(days), tail.mean())
        out[f"median_{window}"] = np.full(len(days), tail.median())
        level = tail.mean()
        by_dow = tail.groupby(tail.index.dayofweek).mean()
        factor = (by_dow / level).reindex(range(7)).fillna(1.0)
        out[f"weekday_{window}"] = np.array([level * factor[d.dayofweek] for d in days])
    return out


def forecast_series(series: pd.DataFrame, train_end: dt.date, horizon: int) -> pd.DataFrame:
    """Pick the model with the lowest backtest error on the last ``horizon`` training days."""
    s = series.set_index(pd.to_datetime(series["day"]))["revenue"].sort_index()
    s = s[s.index <= pd.Timestamp(train_end)]
    full = s.reindex(pd.date_range(s.index.min(), pd.Timestamp(train_end), freq="D"), fill_value=0.0)
    fit, check = full.iloc[:-horizon], full.iloc[-horizon:]
    scores = {k: _mape(check.to_numpy(), v) for k, v in _candidates(fit, check.index).items()}
    best = min(scores, key=scores.get)
    days = pd.date_range(pd.Timestamp(train_end) + pd.Timedelta(days=1), periods=horizon, freq="D")
    values = _candidates(full, days)[best]
    return pd.DataFrame({"day": days.date, "forecast": values.astype(float)})


def daily_revenue_forecast(offline: DataFrame, online: DataFrame, train_end="2026-03-31", horizon: int = 30) -> DataFrame:
    """Daily revenue forecast for ``horizon`` days after ``train_end``.

    Spark reduces the sales to one row per day; the model then runs on that
    series, whose length is bounded by the calendar, in one pandas task.
    """
    ship_package(offline.sparkSession)
    end = as_date(train_end)
    days = daily_revenue(offline, online).where(F.col("day") <= F.lit(end))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast_series(pdf[["day", "revenue"]], end, horizon)

    return days.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
        lambda pdf: fit(pdf), schema="day date, forecast double"
    )


# Payment risk


def _buyer_history(labelled: DataFrame) -> DataFrame:
    """Per (buyer, day): the buyer's lines and unpaid lines before that day.

    Lines are first reduced to one row per buyer and day with a partial
    aggregate, so a buyer holding a large share of all lines (the walk-in
    buyer) never lands whole in one task; the running sums then run over at
    most one row per calendar day of each buyer.
    """
    per_day = labelled.groupBy("buyer_id", F.to_date("sale_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("u")
    ).withColumn("dn", F.datediff(F.col("d"), F.lit(dt.date(1970, 1, 1))))
    w = Window.partitionBy("buyer_id").orderBy("dn")
    cols = [
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("hist_n"),
        F.coalesce(F.sum("u").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("hist_u"),
    ]
    for days in (30, 90):
        r = w.rangeBetween(-days, -1)
        cols += [
            F.coalesce(F.sum("n").over(r), F.lit(0)).alias(f"n{days}"),
            F.coalesce(F.sum("u").over(r), F.lit(0)).alias(f"u{days}"),
        ]
    return per_day.select("buyer_id", "d", *cols)


RISK_FEATURES = [
    "log_qty", "big_qty", "log_value", "walk_in", "hist_rate", "rate30", "rate90", "unpaid30", "unpaid90", "log_hist_n", "book_rate",
]


def unpaid_sale_risk(offline: DataFrame, cutoff="2026-01-01") -> DataFrame:
    """Probability that a recent in-store line stays unpaid, from a logistic model.

    Features: the line's quantity and value, whether it is the walk-in buyer,
    the buyer's unpaid share over all earlier days and over the last 30 and 90
    days, and the book's unpaid share over training lines. The model is
    MLlib logistic regression fitted on lines before ``cutoff``; every later
    line with a status is scored.
    """
    start = dt.datetime.combine(as_date(cutoff), dt.time())
    labelled = offline.where(F.col("payment_status").isin("Lunas", "Belum Lunas") & F.col("sale_date").isNotNull()).withColumn(
        "label", (F.col("payment_status") == "Belum Lunas").cast("double")
    )
    is_train = F.col("sale_date") < ntz(start)
    train_lines = labelled.where(is_train)
    prior = train_lines.agg(F.avg("label").alias("_prior"))
    strength = 20.0
    book = train_lines.groupBy("book_id").agg(F.sum("label").alias("_bu"), F.count(F.lit(1)).alias("_bn"))
    history = _buyer_history(labelled)

    p = F.col("_prior")
    feats = (
        labelled.withColumn("d", F.to_date("sale_date"))
        .join(history, ["buyer_id", "d"], "left")
        .join(book, "book_id", "left")
        .crossJoin(F.broadcast(prior))
        .select(
            "id",
            "label",
            is_train.alias("_train"),
            F.log1p(F.greatest(F.col("quantity"), F.lit(0)).cast("double")).alias("log_qty"),
            (F.col("quantity") >= 5).cast("double").alias("big_qty"),
            F.log1p(F.greatest(F.col("total_price"), F.lit(0)).cast("double")).alias("log_value"),
            (F.col("buyer_id") == 1).cast("double").alias("walk_in"),
            ((F.coalesce("hist_u", F.lit(0)) + F.lit(strength) * p) / (F.coalesce("hist_n", F.lit(0)) + F.lit(strength))).alias("hist_rate"),
            ((F.coalesce("u30", F.lit(0)) + F.lit(2.0) * p) / (F.coalesce("n30", F.lit(0)) + F.lit(2.0))).alias("rate30"),
            ((F.coalesce("u90", F.lit(0)) + F.lit(5.0) * p) / (F.coalesce("n90", F.lit(0)) + F.lit(5.0))).alias("rate90"),
            F.log1p(F.coalesce("u30", F.lit(0)).cast("double")).alias("unpaid30"),
            F.log1p(F.coalesce("u90", F.lit(0)).cast("double")).alias("unpaid90"),
            F.log1p(F.coalesce("hist_n", F.lit(0)).cast("double")).alias("log_hist_n"),
            ((F.coalesce("_bu", F.lit(0)) + F.lit(strength) * p) / (F.coalesce("_bn", F.lit(0)) + F.lit(strength))).alias("book_rate"),
        )
    )
    # The features feed the scaler fit, the regression and the scoring pass; materializing
    # them once (one narrow row per line) saves rerunning the history windows for each.
    ensure_checkpoint_dir(offline.sparkSession)
    feats = feats.checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(feats.where("_train"))
    scored = model.transform(feats.where(~F.col("_train")))
    return scored.select("id", vector_to_array("probability")[1].alias("p_unpaid"))


def book_demand_forecast(books: DataFrame, offline: DataFrame, online: DataFrame, month: dt.date, months: int = 18) -> DataFrame:
    """(book_id, forecast): copies of each book expected to sell in the month that begins on ``month``.

    The forecast lies halfway between the mean and the median of the book's last ``months``
    months, those without sales counting 0: single large orders move the median little, and the
    mean keeps slow sellers above 0. Lines sold in ``month`` or later are not looked at. A
    history shorter than ``months`` is taken from its first month on.
    """
    lines = offline.select("book_id", "quantity", "sale_date").unionByName(online.select("book_id", "quantity", "sale_date"))
    age = F.months_between(F.lit(month), F.trunc("sale_date", "MM")).cast("int")  # 1 for the month before
    sold = lines.where(F.col("sale_date") < F.lit(month)).select("book_id", "quantity", age.alias("age")).where(F.col("age") <= months)
    # At most `months` rows a book are left before they are put together.
    monthly = sold.groupBy("book_id", "age").agg(F.sum("quantity").cast("double").alias("units"))
    length = monthly.agg(F.coalesce(F.max("age"), F.lit(1)).alias("n"))  # one row
    units = monthly.groupBy("book_id").agg(F.collect_list("units").alias("units"))
    filled = units.crossJoin(F.broadcast(length)).select(
        "book_id", "n", F.array_sort(F.concat("units", F.array_repeat(F.lit(0.0), F.col("n") - F.size("units")))).alias("units")
    )
    low, high = (F.get("units", F.floor(at / 2).cast("int")) for at in (F.col("n") - 1, F.col("n")))
    mean = F.aggregate("units", F.lit(0.0), lambda total, u: total + u) / F.col("n")
    expected = filled.select("book_id", ((mean + (low + high) / 2) / 2).alias("forecast"))
    return books.select(F.col("id").alias("book_id")).join(expected, "book_id", "left").select(
        "book_id", F.coalesce("forecast", F.lit(0.0)).alias("forecast")
    )
