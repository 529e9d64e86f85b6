"""Estimates, identities and models against exact answers and held-out rows."""

import os

import numpy as np
import pandas as pd
import pytest

from ledgerspark.operators import analytics
from ledgerspark.plans import analytics as jobs
from ledgerspark.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_buyers_are_close_and_small_months_exact(spark, root):
    sales = Tables(spark, root).online_sales.select("buyer_name", "sale_date").toPandas().dropna(subset=["sale_date"])
    name = sales.buyer_name.str.strip().str.lower()
    exact = name.mask(name.isin(["", "nan"])).groupby(sales.sale_date.dt.date.map(lambda d: d.replace(day=1))).nunique()
    got = {r.month: r.buyers for r in jobs.approx_distinct_online_buyers(spark, root).collect()}
    assert got.keys() == set(exact.index)
    assert all(got[m] == n if n < 100 else abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_a_month_without_named_buyers_has_none(spark):
    sales = spark.sql("SELECT ' NaN ' AS buyer_name, timestamp_ntz'2025-08-03 10:00:00' AS sale_date")
    assert [r.buyers for r in analytics.approx_distinct_online_buyers(sales).collect()] == [0.0]


def test_quantiles_are_within_one_percent_of_rank(spark, root):
    t = Tables(spark, root)
    got = {r.channel: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    for channel, table in (("offline", t.offline_sales), ("online", t.online_sales)):
        values = np.sort(table.select("total_price").toPandas().total_price.dropna().astype(float))
        for name, q in zip(("p25", "p50", "p75", "p90", "p99"), analytics.QUANTILES):
            value = float(got[channel][name])
            first, last = np.searchsorted(values, value), np.searchsorted(values, value, "right")
            assert last > first and first - 0.01 * len(values) <= q * len(values) <= last + 0.01 * len(values)


def test_people_are_joined_by_name_and_empty_addresses(spark):
    buyers = spark.createDataFrame([(1, "Áni", "Jl.  Satu"), (2, "Budi", "x"), (3, " ", "x")], "id long, name string, address string")
    online = spark.createDataFrame([("ANI ", "jl. dua"), ("ani", "nan"), ("budi", "y"), ("nan", "x"), ("budi", "y")], "buyer_name string, buyer_address string")
    got = analytics.buyer_identity_resolution(buyers, online).select("buyer_id", "buyer_name", "person").collect()
    assert sorted((tuple(r) for r in got), key=repr) == [
        (1, "Áni", "ani|jl. dua"), (2, "Budi", "budi|x"), (None, "ANI ", "ani|jl. dua"), (None, "ani", "ani|jl. dua"), (None, "budi", "budi|y"),
    ]


def test_forecast_is_no_worse_than_the_recent_mean(spark, root):
    t = Tables(spark, root)
    days = analytics.daily_revenue(t.offline_sales, t.online_sales).toPandas().set_index("day").revenue
    days.index = pd.to_datetime(days.index)
    ahead = pd.date_range("2026-04-01", "2026-04-30")
    actual = days.reindex(ahead).dropna()
    recent = days.reindex(pd.date_range("2026-03-04", "2026-03-31"), fill_value=0).mean()
    got = jobs.daily_revenue_forecast(spark, root).toPandas().set_index("day").forecast
    got.index = pd.to_datetime(got.index)
    assert list(got.sort_index().index) == list(ahead)
    assert ((actual - got.reindex(actual.index)) / actual).abs().mean() <= 1.1 * ((actual - recent) / actual).abs().mean()


def test_risk_ranks_unpaid_lines_above_paid_ones(spark, root):
    sales = Tables(spark, root).offline_sales.where("sale_date >= timestamp_ntz'2026-01-01' AND payment_status IS NOT NULL")
    scored = jobs.unpaid_sale_risk(spark, root).join(sales.select("id", "payment_status"), "id").toPandas()
    assert len(scored) == sales.count() and scored.p_unpaid.between(0, 1).all()
    ranks, unpaid = scored.p_unpaid.rank(), scored.payment_status == "Belum Lunas"
    n = unpaid.sum()
    assert (ranks[unpaid].sum() - n * (n + 1) / 2) / (n * (~unpaid).sum()) > 0.58
