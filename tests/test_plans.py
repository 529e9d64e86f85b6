"""Physical plans: filters reach the scan, only needed columns are read, no Python in hot paths."""

import os

from ledgerspark.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_date_range_is_pushed_to_the_scan(spark, data_dir):
    df = reports.daily_sales_series(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan
    assert "ReadSchema: struct<total_price:decimal(10,2),sale_date:timestamp_ntz>" in plan


def test_reports_run_without_python_workers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for fn in (reports.daily_sales_series, reports.monthly_kpis, reports.offline_sales_history, reports.cash_summary):
        plan = _plan(fn(spark, root))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
