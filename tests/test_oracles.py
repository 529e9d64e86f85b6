"""Every job that has a DuckDB statement returns the same rows as DuckDB."""

import os

import pytest

from ledgerspark import sql
from oracle import assert_same
from jobs import job

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.available())
def test_matches_duckdb(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{scale} not present")
    assert_same(job(name)(spark, root), root, sql.statement(name))
