"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ledgerspark.sources.tables import SCHEMAS


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.to_integral_value() or True else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    e, g = normalize(expected), normalize(got)
    assert len(e) == len(g), (len(e), len(g))
    for a, b in zip(e, g):
        assert a == b, (a, b)
