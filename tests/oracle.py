"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
import os

import decimal

import duckdb

TABLES = (
    "epi_deaths", "epi_vaccinations", "home_sales", "bike_trips", "bike_trips_q2", "films",
    "lineitem", "orders", "customer", "part", "supplier", "nation", "region",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, order_keys=None, rel: float = 1e-9):
    """Rows, column names and values agree (floats within ``rel``) as multisets; when
    ``order_keys`` names columns, their sequence must also agree row by row, so rows tied on
    the sort keys may come in any order."""
    rows = spark_df.collect()
    cur = duck(base_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    g = [tuple(_norm(v) for v in r) for r in rows]
    w = [tuple(_norm(v) for v in r) for r in want]
    assert len(g) == len(w), (len(g), len(w))
    if order_keys:
        idx = [want_cols.index(k) for k in order_keys]
        for i, (a, b) in enumerate(zip(g, w)):
            ka, kb = [a[j] for j in idx], [b[j] for j in idx]
            assert all(_close(x, y, rel) for x, y in zip(ka, kb)), f"order differs at row {i}: {ka} vs {kb}"
    g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        ok = len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i}: spark={a} duckdb={b}"
