"""Comparison helpers for tests: rows from Spark against rows from DuckDB or pandas."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from stationflow.sources.tables import TABLES, table_path


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple("" if v is None else (f"{v:.4f}" if isinstance(v, float) else str(v))
                 for v in row)


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two bags of rows, floats within tolerance; rows are tuples of values."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel, abs_tol), f"row differs:\n  spark  {x}\n  duckdb {y}"


def duckdb_rows(data_dir: str, sql: str):
    """Run SQL in DuckDB with the data folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os
    for t in TABLES:
        p = table_path(data_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()
