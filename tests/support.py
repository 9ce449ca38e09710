"""Helpers shared by the tests: reference data, DuckDB views and row comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

RAW = ["subscriptions", "usage_stats", "cs_touches", "support_tickets"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str, mart=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"create view {t} as select * from '{base_dir}/{t}.parquet'")
    if mart is not None:
        con.register("account_mart", mart.toArrow())
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else f"{v:.6g}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return repr(v)
    return tuple(k(v) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_rows, rel: float = 1e-9):
    """Equal as multisets of rows; floats within a relative tolerance."""
    got = spark_df.collect() if hasattr(spark_df, "collect") else spark_df
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"first difference: {x} vs {y}"
