"""Shared test helpers: DuckDB reference runs and tolerant table comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

TABLES = ("food_orders", "ab_assignments", "consumers", "restaurants", "past_orders")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the test tables")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, folder: str, rel: float = 1e-9) -> None:
    """The DataFrame holds the same multiset of rows as the reference SQL."""
    cols, got = spark_rows(df)
    ref_cols, want = duck_rows(sql, folder)
    assert cols == ref_cols, f"columns differ: {cols} vs {ref_cols}"
    want = [tuple(_norm(x) for x in r) for r in want]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n  got  {g}\n  want {w}"
