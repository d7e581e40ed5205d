"""Comparing DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from pitboss.sources.schemas import SCHEMAS


FACTS = ("device_day", "rating", "patron_day", "signup", "table_shift")


def duck(folder: str, loaded_by: dt.datetime | None = None) -> duckdb.DuckDBPyConnection:
    """DuckDB with the eight feeds as views; facts optionally limited to rows loaded by a time."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        where = ""
        if loaded_by is not None and name in FACTS:
            micros = int(loaded_by.timestamp() * 1_000_000)
            where = f" WHERE epoch_us(loaded_at) <= {micros}"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'){where}")
    return con


def sql_rows(folder: str, sql: str, loaded_by: dt.datetime | None = None,
             machine_years_from: int | None = None) -> list[tuple]:
    con = duck(folder, loaded_by)
    if machine_years_from is not None:
        path = os.path.join(folder, "device_day.parquet")
        con.execute(f"CREATE OR REPLACE VIEW device_day AS SELECT * FROM read_parquet('{path}') WHERE year >= {machine_years_from}")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns=None, ordered=False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: {x!r} != {y!r}\n  got {a}\n  want {e}"


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    con = duck(folder)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols], \
        f"columns {df.columns} != {expected_cols}"
    assert_same_rows(rows_of(df), expected, df.columns, ordered=ordered)
