"""Helpers to compare a Spark result with an expected row set."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows(values) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in values]
    return sorted(out, key=_order)


def _order(r: tuple) -> tuple:
    """Sort key: exact values first, floats only roughly, NULLs first; same shape for every row."""
    exact = tuple(("" if isinstance(v, float) else str(v)) if v is not None else "\0" for v in r)
    rough = tuple(round(v, 3) if isinstance(v, float) else 0.0 for v in r)
    return exact + rough


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Same multiset of rows; floats compared with a small tolerance."""
    left = sorted([tuple(normalise(v, 12) for v in r) for r in actual], key=_order)
    right = sorted([tuple(normalise(v, 12) for v in r) for r in expected], key=_order)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right, strict=True):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b, strict=True)), f"{a} != {b}"


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con
