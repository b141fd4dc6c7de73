"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("orders_v1", "orders_v2", "order_files", "file_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return ("t", v.replace(tzinfo=None).isoformat())
        except TypeError:
            return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
