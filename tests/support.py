"""Helpers shared by the tests: comparing a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "personal_info", "cards", "sku_groups", "products", "store_prices", "receipts",
    "receipt_lines", "analysis_date", "feed_lines", "price_history",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    values = [_norm(v) for v in row]
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in values)
    floats = tuple(v for v in values if isinstance(v, float))
    return exact, floats


def _buckets(rows):
    out: dict = {}
    for row in rows:
        exact, floats = _split(row)
        out.setdefault(exact, []).append(floats)
    for v in out.values():
        v.sort()
    return out


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Rows present on one side only (exact columns, then floats within 1e-9)."""
    a, b = _buckets(spark_rows), _buckets(duck_rows)
    only_a, only_b = [], []
    for key in set(a) | set(b):
        xs, ys = a.get(key, []), b.get(key, [])
        if len(xs) != len(ys) or not all(_close(x, y) for x, y in zip(xs, ys)):
            only_a += [(key, x) for x in xs][:2]
            only_b += [(key, y) for y in ys][:2]
    return f"spark-side {len(only_a)}: {only_a[:limit]}\nsql-side {len(only_b)}: {only_b[:limit]}"


def same_rows(spark_rows, duck_rows) -> bool:
    """Equal multisets of rows, comparing floats and decimals with a relative tolerance."""
    a, b = _buckets(spark_rows), _buckets(duck_rows)
    if a.keys() != b.keys():
        return False
    return all(len(a[k]) == len(b[k]) and all(_close(x, y) for x, y in zip(a[k], b[k])) for k in a)
