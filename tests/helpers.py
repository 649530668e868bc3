"""Comparison helpers for tests: Spark results against DuckDB statements and Python rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def norm(v):
    if isinstance(v, Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return f"{Decimal(repr(v)):.6f}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_bag(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return {"only_spark": list((ca - cb).elements())[:limit],
            "only_sql": list((cb - ca).elements())[:limit]}
