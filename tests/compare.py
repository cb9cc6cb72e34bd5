"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["shard_lines", "link_lines", "fetch_attempts", "book_rows", "token_files", "store_appends",
          "tokenizer_specs", "cache_entries", "build_requests", "documents"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description of the difference."""
    a, b = rows_of_spark(df), rows_of_duck(con, sql)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
            f"only spark: {list(only_a)[:limit]}; only sql: {list(only_b)[:limit]}")
