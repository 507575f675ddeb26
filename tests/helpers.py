"""Row comparison and DuckDB helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["listings", "universe_members", "vendor_history", "publish_requests",
          "topic_messages", "consumer_commits", "daily_bars", "bar_loads", "vendor_series",
          "corporate_actions"]


def norm(value):
    """A hashable, comparable form: NaN as a marker, UTC-naive times, bytes as bytes."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def diff_summary(mine: Counter, expected: Counter, limit: int = 5) -> str:
    extra = list((mine - expected).elements())[:limit]
    missing = list((expected - mine).elements())[:limit]
    return f"extra rows {extra}\nmissing rows {missing}"
