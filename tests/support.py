"""Comparing Spark results with DuckDB or Python reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = [
    "url_log", "access_log", "ip_rules", "person_lines", "person", "traffic_feed", "topic_messages",
    "collector_events", "text_lines", "url_prefixes", "documents",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(norm(r) for r in rows)


def assert_same_bag(spark_rows, expected_rows):
    a, b = bag(spark_rows), bag(expected_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in result: {only_a}; only expected: {only_b}")
