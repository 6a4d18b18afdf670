"""Compare a Spark result with DuckDB running the same report written as SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = [
    "retail_lines", "retail_feed", "order_items", "products", "people", "census_rows", "ad_spend",
    "life_expectancy", "mall_shoppers", "story_lines", "kafka_messages", "events", "orders", "lineitem", "customer",
    "nation", "region",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, re.sub(r"\s+", " ", repr(x))) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, duck_rows, ordered: bool = False):
    left = [tuple(_norm(x) for x in r) for r in spark_rows] if ordered else normalise(spark_rows)
    right = [tuple(_norm(x) for x in r) for r in duck_rows] if ordered else normalise(duck_rows)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b), f"row {i}: spark {a} != duckdb {b}"
