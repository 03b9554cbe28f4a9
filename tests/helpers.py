"""Shared test helpers: the hand-checked edge rows and a DuckDB comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

from consent_analytics.model import RAW_SCHEMA

# Tokens made up for the tests.
YES = '{"vendors":{"enabled":["v1"],"disabled":[]},"purposes":{"enabled":["analytics"],"disabled":[]}}'
NO = '{"vendors":{"enabled":["v1"],"disabled":[]},"purposes":{"enabled":[],"disabled":["analytics"]}}'
BAD = '{"purposes":'

H10 = "2021-01-23-10"
H11 = "2021-01-23-11"
DT = "2021-01-23 10:00:00"


def user(uid, country, token):
    return (uid, country, token)


# Edge rows: (id, datetime, type, domain, user, datehour), made up for the tests.
EDGE_ROWS = [
    ("e01", DT, "pageview", "a.example", user("u1", "FR", YES), H10),
    ("e01", DT, "pageview", "a.example", user("u1", "FR", YES), H10),
    ("e02", DT, "pageview", "a.example", user("u1", "FR", NO), H10),
    ("e03", DT, "pageview", "a.example", user("u2", "FR", BAD), H10),
    ("e04", DT, "pageview", "a.example", user("u3", "FR", None), H10),
    ("e05", DT, "consent.asked", "a.example", user("u4", "FR", NO), H10),
    ("e06", DT, "consent.given", "a.example", user("u4", "FR", YES), H10),
    ("e07", DT, "consent.asked", "a.example", user("u5", "DE", YES), H10),
    ("e08", DT, "ui.error", "b.example", user("u1", "FR", YES), H10),
    ("e01", DT, "pageview", "a.example", user("u1", "FR", YES), H11),
    ("e09", DT, "pageview", "a.example", user(None, "FR", NO), H11),
    ("e10", DT, "pageview", "a.example", user(None, "FR", NO), H11),
    ("e11", DT, "pageview", "a.example", user("u6", None, YES), H11),
    ("e12", DT, "pageview", None, user("u1", "FR", YES), H11),
    ("e13", DT, "pageview", "a.example", None, H11),
    ("e14", None, "pageview", "a.example", user("u1", "FR", YES), H11),
    (None, None, None, None, None, H11),
    (None, None, None, None, None, H11),
]

# Expected default report of EDGE_ROWS.
EDGE_REPORT = {
    (H10, "a.example", "DE"): (0, 1, 0, 0, 1, 0, 0.0),
    (H10, "a.example", "FR"): (4, 1, 1, 1, 0, 1, 1.33),
    (H10, "b.example", "FR"): (0, 0, 0, 0, 0, 0, 0.0),
    (H11, "a.example", "FR"): (3, 0, 0, 1, 0, 0, 1.5),
    (H11, "a.example", None): (1, 0, 0, 1, 0, 0, 1.0),
}


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def plain(value):
    """Spark or DuckDB value to a comparable plain Python value."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return plain(value.item())
    return value


def spark_rows(df):
    return Counter(tuple(plain(v) for v in r) for r in df.collect())


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for name in ("web_events", "event_lines", "event_archives", "event_vocabulary"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(plain(v) for v in r) for r in rows)


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
