"""Consent token decoding, the consent flag and event time parsing, case by case."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from consent_analytics.functions import consent_flag, decode_token, event_time, half_up_ratio, token_is_object

# Tokens made up for the tests, with the flag each must give.
TOKEN_FLAGS = [
    ('{"purposes":{"enabled":["a"]}}', 1),
    ('{"purposes":{"enabled":[]}}', 0),
    ('{"vendors":{"enabled":["v"]}}', 0),
    ('{"purposes":{"enabled":["a"],"disabled":["a"]}}', 1),
    ('{"purposes":{"enabled":[null]}}', 1),
    ('{"purposes":{"enabled":[1,2]}}', 1),
    ('{"purposes":{"enabled":"a"}}', 0),
    ('{"Purposes":{"Enabled":["a"]}}', 0),
    ('[{"purposes":{"enabled":["a"]}}]', 0),
    (None, 0),
    ("", 0),
    ('{"purposes":', 0),
    ('{"vendors":5,"purposes":{"enabled":["a"]}}', 1),
    ('{"purposes":{"disabled":7,"enabled":["a"]}}', 1),
    ("{'purposes':{'enabled':['a']}}", 1),
    ('{"purposes":{"enabled":["a"]}} junk', 1),
]


@pytest.mark.parametrize("token,flag", TOKEN_FLAGS)
def test_consent_flag_cases(spark, token, flag):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(consent_flag("t")).first()[0] == flag


def test_decode_keeps_siblings_and_text(spark):
    df = spark.createDataFrame(
        [('{"purposes":{"disabled":7,"enabled":[1,null,"x"]},"vendors":{"enabled":"v","disabled":["d"]}}',)],
        "t string",
    )
    row = df.select(decode_token("t").alias("d")).first()["d"]
    assert row["purposes_enabled"] == ["1", None, "x"]
    assert row["purposes_disabled"] is None
    assert row["vendors_enabled"] is None
    assert row["vendors_disabled"] == ["d"]


@pytest.mark.parametrize(
    "token,is_object",
    [('{"a":1}', True), ('{"a":1} trailing', True), ("[1]", False), ('"x"', False), ("", False), (None, False), ("{'a':1}", True), ("{", False)],
)
def test_token_is_object(spark, token, is_object):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(token_is_object("t")).first()[0] is is_object


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-11-03 05:41:18", datetime(2025, 11, 3, 5, 41, 18)),
        ("2025-11-03T05:41:18.123Z", datetime(2025, 11, 3, 5, 41, 18, 123000)),
        ("1762148478123", datetime(2025, 11, 3, 5, 41, 18, 123000)),
        ("2025-13-03 05:41:18", None),
        ("2025-11-03T05:41:18Z", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_event_time_shapes(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(event_time("d")).first()[0] == expected


def test_half_up_exact(spark):
    pairs = [(p, u) for u in range(1, 60) for p in range(u, 4 * u)]
    df = spark.createDataFrame(pairs, "p long, u long")
    got = {(r[0], r[1]): r[2] for r in df.select("p", "u", half_up_ratio(F.col("p"), F.col("u"))).collect()}
    for (p, u), value in got.items():
        expected = ((200 * p + u) // (2 * u)) / 100
        assert value == expected, (p, u)
