"""Whole-row checks of cleaning and the hourly report on hand-checked rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from consent_analytics.model import CLEAN_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from consent_analytics.operators import cleaning, metrics
from tests.helpers import DT, EDGE_REPORT, EDGE_ROWS, H10, YES, raw_frame, user


def _report_dict(df):
    out = {}
    for r in df.collect():
        key = (r["datehour"], r["domain"], r["country"])
        assert key not in out
        out[key] = tuple(r[c] for c in REPORT_COLUMNS[3:])
    return out


def test_stage_counts(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    assert raw.count() == 18
    dedup = cleaning.deduplicate(raw)
    assert dedup.count() == 16
    clean = cleaning.clean_events(raw)
    assert clean.count() == 12
    assert clean.where("user_consent = 1").count() == 6


def test_clean_schema(spark):
    clean = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    assert [(f.name, f.dataType) for f in clean.schema] == [(f.name, f.dataType) for f in CLEAN_SCHEMA]
    assert clean.where(F.col("user_consent").isNull()).count() == 0


def test_default_report(spark):
    report = metrics.hourly_report(cleaning.clean_events(raw_frame(spark, EDGE_ROWS)))
    assert report.columns == REPORT_COLUMNS
    assert [f.dataType for f in report.schema] == [f.dataType for f in REPORT_SCHEMA]
    assert _report_dict(report) == EDGE_REPORT


def test_join_form_matches_single_pass(spark):
    clean = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    joined = metrics.hourly_report_by_join(clean, null_keys="match")
    assert _report_dict(joined) == EDGE_REPORT


def test_split_null_keys(spark):
    clean = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    rows = metrics.hourly_report_by_join(clean, null_keys="split").collect()
    null_rows = sorted(tuple(r[c] for c in REPORT_COLUMNS[3:]) for r in rows if r["country"] is None)
    assert null_rows == sorted(
        [(1, 0, 0, 0, 0, 0, 0.0), (0, 0, 0, 1, 0, 0, 0.0), (0, 0, 0, 0, 0, 0, 1.0)]
    )
    others = {(r["datehour"], r["domain"], r["country"]): tuple(r[c] for c in REPORT_COLUMNS[3:]) for r in rows if r["country"] is not None}
    assert others == {k: v for k, v in EDGE_REPORT.items() if k[2] is not None}


@pytest.mark.parametrize("order", [0, 1])
def test_complete_copy_survives(spark, order):
    complete = ("x1", DT, "pageview", "a.example", user("u1", "FR", YES), H10)
    partial = ("x1", DT, "pageview", None, user("u1", "FR", YES), H10)
    rows = [complete, partial] if order == 0 else [partial, complete]
    survivor = cleaning.deduplicate(raw_frame(spark, rows)).collect()
    assert len(survivor) == 1 and survivor[0]["domain"] == "a.example"


def test_survivor_order_nulls_last(spark):
    rows = [
        ("x", "2021-01-23 10:00:01", "pageview", "a.example", user("u1", "FR", "t2"), H10),
        ("x", "2021-01-23 10:00:00", "pageview", "a.example", user(None, "FR", "t1"), H10),
        ("x", "2021-01-23 10:00:00", "pageview", "a.example", user("u2", "FR", "t3"), H10),
    ]
    s = cleaning.deduplicate(raw_frame(spark, rows)).collect()
    assert [(r["datetime"], r["user"]["id"]) for r in s] == [("2021-01-23 10:00:00", "u2")]


def test_report_invariant_under_copies_and_partitioning(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    doubled = raw.unionAll(raw).repartition(5)
    assert _report_dict(metrics.hourly_report(cleaning.clean_events(doubled))) == EDGE_REPORT


def test_deduplicate_idempotent(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    once = cleaning.deduplicate(raw)
    twice = cleaning.deduplicate(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_consented_counts_absent_without_consent(spark):
    clean = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    consented = metrics.count_by_type(clean, with_consent=True)
    keys = {(r["datehour"], r["domain"], r["country"]) for r in consented.collect()}
    # Group H10/a.example/DE has a consented consent.asked; b.example has a consented ui.error.
    assert (H10, "b.example", "FR") in keys
    assert ("2021-01-23-11", "a.example", "FR") in keys
    assert all(r["pageviews_with_consent"] >= 0 for r in consented.collect())


def test_split_without_join_matches_join_form(spark):
    clean = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    joined = Counter(tuple(r) for r in metrics.hourly_report_by_join(clean, null_keys="split").collect())
    exploded = Counter(tuple(r) for r in metrics.hourly_report_split(clean).collect())
    assert joined == exploded
