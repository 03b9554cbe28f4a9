"""Physical plan shape of the report and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from consent_analytics.operators import cleaning, metrics
from consent_analytics.runtime import read_raw_events


def _plan(df):
    """The executed plan; for an adaptive plan that has run, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_is_one_scan_without_join_or_python(spark, sf0001):
    report = metrics.hourly_report(cleaning.clean_events(read_raw_events(spark, sf0001)))
    report.collect()
    plan = _plan(report)
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_hour_filter_reaches_the_scan(spark, sf0001):
    raw = read_raw_events(spark, sf0001).where(F.col("datehour") == "2025-11-03-05")
    plan = _formatted(metrics.hourly_report(cleaning.clean_events(raw)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 1 and "EqualTo(datehour,2025-11-03-05)" in pushed[0]


def test_counts_read_only_needed_columns(spark, sf0001):
    raw = read_raw_events(spark, sf0001)
    plan = _formatted(raw.groupBy("datehour").count())
    assert "ReadSchema: struct<datehour:string>" in plan
