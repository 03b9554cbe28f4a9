"""Tables that are replaced while they are read, late clocks, long chains and models on known values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from consent_analytics.model import REPORT_SCHEMA
from consent_analytics.operators import graph
from consent_analytics.plans import ingest
from consent_analytics.sources.tables import read_report
from tests.helpers import YES, raw_frame, user


def test_delivered_hour_without_events_leaves_the_report(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = [(f"e{h}", "2021-01-23 10:00:00", "pageview", "a", user("u", "FR", YES), f"2021-01-23-{h}") for h in (10, 11)]
    ingest.upsert_report_hours(raw_frame(spark, rows), path)
    assert read_report(spark, path).count() == 2
    malformed = (None, None, None, None, None, "2021-01-23-10")
    ingest.upsert_report_hours(raw_frame(spark, [malformed]), path)
    assert [r["datehour"] for r in read_report(spark, path, REPORT_SCHEMA).collect()] == ["2021-01-23-11"]


def test_components_of_a_long_chain_and_a_shared_site(spark):
    chain = [(f"{i:05}", f"{i + 1:05}") for i in range(1_500)]
    hub = [("zhub", f"z{i:05}") for i in range(500)]
    found = graph.connected_components(spark.createDataFrame(chain + hub + [("x", "x"), (None, "y")], "a string, b string"))
    assert {(r["component"], r["n"]) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {
        ("00000", 1_500), ("z00000", 500)
    }


def test_component_rounds_keep_their_tables_out_of_the_driver(spark):
    edges = spark.range(100).selectExpr("id + 1 AS node", "id AS parent")
    for turn in (graph._pass_to_larger, graph._pass_to_smaller):
        plan = turn(edges)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
