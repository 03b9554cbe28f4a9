"""Jobs read and deduplicate the events once, however often later steps need the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from consent_analytics.model import CLEAN_SCHEMA
from consent_analytics.operators import cleaning, graph
from consent_analytics.plans import ingest
from consent_analytics.sources.tables import table_location
from tests.helpers import EDGE_ROWS, NO, YES, raw_frame, spark_rows


def _counted(spark, rows, schema):
    """A frame of ``rows``, and a counter of the rows read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows, schema).mapInArrow(count, schema), read


def _events():
    kinds = ["pageview", "consent.asked", "consent.given"]
    return [
        (f"e{i}", kinds[i % 3], f"s{i % 5}", f"2021-01-23-{i % 4:02d}", f"u{i % 7}" if i % 6 else None, "FR", i % 4 % 2)
        for i in range(60)
    ]


def test_site_components_read_events_once(spark):
    clean, read = _counted(spark, _events(), CLEAN_SCHEMA)
    assert graph.site_components(clean).count() == 5
    assert read.value == 60


def test_json_table_is_stored_packed(spark, sf0001):
    table = ingest.new_raw_table(spark, "packed_json", "json")
    ingest.load_partitions(spark, raw_frame(spark, EDGE_ROWS), table)
    files = [f for _, _, names in os.walk(table_location(spark, table).removeprefix("file:")) for f in names]
    assert [f for f in files if f.endswith(".json.gz")] and not [f for f in files if f.endswith(".json")]
    assert spark_rows(ingest.read_raw_table(spark, table)) == spark_rows(raw_frame(spark, EDGE_ROWS))


@pytest.mark.parametrize("clean", [cleaning.clean_events, cleaning.clean_events_with_time, cleaning.clean_events_with_token])
def test_clean_events_sort_after_dealing_by_key(spark, clean):
    plan = clean(raw_frame(spark, EDGE_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    assert "Sort" not in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_complete_events_are_the_complete_survivors(spark):
    # Copies of one event that differ in the site, the token or a missing field, made up for the test.
    copies = [
        ("c", "2021-01-23 10:00:00", kind, site, ("u", "FR", token), "2021-01-23-10")
        for kind in ("pageview", None) for site in ("b", "a") for token in (YES, NO, None)
    ]
    raw = raw_frame(spark, EDGE_ROWS + copies)
    for rows in (raw, raw.withColumn("id", F.lit("same"))):
        expected = cleaning.drop_incomplete(cleaning.deduplicate(rows))
        assert spark_rows(cleaning.complete_events(rows)) == spark_rows(expected)


def test_stored_events_are_cleaned_without_their_tokens(spark):
    # Copies of events whose tokens agree or differ in their flags, made up for the test.
    copies = [
        (name, "2021-01-23 10:00:00", "pageview", site, ("u", "FR", token), "2021-01-23-10")
        for name, tokens in (("same", (YES, YES + " ")), ("differ", (YES, NO, None)), ("one", (YES,)))
        for site in ("b", "a") for token in tokens
    ]
    raw = raw_frame(spark, EDGE_ROWS + copies)
    light = cleaning.without_needless_tokens(raw).where("user.token is not null")
    assert {r["id"] for r in light.where("datehour = '2021-01-23-10' and user.id = 'u'").collect()} >= {"differ"}
    assert not light.where("id in ('same', 'one')").count()
    for rows in (raw, raw.withColumn("id", F.lit("same"))):
        assert spark_rows(cleaning.clean_stored_events(rows)) == spark_rows(cleaning.clean_events(rows))
        timed = cleaning.clean_stored_events_with_time(rows)
        assert spark_rows(timed) == spark_rows(cleaning.clean_events_with_time(rows))
