"""Estimates stay within their stated error against exact counts; archives read like zipfile."""

from __future__ import annotations

import io
import math
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from consent_analytics.operators import cleaning, metrics
from consent_analytics.plans import estimates
from consent_analytics.runtime import read_raw_events


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cleaning.clean_events(read_raw_events(spark, sf001)).cache()


def test_distinct_visitor_estimates(spark, sf001, clean):
    exact = {
        (r[0], r[1]): r[2]
        for r in clean.groupBy(F.substring("datehour", 1, 10), "domain").agg(F.countDistinct("user_id")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_visitors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_quantile_ranks(spark, sf001, clean):
    per_user = metrics.pageviews_per_user(clean)
    samples = {}
    for r in per_user.select("domain", "pageviews").collect():
        samples.setdefault(r[0], []).append(r[1])
    got = {r["domain"]: r for r in estimates.approx_pageview_quantiles(spark, sf001).collect()}
    assert set(got) == set(samples)
    for domain, values in samples.items():
        values.sort()
        n = len(values)
        row = got[domain]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = row[col]
            assert value in values, (domain, col)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            # Some rank held by the value lies within 1% of n of the exact rank.
            assert first - 0.01 * n <= target <= last + 0.01 * n, (domain, col, first, last, target)


def test_heavy_sites(spark, sf001, clean):
    counts = {r[0]: r[1] for r in clean.where(F.col("event_type") == "pageview").groupBy("domain").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in estimates.approx_top_domains(spark, sf001).collect()}
    assert len(got) <= 20
    for d, n in counts.items():
        if n >= 0.02 * total:
            assert d in got
        if n < 0.005 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.001 * total


def test_sampled_rate_near_exact(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    clean = cleaning.clean_events(read_raw_events(spark, data_dir)).where(F.col("event_type") == "pageview")
    exact = {r[0]: (r[1], r[2]) for r in clean.groupBy("user_country").agg(F.count("*"), F.avg("user_consent")).collect()}
    got = {r[0]: (r[1], r[2]) for r in estimates.sampled_consent_rate(spark, data_dir).collect()}
    for country, (n, rate) in exact.items():
        if n >= 10_000:
            sampled, est = got[country]
            assert abs(est - rate) <= 0.05
            assert abs(sampled - 0.01 * n) <= 0.2 * 0.01 * n


def test_vendor_reach_estimates(spark, sf001):
    from consent_analytics.operators import tokens

    clean = cleaning.clean_events_with_token(read_raw_events(spark, sf001))
    pairs = tokens.vendor_visitor_sets(clean)
    exact = {r[0]: r[1] for r in pairs.groupBy("vendor").agg(F.countDistinct("user_id")).collect()}
    got = {r[0]: r[1] for r in estimates.approx_vendor_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    for v, n in exact.items():
        assert abs(got[v] - n) <= (2 if n < 40 else 0.05 * n), v
