"""Approximate and sampled jobs with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.operators import approximate, cleaning, metrics, tokens
from consent_analytics.runtime import read_raw_events, stored


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified visitors per site and day."""
    return approximate.distinct_visitors_estimate(cleaning.clean_events(read_raw_events(spark, data_dir)))


def approx_pageview_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pageviews per visitor-hour per site."""
    per_user = metrics.pageviews_per_user(cleaning.clean_events(read_raw_events(spark, data_dir)))
    return approximate.pageview_quantiles(per_user)


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest sites by clean pageviews, with their counts."""
    return approximate.heavy_sites(cleaning.clean_events(read_raw_events(spark, data_dir)))


def sampled_consent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consented share of pageviews per country from a 1% random sample of clean pageviews."""
    return approximate.sampled_consent_share(cleaning.clean_events(read_raw_events(spark, data_dir)))


def approx_vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified visitors per enabled vendor."""
    clean = cleaning.clean_events_with_token(read_raw_events(spark, data_dir))
    return approximate.vendor_reach_estimate(tokens.vendor_visitor_sets(clean))


def visitor_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors per site in the last 24 hours and to date, answered from stored hourly summaries."""
    summaries = approximate.visitor_summaries(cleaning.clean_events(read_raw_events(spark, data_dir)))
    return approximate.reach_by_period(stored(summaries, "visitor-summaries"))
