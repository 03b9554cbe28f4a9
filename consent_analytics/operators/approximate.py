"""Estimates with bounded memory: distinct counts, quantiles, heavy sites, samples.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
summaries; both merge map-side, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consent_analytics.functions.eventtime import datehour_start
from consent_analytics.model import PAGEVIEW

# Summaries keep 2 to this power of bytes: a standard error near 0.8 %.
SUMMARY_BITS = 14

def _is_view():
    return F.col("event_type") == PAGEVIEW



def distinct_visitors_estimate(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identified visitors per day and site."""
    return clean.groupBy(F.substring("datehour", 1, 10).alias("day"), "domain").agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors_estimate")
    )


def pageview_quantiles(per_user: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of visitor-hour pageviews per site."""
    q = F.percentile_approx("pageviews", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("domain").agg(q.alias("_q")).select(
        "domain",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_sites(clean: DataFrame, max_rows: int = 20, min_share: float = 0.01) -> DataFrame:
    """Sites with at least ``min_share`` of clean pageviews, heaviest first, at most ``max_rows``.

    Per-site counts are exact (one partially aggregated ``groupBy``), so every
    estimate is the true count and the share cut-off is applied exactly.
    """
    counts = clean.where(_is_view()).groupBy("domain").agg(F.count(F.lit(1)).alias("pageviews_estimate"))
    total = counts.agg(F.sum("pageviews_estimate")).first()[0] or 0
    heaviest = counts.where(F.col("pageviews_estimate") >= F.lit(total * min_share))
    return heaviest.orderBy(F.col("pageviews_estimate").desc(), F.col("domain").asc()).limit(max_rows)


def sampled_consent_share(clean: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Consented share of pageviews per country from an independent per-row sample."""
    sample = clean.where(_is_view()).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(F.col("user_country").alias("country")).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg(F.when(F.col("user_consent") == 1, 1.0).otherwise(0.0)).alias("consent_rate"),
    )


def vendor_reach_estimate(vendor_visitors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identified visitors per vendor."""
    estimate = F.approx_count_distinct("user_id", rsd).alias("visitors_estimate")
    return vendor_visitors.groupBy("vendor").agg(estimate)


def visitor_summaries(clean: DataFrame) -> DataFrame:
    """One mergeable summary of the identified visitors per site and hour (at most 16 kB each)."""
    # Hashed first, as the summary would leave out empty ids.
    visitor = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return clean.groupBy("domain", "datehour").agg(F.hll_sketch_agg(visitor, F.lit(SUMMARY_BITS)).alias("visitors"))


def reach_by_period(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct visitors per site in the last ``hours`` clock hours, and since its first hour, by merging summaries."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    numbered = summaries.withColumn("_hour", F.timestamp_diff("HOUR", epoch, datehour_start("datehour")))
    by_hour = Window.partitionBy("domain").orderBy("_hour")

    def visitors(period) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("visitors").over(period))

    return numbered.select(
        "domain",
        "datehour",
        visitors(by_hour.rangeBetween(1 - hours, Window.currentRow)).alias(f"visitors_{hours}h_estimate"),
        visitors(by_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("visitors_to_date_estimate"),
    )
