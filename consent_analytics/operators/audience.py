"""Rates, rankings and time series over clean events.

Rankings count first and rank the counts, so each window sorts one row per
(group, candidate) rather than events; Spark also limits each ranked window
map-side before the shuffle. Hourly series have one row per site and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consent_analytics.functions.eventtime import datehour_start
from consent_analytics.model import PAGEVIEW

def _is_view():
    return F.col("event_type") == PAGEVIEW

def _consented():
    return F.col("user_consent") == 1



def _ratio(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def consent_rate_by_domain(clean: DataFrame) -> DataFrame:
    """Per site over all hours: pageviews, consented pageviews and their share."""
    counts = clean.groupBy("domain").agg(
        F.count_if(_is_view()).alias("pageviews"),
        F.count_if(_is_view() & _consented()).alias("pageviews_with_consent"),
    )
    return counts.select("*", _ratio("pageviews_with_consent", "pageviews").alias("consent_rate"))


def consent_rate_by_country(clean: DataFrame) -> DataFrame:
    """Per visitor country: clean events of any type, consented ones and their share."""
    counts = clean.groupBy(F.col("user_country").alias("country")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(_consented()).alias("consented_events")
    )
    return counts.select("*", _ratio("consented_events", "events").alias("consent_rate"))


def consent_conversion(clean: DataFrame) -> DataFrame:
    """Per site and hour with consent traffic: requests shown, consents given, ratio."""
    asked = F.col("event_type") == "consent.asked"
    given = F.col("event_type") == "consent.given"
    counts = (
        clean.where(asked | given)
        .groupBy("datehour", "domain")
        .agg(F.count_if(asked).alias("consents_asked"), F.count_if(given).alias("consents_given"))
    )
    return counts.select("*", _ratio("consents_given", "consents_asked").alias("conversion"))


def distinct_visitors(clean: DataFrame) -> DataFrame:
    """Per hour, site and country: distinct non-null visitors and events without one."""
    group = ["datehour", "domain", F.col("user_country").alias("country")]
    per_visitor = clean.groupBy(*group, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_visitor.groupBy("datehour", "domain", "country").agg(
        F.count_if(F.col("user_id").isNotNull()).alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("_n"))), F.lit(0)).alias("anonymous_events"),
    )


def top_by_count(counts: DataFrame, group: str, item: str, count: str, k: int) -> DataFrame:
    """Top ``k`` items per group by count descending, ties by item ascending; rank from 1."""
    order = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), item, count)


def top_domains_by_day(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with most clean pageviews on each day."""
    counts = (
        clean.where(_is_view())
        .groupBy(F.substring("datehour", 1, 10).alias("day"), "domain")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    return top_by_count(counts, "day", "domain", "pageviews", k)


def top_visitors_by_domain(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` identified visitors with most clean pageviews on each site."""
    counts = (
        clean.where(_is_view() & F.col("user_id").isNotNull())
        .groupBy("domain", "user_id")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    return top_by_count(counts, "domain", "user_id", "pageviews", k)


def _hour_index(datehour):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("HOUR", epoch, datehour_start(datehour))


def rolling_pageviews(clean: DataFrame, hours: int = 24) -> DataFrame:
    """Per site and active hour: pageviews in the hour and over the trailing ``hours`` clock hours."""
    hourly = clean.groupBy("domain", "datehour").agg(F.count_if(_is_view()).alias("pageviews"))
    indexed = hourly.withColumn("_h", _hour_index("datehour"))
    trailing = Window.partitionBy("domain").orderBy("_h").rangeBetween(-(hours - 1), 0)
    return indexed.select(
        "domain", "datehour", "pageviews", F.sum("pageviews").over(trailing).alias(f"pageviews_{hours}h")
    )


def hourly_consent_rates(clean: DataFrame) -> DataFrame:
    """Per site and hour with pageviews: the consented share of its pageviews."""
    hourly = (
        clean.where(_is_view())
        .groupBy("domain", "datehour")
        .agg(F.count(F.lit(1)).alias("_views"), F.count_if(_consented()).alias("_consented"))
    )
    return hourly.select("domain", "datehour", _ratio("_consented", "_views").alias("consent_rate"))


def consent_rate_changes(clean: DataFrame) -> DataFrame:
    """Hourly consent share per site and its change from the site's previous hour with pageviews."""
    rates = hourly_consent_rates(clean)
    previous = Window.partitionBy("domain").orderBy("datehour")
    return rates.select(
        "domain",
        "datehour",
        "consent_rate",
        F.lag("datehour").over(previous).alias("previous_datehour"),
        (F.col("consent_rate") - F.lag("consent_rate").over(previous)).alias("change"),
    )


def consent_rate_outliers(clean: DataFrame, min_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Site-hours whose consent share departs from the site's mean by more than ``sigmas`` deviations."""
    rates = hourly_consent_rates(clean)
    site = Window.partitionBy("domain")
    stats = rates.select(
        "*",
        F.count(F.lit(1)).over(site).alias("_hours"),
        F.avg("consent_rate").over(site).alias("mean_rate"),
        F.stddev_pop("consent_rate").over(site).alias("sd_rate"),
    )
    flagged = stats.where(
        (F.col("_hours") >= min_hours)
        & (F.col("sd_rate") > 0)
        & (F.abs(F.col("consent_rate") - F.col("mean_rate")) > sigmas * F.col("sd_rate"))
    )
    return flagged.select("domain", "datehour", "consent_rate", "mean_rate", "sd_rate")


def consent_funnel(clean: DataFrame) -> DataFrame:
    """Per day and site: visitors who viewed, were asked, and gave consent, and the asked-to-given share.

    Counted in identified visitors, not events: each visitor is first
    reduced to one row per day and site with three flags.
    """
    per_visitor = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy(F.substring("datehour", 1, 10).alias("day"), "domain", "user_id")
        .agg(
            F.max(F.col("event_type") == PAGEVIEW).alias("_viewed"),
            F.max(F.col("event_type") == "consent.asked").alias("_asked"),
            F.max(F.col("event_type") == "consent.given").alias("_gave"),
        )
    )
    counts = per_visitor.groupBy("day", "domain").agg(
        F.count_if("_viewed").alias("viewing_visitors"),
        F.count_if("_asked").alias("asked_visitors"),
        F.count_if("_gave").alias("consenting_visitors"),
        F.count_if(F.col("_asked") & F.col("_gave")).alias("asked_and_consenting_visitors"),
    )
    return counts.select(
        "*", _ratio("asked_and_consenting_visitors", "asked_visitors").alias("visitor_conversion")
    )


def consent_share_shift(clean: DataFrame) -> DataFrame:
    """Per site, the hour from which its consented share of pageviews settled at another level.

    Running sums over the site's hours find the hour up to which consents depart most from the
    site's overall share; the level shifts after it. Departures are compared as whole numbers
    (multiplied by the site's pageviews), so ties are exact and go to the earliest hour. Sites
    whose share never departs have no row. ``strength`` is the departure in units of its spread
    under a constant share.
    """
    hours = clean.where(F.col("event_type") == PAGEVIEW).groupBy("domain", "datehour").agg(
        F.count(F.lit(1)).alias("_views"), F.sum("user_consent").alias("_given")
    )
    site = Window.partitionBy("domain")
    by_hour = site.orderBy("datehour")
    sums = hours.select(
        "domain",
        F.lead("datehour").over(by_hour).alias("_next"), "datehour",
        F.sum("_views").over(by_hour).alias("_n"), F.sum("_given").over(by_hour).alias("_c"),
        F.sum("_views").over(site).alias("_all_n"), F.sum("_given").over(site).alias("_all_c"),
    )
    # Products of two counts can exceed 64 bits.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("_n", "_c", "_all_n", "_all_c")}
    departure = F.abs(wide["_all_n"] * wide["_c"] - wide["_all_c"] * wide["_n"])
    split = sums.withColumn("_departure", departure).groupBy("domain").agg(
        F.max("_departure").alias("_departure"),
        F.min_by(F.struct("_next", "_n", "_c", "_all_n", "_all_c"), F.struct(-F.col("_departure"), "datehour")).alias("_at"),
    )
    n, c, all_n, all_c = (F.col(f"_at.{x}").cast("double") for x in ("_n", "_c", "_all_n", "_all_c"))
    return split.where(F.col("_departure") > 0).select(
        "domain",
        F.col("_at._next").alias("shift_datehour"),
        (c / n).alias("share_before"),
        ((all_c - c) / (all_n - n)).alias("share_after"),
        (F.col("_departure").cast("double") / all_n / F.sqrt(all_c * (all_n - all_c) / all_n)).alias("strength"),
    )
