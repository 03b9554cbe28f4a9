"""Delivery quality: copies, conflicting copies, redeliveries, lateness, odd values.

Copy statistics are built in three aggregation levels (whole row, then
event, then hour). Each level combines map-side, so an event delivered many
times, or a hot hour, is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consent_analytics.functions.consent import consent_flag, token_is_object
from consent_analytics.functions.eventtime import datehour_start, event_time
from consent_analytics.operators.cleaning import is_complete


def event_variants(raw: DataFrame) -> DataFrame:
    """Per (datehour, id): copies (rows), variants (distinct whole rows), any_complete.

    Whole rows compare on every column, nested fields included, null equal to
    null. ``any_complete`` is true when some copy has every required field,
    which is exactly when the deduplication survivor is complete.
    """
    whole = raw.groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(is_complete()).alias("_complete")
    )
    return whole.groupBy("datehour", "id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.max("_complete").alias("any_complete"),
    )


def delivery_stats(raw: DataFrame) -> DataFrame:
    """Per arrival hour: rows, distinct ids, exact copies and ids whose copies disagree."""
    per_event = event_variants(raw)
    return per_event.groupBy("datehour").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.sum("copies") - F.sum("variants")).alias("exact_copies"),
        F.count_if(F.col("id").isNotNull() & (F.col("variants") >= 2)).alias("conflicting_ids"),
    )


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Events (non-null id) delivered in an hour with at least two different whole rows."""
    return event_variants(raw).where(F.col("id").isNotNull() & (F.col("variants") >= 2)).select(
        "datehour", "id", "copies", "variants", F.col("any_complete").alias("survivor_complete")
    )


def redeliveries_across_hours(raw: DataFrame) -> DataFrame:
    """Non-null ids present in two or more arrival hours."""
    per_hour = raw.where(F.col("id").isNotNull()).groupBy("id", "datehour").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_hour.groupBy("id")
        .agg(
            F.min("datehour").alias("first_datehour"),
            F.max("datehour").alias("last_datehour"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("hours") >= 2)
    )


def _hour_start_of(ts):
    return F.date_format(ts, "yyyy-MM-dd HH:00:00").try_cast("timestamp_ntz")


def arrival_lag(clean_with_time: DataFrame) -> DataFrame:
    """Distribution of whole hours from the event's hour to its arrival hour.

    Unparsable event times form the row with null ``lag_hours``.
    """
    ev = event_time("datetime")
    lag = F.timestamp_diff("HOUR", _hour_start_of(ev), datehour_start("datehour"))
    return (
        clean_with_time.select(lag.cast("long").alias("lag_hours"))
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def unknown_types(clean: DataFrame, counted_types: list[str]) -> DataFrame:
    """Clean event types the vocabulary does not count, with volume and distinct domains."""
    other = clean.where(~F.col("event_type").isin(*counted_types)) if counted_types else clean
    per_domain = other.groupBy(F.col("event_type").alias("type"), "domain").agg(F.count(F.lit(1)).alias("_n"))
    return per_domain.groupBy("type").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("domains")
    )


def token_status(clean_with_token: DataFrame) -> DataFrame:
    """Per domain: tokens missing, unreadable, readable without consent, and with consent."""
    token = F.col("token")
    flag = consent_flag(token)
    readable = token_is_object(token)
    return clean_with_token.groupBy("domain").agg(
        F.count_if(token.isNull()).alias("missing"),
        F.count_if(token.isNotNull() & ~readable).alias("unreadable"),
        F.count_if(readable & (flag == 0)).alias("not_consented"),
        F.count_if(readable & (flag == 1)).alias("consented"),
    )


def hour_gaps(clean: DataFrame) -> DataFrame:
    """Per domain: first and last arrival hour, active hours, and empty hours between."""
    hours = clean.groupBy("domain", "datehour").agg(F.count(F.lit(1)).alias("_n"))
    span = hours.groupBy("domain").agg(
        F.min("datehour").alias("first_datehour"),
        F.max("datehour").alias("last_datehour"),
        F.count(F.lit(1)).alias("active_hours"),
    )
    clock = F.timestamp_diff("HOUR", datehour_start("first_datehour"), datehour_start("last_datehour")) + 1
    return span.select(
        "domain",
        "first_datehour",
        "last_datehour",
        "active_hours",
        (clock - F.col("active_hours")).cast("long").alias("missing_hours"),
    )
