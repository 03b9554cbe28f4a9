"""Delivery-quality jobs over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.operators import cleaning, quality
from consent_analytics.plans.reports import vocabulary_rows
from consent_analytics.plans.sql import CLEAN_SQL
from consent_analytics.runtime import read_raw_events, read_vocabulary


def duplicate_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: rows, distinct ids, exact copies, ids with disagreeing copies."""
    return quality.delivery_stats(read_raw_events(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once in an hour with copies that disagree."""
    return quality.conflicting_copies(read_raw_events(spark, data_dir))


def cross_hour_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered in more than one arrival hour."""
    return quality.redeliveries_across_hours(read_raw_events(spark, data_dir))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many whole hours after their event hour clean events arrived."""
    return quality.arrival_lag(cleaning.clean_events_with_time(read_raw_events(spark, data_dir)))


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event types outside the vocabulary, with their volume and reach."""
    counted = [wire for _m, wire, _p in vocabulary_rows(read_vocabulary(spark, data_dir))]
    return quality.unknown_types(cleaning.clean_events(read_raw_events(spark, data_dir)), counted)


def token_status_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: clean events' tokens missing, unreadable, without and with consent."""
    return quality.token_status(cleaning.clean_events_with_token(read_raw_events(spark, data_dir)))


def domain_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: span of arrival hours with clean events and the empty hours inside it."""
    return quality.hour_gaps(cleaning.clean_events(read_raw_events(spark, data_dir)))


_WHOLE_ROWS = """
WITH whole AS (
  SELECT datehour, id, count(*) AS copies,
         bool_or(id IS NOT NULL AND datetime IS NOT NULL AND type IS NOT NULL AND domain IS NOT NULL
                 AND "user" IS NOT NULL AND datehour IS NOT NULL) AS complete
  FROM web_events GROUP BY datehour, id, datetime, type, domain, "user"
),
per_event AS (
  SELECT datehour, id, sum(copies) AS copies, count(*) AS variants, bool_or(complete) AS any_complete
  FROM whole GROUP BY datehour, id
)"""

DUPLICATE_DELIVERY_STATS_SQL = (
    _WHOLE_ROWS
    + """
SELECT datehour, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(sum(copies) - sum(variants) AS BIGINT) AS exact_copies,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND variants >= 2) AS BIGINT) AS conflicting_ids
FROM per_event GROUP BY datehour
"""
)

CONFLICTING_DUPLICATES_SQL = (
    _WHOLE_ROWS
    + """
SELECT datehour, id, CAST(copies AS BIGINT) AS copies, CAST(variants AS BIGINT) AS variants,
       any_complete AS survivor_complete
FROM per_event WHERE id IS NOT NULL AND variants >= 2
"""
)

CROSS_HOUR_REDELIVERIES_SQL = """
SELECT id, min(datehour) AS first_datehour, max(datehour) AS last_datehour,
       CAST(count(DISTINCT datehour) AS BIGINT) AS hours, CAST(count(*) AS BIGINT) AS rows
FROM web_events WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT datehour) >= 2
"""

LATE_EVENT_LAG_SQL = (
    CLEAN_SQL
    + """,
timed AS (
  SELECT datehour, CASE
    WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
      THEN try_strptime(left(datetime, 23), '%Y-%m-%dT%H:%M:%S.%g')
    WHEN regexp_full_match(datetime, '[0-9]{1,15}')
      THEN make_timestamp(CAST(datetime AS BIGINT) * 1000)
  END AS ts
  FROM clean
)
SELECT CAST(date_diff('hour', date_trunc('hour', ts),
                      strptime(datehour, '%Y-%m-%d-%H')) AS BIGINT) AS lag_hours,
       CAST(count(*) AS BIGINT) AS events
FROM timed GROUP BY ALL
"""
)

UNKNOWN_EVENT_TYPES_SQL = (
    CLEAN_SQL
    + """
SELECT event_type AS type, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT domain) AS BIGINT) AS domains
FROM clean WHERE event_type NOT IN (SELECT wire_value FROM event_vocabulary) GROUP BY ALL
"""
)

DOMAIN_HOUR_GAPS_SQL = (
    CLEAN_SQL
    + """
SELECT domain, min(datehour) AS first_datehour, max(datehour) AS last_datehour,
       CAST(count(DISTINCT datehour) AS BIGINT) AS active_hours,
       CAST(date_diff('hour', strptime(min(datehour), '%Y-%m-%d-%H'), strptime(max(datehour), '%Y-%m-%d-%H'))
            + 1 - count(DISTINCT datehour) AS BIGINT) AS missing_hours
FROM clean GROUP BY domain
"""
)
