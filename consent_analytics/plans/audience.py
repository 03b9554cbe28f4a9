"""Audience, rate, ranking, visitor and token jobs over clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.operators import audience, cleaning, tokens, visitors
from consent_analytics.plans.sql import CLEAN_FLAGGED_SQL, CLEAN_LISTED_SQL, CLEAN_SQL, EVENT_TIME_SQL
from consent_analytics.runtime import read_raw_events


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(read_raw_events(spark, data_dir))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.timed_visitor_events(cleaning.clean_events_with_time(read_raw_events(spark, data_dir)))


def _with_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events_with_token(read_raw_events(spark, data_dir))


def consent_rate_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each site's pageviews that carried consent over the whole period."""
    return audience.consent_rate_by_domain(_clean(spark, data_dir))


def consent_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean events of any type that carried consent, per visitor country."""
    return audience.consent_rate_by_country(_clean(spark, data_dir))


def consent_conversion_by_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consent requests shown and consents given per site and hour, and their ratio."""
    return audience.consent_conversion(_clean(spark, data_dir))


def distinct_visitors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per hour, site and country, and events without a visitor id."""
    return audience.distinct_visitors(_clean(spark, data_dir))


def top_domains_by_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sites with the most clean pageviews on each day."""
    return audience.top_domains_by_day(_clean(spark, data_dir), 10)


def top_visitors_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active identified visitors of each site by clean pageviews."""
    return audience.top_visitors_by_domain(_clean(spark, data_dir), 5)


def rolling_24h_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and arrival hour: pageviews in the hour and in the trailing 24 clock hours."""
    return audience.rolling_pageviews(_clean(spark, data_dir), 24)


def hour_over_hour_consent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, hourly consented share of pageviews and its change from the previous hour."""
    return audience.consent_rate_changes(_clean(spark, data_dir))


def consent_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hours whose consented share departs more than three deviations from the site's mean."""
    return audience.consent_rate_outliers(_clean(spark, data_dir))


def visitor_latest_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified visitor's consent state at their latest clean event by event time."""
    return visitors.latest_consent(_timed(spark, data_dir))


def visitor_consent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: consent flips between consecutive events and the first consent time."""
    return visitors.consent_changes(_timed(spark, data_dir))


def consent_given_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how long visitors took from a consent request to giving consent."""
    return visitors.consent_latency(_timed(spark, data_dir))


def purpose_enablement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consent purpose: clean events and visitors that had it enabled."""
    return tokens.purpose_enablement(_with_token(spark, data_dir))


def vendor_enablement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: clean events that listed it as enabled and as disabled."""
    return tokens.vendor_enablement(_with_token(spark, data_dir))


DISTINCT_VISITORS_BY_HOUR_SQL = (
    CLEAN_SQL
    + """
SELECT datehour, domain, user_country AS country,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anonymous_events
FROM clean GROUP BY ALL
"""
)

TOP_DOMAINS_BY_PAGEVIEWS_SQL = (
    CLEAN_SQL
    + """,
counts AS (
  SELECT left(datehour, 10) AS day, domain, count(*) AS pageviews
  FROM clean WHERE event_type = 'pageview' GROUP BY ALL
),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY pageviews DESC, domain ASC) AS INTEGER) AS rank,
         domain, CAST(pageviews AS BIGINT) AS pageviews
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""
)

TOP_VISITORS_BY_DOMAIN_SQL = (
    CLEAN_SQL
    + """,
counts AS (
  SELECT domain, user_id, count(*) AS pageviews
  FROM clean WHERE event_type = 'pageview' AND user_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY pageviews DESC, user_id ASC) AS INTEGER) AS rank,
         user_id, CAST(pageviews AS BIGINT) AS pageviews
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
"""
)

CONSENT_CONVERSION_BY_DOMAIN_HOUR_SQL = (
    CLEAN_SQL
    + """
SELECT datehour, domain,
       CAST(count(*) FILTER (WHERE event_type = 'consent.asked') AS BIGINT) AS consents_asked,
       CAST(count(*) FILTER (WHERE event_type = 'consent.given') AS BIGINT) AS consents_given,
       CAST(count(*) FILTER (WHERE event_type = 'consent.given') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type = 'consent.asked'), 0) AS conversion
FROM clean WHERE event_type IN ('consent.asked', 'consent.given') GROUP BY ALL
"""
)

ROLLING_24H_PAGEVIEWS_SQL = (
    CLEAN_SQL
    + """,
hourly AS (
  SELECT domain, datehour, count(*) FILTER (WHERE event_type = 'pageview') AS pageviews,
         strptime(datehour, '%Y-%m-%d-%H') AS h
  FROM clean GROUP BY domain, datehour
)
SELECT domain, datehour, CAST(pageviews AS BIGINT) AS pageviews,
       CAST(sum(pageviews) OVER (PARTITION BY domain ORDER BY h
            RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS pageviews_24h
FROM hourly
"""
)


CONSENT_RATE_BY_DOMAIN_SQL = (
    CLEAN_FLAGGED_SQL
    + """
SELECT domain,
       CAST(count(*) FILTER (WHERE event_type = 'pageview') AS BIGINT) AS pageviews,
       CAST(count(*) FILTER (WHERE event_type = 'pageview' AND user_consent = 1) AS BIGINT) AS pageviews_with_consent,
       CAST(count(*) FILTER (WHERE event_type = 'pageview' AND user_consent = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type = 'pageview'), 0) AS consent_rate
FROM flagged GROUP BY domain
"""
)

CONSENT_RATE_BY_COUNTRY_SQL = (
    CLEAN_FLAGGED_SQL
    + """
SELECT user_country AS country, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE user_consent = 1) AS BIGINT) AS consented_events,
       CAST(count(*) FILTER (WHERE user_consent = 1) AS DOUBLE) / count(*) AS consent_rate
FROM flagged GROUP BY user_country
"""
)

_HOURLY_RATES_SQL = (
    CLEAN_FLAGGED_SQL
    + """,
rates AS (
  SELECT domain, datehour,
         CAST(count(*) FILTER (WHERE user_consent = 1) AS DOUBLE) / count(*) AS consent_rate
  FROM flagged WHERE event_type = 'pageview' GROUP BY domain, datehour
)"""
)

HOUR_OVER_HOUR_CONSENT_CHANGE_SQL = (
    _HOURLY_RATES_SQL
    + """
SELECT domain, datehour, consent_rate,
       lag(datehour) OVER (PARTITION BY domain ORDER BY datehour) AS previous_datehour,
       consent_rate - lag(consent_rate) OVER (PARTITION BY domain ORDER BY datehour) AS change
FROM rates
"""
)

CONSENT_RATE_ANOMALIES_SQL = (
    _HOURLY_RATES_SQL
    + """,
stats AS (
  SELECT *, count(*) OVER (PARTITION BY domain) AS hours,
         avg(consent_rate) OVER (PARTITION BY domain) AS mean_rate,
         stddev_pop(consent_rate) OVER (PARTITION BY domain) AS sd_rate
  FROM rates
)
SELECT domain, datehour, consent_rate, mean_rate, sd_rate FROM stats
WHERE hours >= 24 AND sd_rate > 0 AND abs(consent_rate - mean_rate) > 3 * sd_rate
"""
)

TIMED_SQL = (
    CLEAN_FLAGGED_SQL
    + """,
timed AS (
  SELECT *, """
    + EVENT_TIME_SQL.format(d="datetime")
    + """ AS event_time
  FROM flagged
),
known AS (SELECT * FROM timed WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""
)

VISITOR_LATEST_CONSENT_SQL = (
    TIMED_SQL
    + """
SELECT user_id, event_time AS last_event_time, domain, user_consent FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, datehour DESC, event_id DESC) AS r
  FROM known
) WHERE r = 1
"""
)

VISITOR_CONSENT_CHANGES_SQL = (
    TIMED_SQL
    + """,
ordered AS (
  SELECT user_id, event_time, user_consent,
         lag(user_consent) OVER (PARTITION BY user_id ORDER BY event_time, datehour, event_id) AS previous
  FROM known
)
SELECT user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE previous IS NOT NULL AND previous <> user_consent) AS BIGINT) AS changes,
       min(event_time) FILTER (WHERE user_consent = 1) AS first_consent_time
FROM ordered GROUP BY user_id
"""
)

CONSENT_GIVEN_LATENCY_SQL = (
    TIMED_SQL
    + """,
asked AS (
  SELECT domain, user_id, min(event_time) AS asked_at FROM known
  WHERE event_type = 'consent.asked' GROUP BY ALL
),
pairs AS (
  SELECT a.domain, a.user_id, a.asked_at, min(k.event_time) AS given_at
  FROM asked a JOIN known k ON k.domain = a.domain AND k.user_id = a.user_id
  WHERE k.event_type = 'consent.given' AND k.event_time >= a.asked_at GROUP BY ALL
)
SELECT domain, CAST(count(*) AS BIGINT) AS visitors,
       CAST(quantile_disc((epoch_ms(given_at) - epoch_ms(asked_at)) // 1000, 0.5) AS BIGINT) AS median_seconds,
       CAST(max((epoch_ms(given_at) - epoch_ms(asked_at)) // 1000) AS BIGINT) AS max_seconds
FROM pairs GROUP BY domain
"""
)

TOKEN_STATUS_BY_DOMAIN_SQL = (
    CLEAN_FLAGGED_SQL
    + """
SELECT domain,
       CAST(count(*) FILTER (WHERE token IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE token IS NOT NULL AND NOT readable) AS BIGINT) AS unreadable,
       CAST(count(*) FILTER (WHERE readable AND user_consent = 0) AS BIGINT) AS not_consented,
       CAST(count(*) FILTER (WHERE readable AND user_consent = 1) AS BIGINT) AS consented
FROM flagged GROUP BY domain
"""
)

PURPOSE_ENABLEMENT_COUNTS_SQL = (
    CLEAN_LISTED_SQL
    + """,
items AS (SELECT DISTINCT datehour, event_id, user_id, unnest(purposes_enabled) AS purpose FROM listed)
SELECT purpose, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM items WHERE purpose IS NOT NULL GROUP BY purpose
"""
)

VENDOR_ENABLEMENT_COUNTS_SQL = (
    CLEAN_LISTED_SQL
    + """,
enabled AS (SELECT DISTINCT datehour, event_id, unnest(vendors_enabled) AS vendor FROM listed),
disabled AS (SELECT DISTINCT datehour, event_id, unnest(vendors_disabled) AS vendor FROM listed),
both_lists AS (
  SELECT vendor, 1 AS e, 0 AS d FROM enabled WHERE vendor IS NOT NULL
  UNION ALL SELECT vendor, 0, 1 FROM disabled WHERE vendor IS NOT NULL
)
SELECT vendor, CAST(sum(e) AS BIGINT) AS enabled_events, CAST(sum(d) AS BIGINT) AS disabled_events
FROM both_lists GROUP BY vendor
"""
)

def consent_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour from which each site's consented share of pageviews settled at another level."""
    return audience.consent_share_shift(cleaning.clean_events(read_raw_events(spark, data_dir)))


def consent_funnel_by_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and site, identified visitors who viewed, were asked, and gave consent."""
    return audience.consent_funnel(_clean(spark, data_dir))


def visitor_token_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified visitors seen with more than one consent token, with their event counts."""
    return visitors.token_switches(_with_token(spark, data_dir))


CONSENT_FUNNEL_BY_DOMAIN_DAY_SQL = (
    CLEAN_SQL
    + """,
per_visitor AS (
  SELECT left(datehour, 10) AS day, domain, user_id,
         bool_or(event_type = 'pageview') AS viewed, bool_or(event_type = 'consent.asked') AS asked,
         bool_or(event_type = 'consent.given') AS gave
  FROM clean WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT day, domain,
       CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS viewing_visitors,
       CAST(count(*) FILTER (WHERE asked) AS BIGINT) AS asked_visitors,
       CAST(count(*) FILTER (WHERE gave) AS BIGINT) AS consenting_visitors,
       CAST(count(*) FILTER (WHERE asked AND gave) AS BIGINT) AS asked_and_consenting_visitors,
       CAST(count(*) FILTER (WHERE asked AND gave) AS DOUBLE) / nullif(count(*) FILTER (WHERE asked), 0)
         AS visitor_conversion
FROM per_visitor GROUP BY ALL
"""
)

VISITOR_TOKEN_SWITCHES_SQL = (
    CLEAN_FLAGGED_SQL
    + """
SELECT user_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT token) AS BIGINT) AS tokens,
       CAST(count(*) FILTER (WHERE token IS NULL) AS BIGINT) AS events_without_token
FROM flagged WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT token) > 1
"""
)

CONSENT_SHARE_SHIFT_SQL = (
    CLEAN_FLAGGED_SQL
    + """,
hours AS (
  SELECT domain, datehour, count(*) AS n, sum(user_consent) AS c FROM flagged WHERE event_type = 'pageview' GROUP BY ALL
),
running AS (
  SELECT domain, datehour, lead(datehour) OVER w AS next_hour, sum(n) OVER w AS n, sum(c) OVER w AS c,
         sum(n) OVER (PARTITION BY domain) AS all_n, sum(c) OVER (PARTITION BY domain) AS all_c
  FROM hours WINDOW w AS (PARTITION BY domain ORDER BY datehour)
),
ranked AS (
  SELECT *, abs(all_n * c - all_c * n) AS d,
         row_number() OVER (PARTITION BY domain ORDER BY abs(all_n * c - all_c * n) DESC, datehour) AS r
  FROM running
)
SELECT domain, next_hour AS shift_datehour, c / n AS share_before, (all_c - c) / (all_n - n) AS share_after,
       d / all_n / sqrt(all_c * (all_n - all_c) / all_n) AS strength
FROM ranked WHERE r = 1 AND d > 0
"""
)
