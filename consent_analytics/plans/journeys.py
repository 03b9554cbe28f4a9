"""Jobs over what identified visitors do in order, by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consent_analytics.model import PAGEVIEW
from consent_analytics.operators import cleaning, graph, sequences, visitors
from consent_analytics.plans.sql import CLEAN_FLAGGED_SQL, EVENT_TIME_SQL
from consent_analytics.runtime import read_raw_events, stored


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.timed_visitor_events(cleaning.clean_events_with_time(read_raw_events(spark, data_dir)))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified visitor's visits to a site, with length, pageviews and consent."""
    return sequences.visitor_sessions(_timed(spark, data_dir))


def visitor_consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successive periods in which each visitor's consent state stayed the same."""
    return sequences.consent_history(_timed(spark, data_dir))


def pageview_consent_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pageview with the visitor's last consent decision on that site by then."""
    return sequences.consent_in_force(_timed(spark, data_dir))


def peak_simultaneous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, the most visits open at the same moment, and when."""
    return sequences.peak_visits(visitor_sessions(spark, data_dir))


def returning_visitors_by_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors who first came to a site on a day, how many came back on each later day."""
    return sequences.returning_visitors(_timed(spark, data_dir))


def site_rank_by_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with the moves to and from them, ranked by how strongly visitors of ranked sites move on to them."""
    views = _timed(spark, data_dir).where(F.col("event_type") == PAGEVIEW)
    views = stored(views.select("user_id", "event_time", "datehour", "event_id", "domain"), "pageviews")
    moves = stored(sequences.page_moves(views), "site-moves")
    ranks = graph.walk_shares(views.select(F.col("domain").alias("node")).distinct(), moves)
    ends = moves.select(F.inline(F.array(
        F.struct(F.col("target").alias("node"), F.col("moves").alias("in"), F.lit(0).cast("long").alias("out")),
        F.struct(F.col("source").alias("node"), F.lit(0).cast("long").alias("in"), F.col("moves").alias("out")),
    ))).groupBy("node").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
    return ranks.join(ends, "node", "left").select(
        F.col("node").alias("domain"),
        F.coalesce("in", F.lit(0)).alias("moves_in"),
        F.coalesce("out", F.lit(0)).alias("moves_out"),
        "rank",
    )


TIMED_SQL = (
    CLEAN_FLAGGED_SQL
    + """,
timed AS (
  SELECT * FROM (SELECT *, """
    + EVENT_TIME_SQL.format(d="datetime")
    + """ AS event_time FROM flagged)
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""
)

_SESSIONS_SQL = """,
gaps AS (
  SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM timed WINDOW w AS (PARTITION BY domain, user_id ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY domain, user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
),
sessions AS (
  SELECT domain, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
         CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE event_type = 'pageview') AS BIGINT) AS pageviews, max(user_consent) AS user_consent
  FROM numbered GROUP BY domain, user_id, session
)"""

VISITOR_SESSIONS_SQL = TIMED_SQL + _SESSIONS_SQL + " SELECT * FROM sessions"

VISITOR_CONSENT_HISTORY_SQL = (
    TIMED_SQL
    + """,
changes AS (
  SELECT *, CASE WHEN user_consent = lag(user_consent) OVER w THEN 0 ELSE 1 END AS opens
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY event_time, datehour, event_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time, datehour, event_id ROWS UNBOUNDED PRECEDING) AS period
  FROM changes
),
periods AS (
  SELECT user_id, CAST(period AS BIGINT) AS period, min(user_consent) AS user_consent, min(event_time) AS valid_from,
         CAST(count(*) AS BIGINT) AS events
  FROM numbered GROUP BY user_id, period
)
SELECT user_id, period, user_consent, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, events
FROM periods
"""
)

PAGEVIEW_CONSENT_IN_FORCE_SQL = (
    TIMED_SQL
    + """
SELECT v.datehour, v.event_id, v.domain, v.user_id, v.event_time, any_value(v.user_consent) AS user_consent,
       max(g.event_time) AS decided_at,
       arg_max(g.user_consent, (g.event_time, g.datehour, g.event_id)) AS consent_in_force
FROM timed v LEFT JOIN timed g
  ON g.event_type = 'consent.given' AND g.domain = v.domain AND g.user_id = v.user_id AND g.event_time <= v.event_time
WHERE v.event_type = 'pageview'
GROUP BY v.datehour, v.event_id, v.domain, v.user_id, v.event_time
"""
)

PEAK_SIMULTANEOUS_VISITS_SQL = (
    TIMED_SQL
    + _SESSIONS_SQL
    + """,
daily AS (
  SELECT domain, CAST(unnest(range(date_trunc('day', session_start), session_end + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day,
         session_start, session_end
  FROM sessions
),
begun AS (SELECT *, greatest(session_start, CAST(day AS TIMESTAMP)) AS moment FROM daily),
counted AS (
  SELECT a.domain, a.day, a.moment, count(*) AS open
  FROM (SELECT DISTINCT domain, day, moment FROM begun) a
  JOIN begun b ON b.domain = a.domain AND b.day = a.day AND b.moment <= a.moment AND b.session_end >= a.moment
  GROUP BY ALL
)
SELECT domain, day, (SELECT CAST(count(*) AS BIGINT) FROM daily d WHERE d.domain = c.domain AND d.day = c.day) AS visits,
       CAST(max(open) AS BIGINT) AS peak_visits, arg_max(moment, (open, -epoch_us(moment))) AS peak_at
FROM counted c GROUP BY domain, day
"""
)

RETURNING_VISITORS_BY_FIRST_DAY_SQL = (
    TIMED_SQL
    + """,
days AS (SELECT DISTINCT domain, user_id, CAST(event_time AS DATE) AS day FROM timed WHERE event_type = 'pageview'),
firsts AS (SELECT *, min(day) OVER (PARTITION BY domain, user_id) AS first_day FROM days),
counts AS (
  SELECT domain, first_day, CAST(day - first_day AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS visitors
  FROM firsts GROUP BY ALL
)
SELECT *, visitors / max(visitors) FILTER (WHERE days_later = 0) OVER (PARTITION BY domain, first_day) AS share FROM counts
"""
)

# Moves between sites, without the ranks.
SITE_MOVES_SQL = (
    TIMED_SQL
    + """,
steps AS (
  SELECT lag(domain) OVER (PARTITION BY user_id ORDER BY event_time, datehour, event_id) AS source, domain AS target
  FROM timed WHERE event_type = 'pageview'
)
SELECT source, target, CAST(count(*) AS BIGINT) AS moves FROM steps WHERE source <> target GROUP BY ALL
"""
)
