"""Shared SQL fragments for the reference queries (DuckDB dialect).

Each plan module keeps the SQL that states its result beside its code; the
fragments here are the common first steps: the fixed survivor per
``(datehour, id)``, the validated clean events, and the consent flag.
"""

DEDUPLICATED_SQL = """
deduplicated AS (
  SELECT id, datetime, type, domain, "user", datehour FROM (
    SELECT *, row_number() OVER (
      PARTITION BY datehour, id
      ORDER BY (id IS NULL OR datetime IS NULL OR type IS NULL OR domain IS NULL
                OR "user" IS NULL OR datehour IS NULL),
               datetime NULLS LAST, type NULLS LAST, domain NULLS LAST,
               "user".id NULLS LAST, "user".country NULLS LAST, "user".token NULLS LAST,
               ("user" IS NULL)
    ) AS survivor
    FROM web_events
  ) WHERE survivor = 1
)"""

# Clean events without the consent flag.
CLEAN_SQL = (
    "WITH"
    + DEDUPLICATED_SQL
    + """,
clean AS (
  SELECT id AS event_id, type AS event_type, domain, datehour,
         "user".id AS user_id, "user".country AS user_country, datetime
  FROM deduplicated
  WHERE id IS NOT NULL AND datetime IS NOT NULL AND type IS NOT NULL
    AND domain IS NOT NULL AND "user" IS NOT NULL AND datehour IS NOT NULL
)"""
)

# The consent flag per distinct token of the table named by __SOURCE__. DuckDB's JSON reader
# rejects single-quoted strings and text after the value, which Spark's
# reader accepts, so such tokens are normalised first.
TOKEN_FLAGS_SQL = """
token_text AS (SELECT DISTINCT "user".token AS t FROM __SOURCE__ WHERE "user".token IS NOT NULL),
token_norm AS (
  SELECT t, CASE
    WHEN json_valid(t) THEN t
    WHEN json_valid(replace(t, chr(39), chr(34))) THEN replace(t, chr(39), chr(34))
    WHEN json_valid(left(t, length(t) - strpos(reverse(t), '}') + 1))
      THEN left(t, length(t) - strpos(reverse(t), '}') + 1)
  END AS n
  FROM token_text
),
token_flags AS (
  SELECT t,
         n IS NOT NULL AND json_type(n::JSON, '$') = 'OBJECT' AS readable,
         CASE WHEN n IS NOT NULL AND json_type(n::JSON, '$') = 'OBJECT'
                   AND json_type(n::JSON, '$.purposes') = 'OBJECT'
                   AND json_type(n::JSON, '$.purposes.enabled') = 'ARRAY'
                   AND json_array_length(n::JSON, '$.purposes.enabled') > 0
              THEN 1 ELSE 0 END AS flag
  FROM token_norm
)"""

# Clean events with their token and consent flag, as ``flagged``.
CLEAN_FLAGGED_SQL = (
    CLEAN_SQL
    + ","
    + TOKEN_FLAGS_SQL.replace("__SOURCE__", "deduplicated")
    + """,
flagged AS (
  SELECT c.*, d."user".token AS token, CAST(coalesce(f.flag, 0) AS INTEGER) AS user_consent,
         coalesce(f.readable, false) AS readable
  FROM clean c
  JOIN deduplicated d ON d.datehour = c.datehour AND d.id = c.event_id
  LEFT JOIN token_flags f ON f.t = d."user".token
)"""
)

# The seven report metrics per (time key, domain, country) of a flagged source.
REPORT_SELECT_SQL = """
per_visitor AS (
  SELECT {time} AS {name}, domain, user_country AS country, user_id,
         count(*) FILTER (WHERE event_type = 'pageview') AS pv,
         count(*) FILTER (WHERE event_type = 'consent.asked') AS ca,
         count(*) FILTER (WHERE event_type = 'consent.given') AS cg,
         count(*) FILTER (WHERE event_type = 'pageview' AND user_consent = 1) AS pvc,
         count(*) FILTER (WHERE event_type = 'consent.asked' AND user_consent = 1) AS cac,
         count(*) FILTER (WHERE event_type = 'consent.given' AND user_consent = 1) AS cgc
  FROM {source} {where} GROUP BY ALL
)
SELECT {name}, domain, country,
       CAST(sum(pv) AS BIGINT) AS pageviews, CAST(sum(ca) AS BIGINT) AS consents_asked,
       CAST(sum(cg) AS BIGINT) AS consents_given, CAST(sum(pvc) AS BIGINT) AS pageviews_with_consent,
       CAST(sum(cac) AS BIGINT) AS consents_asked_with_consent,
       CAST(sum(cgc) AS BIGINT) AS consents_given_with_consent,
       CASE WHEN count(*) FILTER (WHERE pv > 0) = 0 THEN 0.0
            ELSE CAST((200 * sum(pv) + count(*) FILTER (WHERE pv > 0))
                      // (2 * count(*) FILTER (WHERE pv > 0)) AS DOUBLE) / 100
       END AS avg_pageviews_per_user
FROM per_visitor GROUP BY ALL
"""

# Half-up rounding of p / u to 2 decimals on the exact quotient.
HALF_UP_AVG_SQL = "CAST((200 * {p} + {u}) // (2 * {u}) AS DOUBLE) / 100"

# Event time from the three datetime shapes, as a timestamp; null otherwise.
EVENT_TIME_SQL = """CASE
    WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({d}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')
      THEN try_strptime(left({d}, 23), '%Y-%m-%dT%H:%M:%S.%g')
    WHEN regexp_full_match({d}, '[0-9]{{1,15}}')
      THEN make_timestamp(CAST({d} AS BIGINT) * 1000)
  END"""

# The four token lists per distinct token, from ``token_norm``; null unless the path holds an array.
TOKEN_LISTS_SQL = """
token_lists AS (
  SELECT t AS token,
    CASE WHEN json_type(n::JSON, '$') = 'OBJECT' AND json_type(n::JSON, '$.purposes.enabled') = 'ARRAY'
         THEN json_extract_string(n::JSON, '$.purposes.enabled[*]') END AS purposes_enabled,
    CASE WHEN json_type(n::JSON, '$') = 'OBJECT' AND json_type(n::JSON, '$.purposes.disabled') = 'ARRAY'
         THEN json_extract_string(n::JSON, '$.purposes.disabled[*]') END AS purposes_disabled,
    CASE WHEN json_type(n::JSON, '$') = 'OBJECT' AND json_type(n::JSON, '$.vendors.enabled') = 'ARRAY'
         THEN json_extract_string(n::JSON, '$.vendors.enabled[*]') END AS vendors_enabled,
    CASE WHEN json_type(n::JSON, '$') = 'OBJECT' AND json_type(n::JSON, '$.vendors.disabled') = 'ARRAY'
         THEN json_extract_string(n::JSON, '$.vendors.disabled[*]') END AS vendors_disabled
  FROM token_norm
)"""

# Clean events with their token lists, as ``listed``.
CLEAN_LISTED_SQL = (
    CLEAN_FLAGGED_SQL
    + ","
    + TOKEN_LISTS_SQL
    + """,
listed AS (SELECT f.*, l.purposes_enabled, l.vendors_enabled, l.vendors_disabled
           FROM flagged f LEFT JOIN token_lists l ON l.token = f.token)"""
)


def over_source(sql: str, source: str) -> str:
    """A reference query that reads ``source`` in place of ``web_events``."""
    return sql.replace("FROM web_events", f"FROM {source}")
