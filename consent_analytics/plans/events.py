"""Event-level jobs: deduplication, validation, consent flag, clean events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consent_analytics.functions.consent import consent_flag as consent_flag_of
from consent_analytics.functions.consent import decode_token
from consent_analytics.model import CLEAN_COLUMNS, CLEAN_SCHEMA, PAGEVIEW, REQUIRED_COLUMNS
from consent_analytics.operators import cleaning
from consent_analytics.plans.sql import CLEAN_FLAGGED_SQL, DEDUPLICATED_SQL, TOKEN_FLAGS_SQL, TOKEN_LISTS_SQL
from consent_analytics.runtime import checkpoint_root, read_raw_events, work_dir
from consent_analytics.sources.tables import register_table, write_table

# Catalog database of the tables these jobs register.
DATABASE = "consent_analytics"


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per (datehour, id), the fixed survivor among conflicting copies."""
    return cleaning.deduplicate(read_raw_events(spark, data_dir))


DEDUPLICATE_EVENTS_SQL = "WITH" + DEDUPLICATED_SQL + "\nSELECT * FROM deduplicated"


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose required top-level fields are all present (copies kept)."""
    return cleaning.drop_incomplete(read_raw_events(spark, data_dir))


DROP_INCOMPLETE_EVENTS_SQL = """
SELECT * FROM web_events
WHERE id IS NOT NULL AND datetime IS NOT NULL AND type IS NOT NULL
  AND domain IS NOT NULL AND "user" IS NOT NULL AND datehour IS NOT NULL
"""


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat clean rows with a consent flag for every complete raw row, not deduplicated."""
    return cleaning.normalize(read_raw_events(spark, data_dir))


def consent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consent flag of every raw row: id, datehour, user_consent."""
    raw = read_raw_events(spark, data_dir)
    return raw.select("id", "datehour", consent_flag_of(F.col("user.token")).alias("user_consent"))


def token_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct token with its enabled and disabled purpose and vendor lists."""
    tokens = (
        read_raw_events(spark, data_dir)
        .select(F.col("user.token").alias("token"))
        .where(F.col("token").isNotNull())
        .distinct()
    )
    return tokens.select("token", decode_token(F.col("token")).alias("t")).select("token", "t.*")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of the raw table (not written)."""
    return cleaning.clean_events(read_raw_events(spark, data_dir))


def consented_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose consent flag is 1."""
    return clean_events(spark, data_dir).where(F.col("user_consent") == 1)


def pageview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose type is exactly ``pageview``."""
    return clean_events(spark, data_dir).where(F.col("event_type") == PAGEVIEW)


def write_clean_table(clean: DataFrame, path: str) -> DataFrame:
    """Write clean events as a Parquet table partitioned by datehour; return it read back."""
    write_table(clean, path, partition_by="datehour")
    spark = clean.sparkSession
    schema = ", ".join(
        f"{c} {'int' if c == 'user_consent' else 'string'}" for c in CLEAN_COLUMNS
    )
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def _table_name(kind: str) -> str:
    return f"{DATABASE}.{kind}_{uuid.uuid4().hex[:12]}"


def _database_location(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/consent-analytics/warehouse/{DATABASE}.db"


def clean_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events as an hour-partitioned catalog table, and read it through the catalog."""
    path = work_dir(spark, "clean_events")
    write_clean_table(clean_events(spark, data_dir), path)
    name = register_table(
        spark, _table_name("clean_events"), path, CLEAN_SCHEMA, "datehour", _database_location(spark)
    )
    return spark.table(name).select(*CLEAN_COLUMNS)


def event_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows failing validation, with their missing fields, as a quarantine table."""
    failing = cleaning.quarantine(cleaning.deduplicate(read_raw_events(spark, data_dir)))
    path = work_dir(spark, "quarantine")
    write_table(failing, path, partition_by=None)
    name = register_table(spark, _table_name("quarantine"), path, failing.schema, None, _database_location(spark))
    return spark.table(name)


EVENT_VALIDATION_QUARANTINE_SQL = (
    "WITH"
    + DEDUPLICATED_SQL
    + """
SELECT *, list_filter([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN datetime IS NULL THEN 'datetime' END,
    CASE WHEN type IS NULL THEN 'type' END, CASE WHEN domain IS NULL THEN 'domain' END,
    CASE WHEN "user" IS NULL THEN 'user' END, CASE WHEN datehour IS NULL THEN 'datehour' END
  ], lambda x: x IS NOT NULL) AS missing
FROM deduplicated
WHERE id IS NULL OR datetime IS NULL OR type IS NULL OR domain IS NULL
   OR "user" IS NULL OR datehour IS NULL
"""
)


def incomplete_event_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows dropped by validation, counted per missing required field."""
    dedup = cleaning.deduplicate(read_raw_events(spark, data_dir))
    counts = dedup.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS],
        F.count_if(~cleaning.is_complete()).alias("any"),
    )
    names = REQUIRED_COLUMNS + ["any"]
    rows = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("null_rows")) for n in names])
    return counts.select(F.inline(rows))


INCOMPLETE_EVENT_REASONS_SQL = (
    "WITH"
    + DEDUPLICATED_SQL
    + """
SELECT 'id' AS "column", CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows FROM deduplicated
UNION ALL SELECT 'datetime', CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'type', CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'domain', CAST(count(*) FILTER (WHERE domain IS NULL) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'user', CAST(count(*) FILTER (WHERE "user" IS NULL) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'datehour', CAST(count(*) FILTER (WHERE datehour IS NULL) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'any', CAST(count(*) FILTER (WHERE id IS NULL OR datetime IS NULL OR type IS NULL
    OR domain IS NULL OR "user" IS NULL OR datehour IS NULL) AS BIGINT) FROM deduplicated
"""
)


_RAW_FLAGS_SQL = "WITH" + TOKEN_FLAGS_SQL.replace("__SOURCE__", "web_events")

NORMALIZE_EVENTS_SQL = (
    _RAW_FLAGS_SQL
    + """
SELECT w.id AS event_id, w.type AS event_type, w.domain, w.datehour, w."user".id AS user_id,
       w."user".country AS user_country, CAST(coalesce(f.flag, 0) AS INTEGER) AS user_consent
FROM web_events w LEFT JOIN token_flags f ON f.t = w."user".token
WHERE w.id IS NOT NULL AND w.datetime IS NOT NULL AND w.type IS NOT NULL
  AND w.domain IS NOT NULL AND w."user" IS NOT NULL AND w.datehour IS NOT NULL
"""
)

CONSENT_FLAG_SQL = (
    _RAW_FLAGS_SQL
    + """
SELECT w.id, w.datehour, CAST(coalesce(f.flag, 0) AS INTEGER) AS user_consent
FROM web_events w LEFT JOIN token_flags f ON f.t = w."user".token
"""
)

_CLEAN_COLUMNS_SQL = "event_id, event_type, domain, datehour, user_id, user_country, user_consent"

CLEAN_EVENTS_TABLE_SQL = CLEAN_FLAGGED_SQL + f"\nSELECT {_CLEAN_COLUMNS_SQL} FROM flagged"

CONSENTED_EVENTS_SQL = CLEAN_FLAGGED_SQL + f"\nSELECT {_CLEAN_COLUMNS_SQL} FROM flagged WHERE user_consent = 1"

PAGEVIEW_EVENTS_SQL = CLEAN_FLAGGED_SQL + f"\nSELECT {_CLEAN_COLUMNS_SQL} FROM flagged WHERE event_type = 'pageview'"

RAW_TABLE_SCAN_SQL = "SELECT * FROM web_events"

TOKEN_DECODE_SQL = (
    "WITH"
    + TOKEN_FLAGS_SQL.replace("__SOURCE__", "web_events")
    + ","
    + TOKEN_LISTS_SQL
    + "\nSELECT * FROM token_lists"
)
