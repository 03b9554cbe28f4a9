"""Ingestion jobs: landing lines, zip archives, the raw table, reloads and merges.

Tables these jobs create live in a fresh folder under the session's
checkpoint folder, and catalog tables get a name unique to the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consent_analytics.model import CLEAN_COLUMNS, RAW_COLUMNS, REPORT_SCHEMA
from consent_analytics.operators import cleaning, metrics, visitors
from consent_analytics.plans.audience import TIMED_SQL as AUDIENCE_TIMED_SQL
from consent_analytics.plans.events import (
    CLEAN_EVENTS_TABLE_SQL,
    DATABASE,
    DEDUPLICATE_EVENTS_SQL,
    write_clean_table,
)
from consent_analytics.plans.reports import HOURLY_CONSENT_REPORT_SQL
from consent_analytics.plans.sql import over_source
from consent_analytics.runtime import (
    checkpoint_root,
    read_event_archives,
    read_event_lines,
    read_raw_events,
    work_dir,
)
from consent_analytics.sources import archives, json_lines
from consent_analytics.sources.lines_sql import DELIVERED_SQL
from consent_analytics.sources.paths import hour_of, is_hour_file, partition_of
from consent_analytics.sources.tables import (
    filter_hours,
    remove_staging,
    create_raw_table,
    load_partitions,
    read_raw_table,
    read_report,
    write_report,
    write_table,
)
from consent_analytics.streaming.sinks import replace_hours



def json_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered JSON lines of accepted hour files as raw event rows."""
    return json_lines.parse_event_lines(read_event_lines(spark, data_dir))


def landing_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and kinds of value that delivered lines hold, those the raw schema ignores included."""
    return json_lines.field_inventory(read_event_lines(spark, data_dir))


def malformed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour folder: lines read, blank lines, malformed lines and rows produced."""
    return json_lines.malformed_counts(read_event_lines(spark, data_dir))


def partition_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition name and value of each delivered file from its parent folder."""
    return json_lines.path_partitions(read_event_lines(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: whether a load reads it, its hour and its line counts."""
    return json_lines.file_inventory(read_event_lines(spark, data_dir))


def landing_report_job(spark: SparkSession, landing_root: str, destination: str, rejected_path: str) -> DataFrame:
    """JSON files in hour folders to the report, written as hour-partitioned Parquet.

    Every ``.json`` file directly inside a ``datehour=<value>`` folder is read;
    other files are skipped and listed in the rejected table with a reason.
    Malformed lines stay as null rows until validation drops them.
    """
    lines = json_lines.read_landing_folder(spark, landing_root)
    accepted = lines.where(is_hour_file("file_path"))
    rows = json_lines.raw_rows(json_lines.parse_lines(accepted, hour_of("file_path")))
    part = partition_of("file_path")
    rejected = lines.where(~is_hour_file("file_path")).select("file_path").distinct().select(
        "file_path", F.when(~part["valid"], "no_partition").otherwise("not_hour_json").alias("reason")
    )
    rejected.write.mode("overwrite").parquet(rejected_path)
    write_report(metrics.hourly_report(cleaning.clean_events(rows)), destination)
    return read_report(spark, destination)


def archive_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows read from the zip archives, naming archive, member, line and element."""
    return archives.archive_events(read_event_archives(spark, data_dir))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that cannot be opened and members the archive load skips."""
    return archives.archive_quarantine(read_event_archives(spark, data_dir))


def new_raw_table(spark: SparkSession, purpose: str, file_format: str = "parquet") -> str:
    """Create a raw table for this run and return its qualified name."""
    name = f"{DATABASE}.raw_events_{uuid.uuid4().hex[:12]}"
    base = checkpoint_root(spark).rstrip("/")
    create_raw_table(
        spark,
        name,
        work_dir(spark, purpose),
        file_format,
        database_location=f"{base}/consent-analytics/warehouse/{DATABASE}.db",
    )
    return name


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives to the report: quarantine, raw table of all members, report as Parquet."""
    stored = read_event_archives(spark, data_dir)
    write_table(archives.archive_quarantine(stored), work_dir(spark, "archive_quarantine"), partition_by=None)
    table = new_raw_table(spark, "archive_raw")
    load_partitions(spark, json_lines.raw_rows(archives.archive_events(stored)), table)
    report = metrics.hourly_report(cleaning.clean_events(read_raw_table(spark, table)))
    destination = work_dir(spark, "archive_report")
    write_report(report, destination)
    return read_report(spark, destination)


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw events as an hour-partitioned catalog table and read it back through SQL."""
    table = new_raw_table(spark, "raw_table")
    load_partitions(spark, read_raw_events(spark, data_dir), table)
    return read_raw_table(spark, table)


def raw_table_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw events as a catalog table of JSON text and read it back through SQL."""
    table = new_raw_table(spark, "raw_json_table", "json")
    load_partitions(spark, read_raw_events(spark, data_dir), table)
    return read_raw_table(spark, table)


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the re-delivered landing files."""
    return json_lines.raw_rows(json_lines.parse_event_lines(read_event_lines(spark, data_dir)))


def reload_hours(spark: SparkSession, data_dir: str) -> str:
    """The raw table after loading the delivered hours over web_events; returns its name."""
    table = new_raw_table(spark, "reloaded_raw")
    load_partitions(spark, read_raw_events(spark, data_dir), table)
    load_partitions(spark, delivered_rows(spark, data_dir), table)
    return table


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace delivered hours in the raw table, keep all others, and read the table."""
    return read_raw_table(spark, reload_hours(spark, data_dir))


def hour_reload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload delivered hours, then rebuild the whole report from the updated table."""
    table = reload_hours(spark, data_dir)
    report = metrics.hourly_report(cleaning.clean_stored_events(read_raw_table(spark, table)))
    destination = work_dir(spark, "reloaded_report")
    write_report(report, destination)
    return read_report(spark, destination)


def upsert_report_hours(raw_delivered: DataFrame, destination: str) -> None:
    """Recompute the delivered hours from the delivered rows and replace only those partitions.

    A delivered hour without clean events loses its rows.
    """
    report = metrics.hourly_report(cleaning.clean_events(raw_delivered)).repartition("datehour")
    replace_hours(raw_delivered.sparkSession, destination, report, REPORT_SCHEMA, raw_delivered.select("datehour"))


def report_hour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental run: the report of web_events, then delivered hours replaced in place."""
    destination = work_dir(spark, "upserted_report")
    write_report(metrics.hourly_report(cleaning.clean_events(read_raw_events(spark, data_dir))), destination)
    upsert_report_hours(delivered_rows(spark, data_dir), destination)
    return read_report(spark, destination)


def delivery_diff(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per (datehour, id) of delivered hours: added, removed, changed or same.

    Both sides are deduplicated on (datehour, id), so the full outer join
    reuses that partitioning and adds no shuffle of its own.
    """
    hours = delivered.select("datehour").distinct()
    old = cleaning.deduplicate(filter_hours(stored, hours)).where(F.col("id").isNotNull())
    new = cleaning.deduplicate(delivered).where(F.col("id").isNotNull())
    left = old.select("datehour", "id", F.struct(*[c for c in RAW_COLUMNS if c not in ("datehour", "id")]).alias("o"))
    right = new.select("datehour", "id", F.struct(*[c for c in RAW_COLUMNS if c not in ("datehour", "id")]).alias("n"))
    joined = left.join(right, ["datehour", "id"], "full")
    status = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.col("o").eqNullSafe(F.col("n")), "same")
        .otherwise("changed")
    )
    return joined.select("datehour", "id", status.alias("status"))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-delivered hour, stored events against the new delivery."""
    return delivery_diff(read_raw_events(spark, data_dir), delivered_rows(spark, data_dir))


def merge_clean_table(spark: SparkSession, path: str, delivered_clean: DataFrame) -> DataFrame:
    """Upsert clean events into the clean table at ``path`` by (datehour, event_id).

    Matched rows take the delivered values, new ones are inserted, nothing is
    deleted. Only the delivered hours are rewritten; the merged hours are
    staged first, since a folder cannot be overwritten from itself.
    """
    schema = ", ".join(f"{c} {'int' if c == 'user_consent' else 'string'}" for c in CLEAN_COLUMNS)
    table = spark.read.schema(schema).parquet(path)
    hours = delivered_clean.select("datehour").distinct()
    kept = filter_hours(table, hours).join(
        delivered_clean.select("datehour", "event_id"), ["datehour", "event_id"], "left_anti"
    )
    merged = kept.select(*CLEAN_COLUMNS).unionByName(delivered_clean.select(*CLEAN_COLUMNS))
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:8]}"
    merged.write.mode("overwrite").partitionBy("datehour").parquet(staging)
    (
        spark.read.schema(schema).parquet(staging)
        .select(*CLEAN_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("datehour")
        .parquet(path)
    )
    remove_staging(spark, staging)
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def clean_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of web_events with re-delivered events merged in."""
    path = work_dir(spark, "clean_table")
    write_clean_table(cleaning.clean_events(read_raw_events(spark, data_dir)), path)
    return merge_clean_table(spark, path, cleaning.clean_events(delivered_rows(spark, data_dir)))


SNAPSHOT_SCHEMA = (
    "user_id string, last_event_time timestamp_ntz, domain string, user_consent int, "
    "last_datehour string, last_event_id string"
)


def latest_with_key(timed: DataFrame) -> DataFrame:
    """Latest event per visitor, keeping its datehour and id for later merges."""
    best = timed.groupBy("user_id").agg(F.max(visitors.latest_event_order()).alias("_b"))
    return best.select(
        "user_id",
        F.col("_b.event_time").alias("last_event_time"),
        F.col("_b.domain").alias("domain"),
        F.col("_b.user_consent").alias("user_consent"),
        F.col("_b.datehour").alias("last_datehour"),
        F.col("_b.event_id").alias("last_event_id"),
    )


def merge_visitor_snapshot(spark: SparkSession, path: str, candidates: DataFrame) -> DataFrame:
    """Merge per-visitor candidates into the snapshot at ``path`` by user_id.

    A candidate replaces the stored row when its (event time, datehour, id)
    is greater or equal; visitors not yet stored are inserted.
    """
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    key = ["last_event_time", "last_datehour", "last_event_id"]
    s = stored.select("user_id", F.struct(*stored.columns[1:]).alias("s"))
    c = candidates.select("user_id", F.struct(*candidates.columns[1:]).alias("c"))
    joined = s.join(c, "user_id", "full")
    s_key = F.struct(*[F.col("s").getField(k) for k in key])
    c_key = F.struct(*[F.col("c").getField(k) for k in key])
    take_new = F.col("c").isNotNull() & (F.col("s").isNull() | (c_key >= s_key))
    chosen = F.when(take_new, F.col("c")).otherwise(F.col("s"))
    merged = joined.select("user_id", chosen.alias("r")).select("user_id", "r.*")
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:8]}"
    merged.write.mode("overwrite").parquet(staging)
    spark.read.schema(SNAPSHOT_SCHEMA).parquet(staging).write.mode("overwrite").parquet(path)
    remove_staging(spark, staging)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def visitor_consent_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-consent snapshot of web_events with re-delivered events merged in."""
    path = work_dir(spark, "visitor_snapshot")
    timed = visitors.timed_visitor_events(cleaning.clean_events_with_time(read_raw_events(spark, data_dir)))
    latest_with_key(timed).write.mode("overwrite").parquet(path)
    delivered = visitors.timed_visitor_events(cleaning.clean_events_with_time(delivered_rows(spark, data_dir)))
    merged = merge_visitor_snapshot(spark, path, latest_with_key(delivered))
    return merged.select(*visitors.LATEST_COLUMNS)


PARTITION_FROM_PATH_SQL = """
WITH paths AS (SELECT DISTINCT file_path FROM event_lines),
parts AS (
  SELECT file_path,
         CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '([^/]*)/[^/]*$', 1) END AS folder
  FROM paths
)
SELECT file_path, folder,
       CASE WHEN length(folder) - length(replace(folder, '=', '')) = 1 THEN split_part(folder, '=', 1) END AS partition_name,
       CASE WHEN length(folder) - length(replace(folder, '=', '')) = 1 THEN split_part(folder, '=', 2) END AS partition_value,
       coalesce(length(folder) - length(replace(folder, '=', '')) = 1, false) AS valid,
       ends_with(regexp_extract(file_path, '([^/]*)$', 1), '.json') AS is_json
FROM parts
"""


_RELOADED_SQL = (
    "WITH"
    + DELIVERED_SQL
    + """,
reloaded AS (
  SELECT id, datetime, type, domain, "user", datehour FROM web_events
  WHERE datehour NOT IN (SELECT DISTINCT datehour FROM delivered)
  UNION ALL
  SELECT id, datetime, type, domain, "user", datehour FROM delivered
)"""
)

RAW_TABLE_LOAD_SQL = _RELOADED_SQL + "\nSELECT * FROM reloaded"

HOUR_RELOAD_REPORT_SQL = (
    _RELOADED_SQL + "\nSELECT * FROM (" + over_source(HOURLY_CONSENT_REPORT_SQL, "reloaded") + ")"
)

REPORT_HOUR_UPSERT_SQL = HOUR_RELOAD_REPORT_SQL

REDELIVERY_DIFF_SQL = (
    "WITH"
    + DELIVERED_SQL
    + """,
stored AS (
  SELECT id, datetime, type, domain, "user", datehour FROM web_events
  WHERE datehour IN (SELECT DISTINCT datehour FROM delivered)
),
old AS ("""
    + over_source(DEDUPLICATE_EVENTS_SQL, "stored")
    + """),
new AS ("""
    + over_source(DEDUPLICATE_EVENTS_SQL, "delivered")
    + """)
SELECT coalesce(o.datehour, n.datehour) AS datehour, coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.datetime IS NOT DISTINCT FROM n.datetime AND o.type IS NOT DISTINCT FROM n.type
             AND o.domain IS NOT DISTINCT FROM n.domain AND o."user" IS NOT DISTINCT FROM n."user"
            THEN 'same' ELSE 'changed' END AS status
FROM (SELECT * FROM old WHERE id IS NOT NULL) o
FULL OUTER JOIN (SELECT * FROM new WHERE id IS NOT NULL) n ON o.datehour = n.datehour AND o.id = n.id
"""
)

CLEAN_TABLE_MERGE_SQL = (
    "WITH"
    + DELIVERED_SQL
    + """,
stored_clean AS ("""
    + CLEAN_EVENTS_TABLE_SQL
    + """),
delivered_clean AS ("""
    + over_source(CLEAN_EVENTS_TABLE_SQL, "delivered")
    + """)
SELECT * FROM delivered_clean
UNION ALL
SELECT s.* FROM stored_clean s
WHERE NOT EXISTS (SELECT 1 FROM delivered_clean d WHERE d.datehour = s.datehour AND d.event_id = s.event_id)
"""
)

_LATEST_WITH_KEY_SQL = """
SELECT user_id, event_time AS last_event_time, domain, user_consent, datehour, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, datehour DESC, event_id DESC) AS r
  FROM known
) WHERE r = 1"""

VISITOR_CONSENT_UPSERT_SQL = (
    "WITH"
    + DELIVERED_SQL
    + """,
snapshot AS ("""
    + AUDIENCE_TIMED_SQL
    + _LATEST_WITH_KEY_SQL
    + """),
candidates AS ("""
    + over_source(AUDIENCE_TIMED_SQL, "delivered")
    + _LATEST_WITH_KEY_SQL
    + """),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY last_event_time DESC, datehour DESC, event_id DESC, priority
  ) AS r
  FROM (SELECT *, 0 AS priority FROM candidates UNION ALL SELECT *, 1 AS priority FROM snapshot)
)
SELECT user_id, last_event_time, domain, user_consent FROM ranked WHERE r = 1
"""
)
