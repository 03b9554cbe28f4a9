"""The end-to-end job: raw events from a source, the hourly report as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.model import RAW_SCHEMA
from consent_analytics.plans.reports import run_report_job
from consent_analytics.sources import archives, json_lines
from consent_analytics.sources.paths import hour_of, is_hour_file
from consent_analytics.sources.tables import read_raw_table

SOURCE_KINDS = ("hour_folders", "landing", "archives", "table", "parquet")


def raw_events_from(spark: SparkSession, source: str, kind: str = "hour_folders") -> DataFrame:
    """Raw events from a source.

    ``hour_folders``: ``<source>/datehour=<hour>/*.json``; ``landing``: a
    landing folder that may also hold other files and folders; ``archives``:
    a folder of zip archives of hour folders; ``table``: a catalog table
    name; ``parquet``: a Parquet table of raw events.
    """
    if kind == "hour_folders":
        return json_lines.read_event_folders(spark, source)
    if kind == "landing":
        lines = json_lines.read_landing_folder(spark, source)
        accepted = lines.where(is_hour_file("file_path"))
        return json_lines.raw_rows(json_lines.parse_lines(accepted, hour_of("file_path")))
    if kind == "archives":
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(source)
        stored = files.selectExpr("path AS archive_name", "content")
        return json_lines.raw_rows(archives.archive_events(stored))
    if kind == "table":
        return read_raw_table(spark, source)
    if kind == "parquet":
        return spark.read.schema(RAW_SCHEMA).parquet(source)
    raise ValueError(f"kind must be one of {SOURCE_KINDS}")


def run(spark: SparkSession, source: str, destination: str, kind: str = "hour_folders") -> None:
    """Read raw events from ``source``, build the hourly report, write it to ``destination``.

    The destination folder is replaced, one ``datehour=<hour>`` folder per hour.
    """
    run_report_job(raw_events_from(spark, source, kind), destination)
