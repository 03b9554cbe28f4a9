"""Reading the input tables and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from consent_analytics.model import RAW_SCHEMA

LINES_SCHEMA = "file_path string, line_no int, line string, arrived_at timestamp_ntz"
ARCHIVES_SCHEMA = "archive_name string, content binary, uploaded_at timestamp_ntz"
VOCABULARY_SCHEMA = "metric_name string, wire_value string, position int"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table, read with the fixed nested event schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "web_events"))


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered landing files as lines: file_path, line_no, line, arrived_at."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "event_lines"))


def read_event_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded zip archives: archive_name, content, uploaded_at."""
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(table_path(data_dir, "event_archives"))


def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types counted as report metrics: metric_name, wire_value, position."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(table_path(data_dir, "event_vocabulary"))


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="consent-analytics-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own.
    """
    return _checkpoint_root(spark)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/consent-analytics/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Cuts the lineage: later steps read the table, so work is neither repeated
    nor lost with an executor.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for Python-side file access in local mode."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path
