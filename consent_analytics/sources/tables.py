"""Catalog raw table, partition reloads and the Parquet report sink.

The raw table is a data source table partitioned by ``datehour``. Reloading
hours is one path write with dynamic partition overwrite (only the hours
present in the new rows are replaced), followed by partition recovery so the
catalog sees new hours. The report sink replaces the whole output folder by
default, one ``datehour=<value>`` folder per hour.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.model import RAW_COLUMNS, RAW_SCHEMA, REPORT_SCHEMA

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# Stored events consist mostly of consent tokens, long texts that zstd packs well.
STORED_EVENTS_CODEC = "zstd"


def _check_name(name: str) -> str:
    parts = name.split(".")
    if len(parts) != 2 or not all(_NAME.match(p) for p in parts):
        raise ValueError(f"table name must be database.table, got {name!r}")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_raw_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: str = "parquet",
    database_location: str | None = None,
) -> None:
    """Create the database and the hour-partitioned raw table if missing.

    Never drops a database or table; an existing table is left as it is.
    """
    database = _check_name(table).split(".")[0]
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(RAW_SCHEMA)}) "
        f"USING {file_format} PARTITIONED BY (datehour) LOCATION '{location}'"
    )


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: T.StructType,
    partition_by: str | None = None,
    database_location: str | None = None,
) -> str:
    """Register Parquet data at ``location`` as a catalog table if missing; return its name.

    Partitions already on storage are made visible to the catalog.
    """
    database = _check_name(table).split(".")[0]
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{parts} LOCATION '{location}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return table


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(table)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{table} has no location")


def _table_format(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(table)}").collect()
    for row in rows:
        if row["col_name"] == "Provider":
            return row["data_type"]
    return "parquet"


def _compression(file_format: str) -> str:
    """Codec of stored events in files of this format."""
    return STORED_EVENTS_CODEC if file_format in ("parquet", "orc") else "gzip"


def load_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace the hours present in ``rows`` in the raw table; other hours stay.

    All rows of a delivered hour are written together, so several files of
    one hour all survive. Sources are only read, never moved.
    """
    location, file_format = table_location(spark, table), _table_format(spark, table)
    (
        rows.select(*RAW_COLUMNS)
        .hint("rebalance", "datehour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", _compression(file_format))
        .partitionBy("datehour")
        .format(file_format)
        .save(location)
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def add_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Add ``rows`` to the raw table; hours that it already holds keep their stored rows.

    Adding the same delivery twice stores copies, which deduplication removes later.
    """
    file_format = _table_format(spark, table)
    (
        rows.select(*RAW_COLUMNS)
        .hint("rebalance", "datehour")
        .write.mode("append")
        .option("compression", _compression(file_format))
        .partitionBy("datehour")
        .format(file_format)
        .save(table_location(spark, table))
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the raw table, through SQL."""
    return spark.sql(f"SELECT {', '.join('`%s`' % c for c in RAW_COLUMNS)} FROM {_check_name(table)}")


def write_report(report: DataFrame, path: str, partition_overwrite: str = "static") -> None:
    """Write the report as Parquet, one ``datehour=<value>`` folder per hour.

    ``static`` (the default) replaces the whole folder; ``dynamic`` replaces
    only the hours present in ``report`` and keeps the others. A report hour
    holds at most one row per site and country, so each hour is written by
    one task, in hour order: one file per hour and one open writer per task.
    """
    if partition_overwrite not in ("static", "dynamic"):
        raise ValueError("partition_overwrite must be 'static' or 'dynamic'")
    (
        report.repartition("datehour")
        .sortWithinPartitions("datehour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", partition_overwrite)
        .partitionBy("datehour")
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a report folder back, ``datehour`` as text from the folder names."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by: str | None = "datehour") -> None:
    """Write a derived table as Parquet, replacing the folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    writer.parquet(path)


def filter_hours(table: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows of ``table`` in the hours of ``hours``, reading only those partitions.

    The distinct hours are listed first: calendar hours, under 9,000 a year.
    """
    listed = [r[0] for r in hours.select("datehour").distinct().collect()]
    return table.where(F.col("datehour").isin(listed))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling function created in this run.

    Only for folders a function made itself (a fresh unique name) and no
    longer needs once its final write has succeeded.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
