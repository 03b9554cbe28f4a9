"""JSON event lines to raw event rows.

Every line is parsed by Spark's JSON reader as an array of events, which
gives one element for an object line, one per element for a top-level array
and null for anything else. Rules:

* a blank line (empty or white space only) gives no row;
* a line that is not a JSON object or an array of objects gives one row,
  null except ``datehour`` (kept until validation drops it);
* keys are case-sensitive, unknown keys are ignored, numbers in text fields
  become their text, a field of the wrong kind is null on its own;
* ``datehour`` always comes from the folder, whatever the line says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.model import RAW_COLUMNS, RAW_SCHEMA
from consent_analytics.sources.paths import hour_of, is_hour_file, is_json_file, partition_of

_EVENT = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "datehour"])
_EVENTS = T.ArrayType(_EVENT)
_BLANK = r"^\s*$"
_USER = _EVENT["user"].dataType
# The same fields as variants, which tell an object or array from text that looks like one.
_TEXT_FIELDS = [f.name for f in _EVENT.fields if f.name != "user"]
_KINDS = T.ArrayType(T.StructType([
    *[T.StructField(name, T.VariantType()) for name in _TEXT_FIELDS],
    T.StructField("user", T.StructType([T.StructField(f.name, T.VariantType()) for f in _USER.fields])),
]))
_NESTED = rf"""["']({"|".join([*_TEXT_FIELDS, *_USER.names])})["']\s*:\s*[\[{{]"""


def is_blank(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.coalesce(c.rlike(_BLANK), F.lit(True))


def parsed_events(line: Column | str) -> Column:
    """The line as an array of events; null when it is not an object or array of objects."""
    c = F.col(line) if isinstance(line, str) else line
    events = F.from_json(c, _EVENTS)
    # The text type takes objects and arrays as their JSON text, so lines that may hold some are looked at again.
    return F.when(c.rlike(_NESTED), _without_nested(events, F.from_json(c, _KINDS))).otherwise(events)


def _kind(value: Column) -> Column:
    """The JSON kind of a variant: string, number, boolean, object, array or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number")
    )


def _without_nested(events: Column, kinds: Column) -> Column:
    """``events`` with null in place of each text field that holds an object or array."""

    def text(event: Column, kind: Column, name: str) -> Column:
        nested = F.coalesce(_kind(kind[name]).isin("object", "array"), F.lit(False))
        return F.when(~nested, event[name]).alias(name)

    def cleaned(event: Column, kind: Column) -> Column:
        user = F.struct(*[text(event["user"], kind["user"], name) for name in _USER.names])
        texts = {name: text(event, kind, name) for name in _TEXT_FIELDS}
        texts["user"] = F.when(event["user"].isNotNull(), user).alias("user")
        return F.when(event.isNotNull(), F.struct(*[texts[f.name] for f in _EVENT.fields]))

    return F.zip_with(events, kinds, cleaned)


def parse_lines(lines: DataFrame, datehour: Column, keep: list[str] | None = None) -> DataFrame:
    """Parse a ``line`` column into raw event rows, one per event.

    ``datehour`` gives each line's hour. ``keep`` columns are carried along,
    followed by ``element`` (position in a top-level array, else 0) and the
    raw columns.
    """
    keep = keep or []
    events = parsed_events("line")
    # A malformed line becomes one event with every field null.
    elements = F.coalesce(events, F.array(F.lit(None).cast(_EVENT)))
    exploded = lines.where(~is_blank("line")).select(
        *keep, datehour.alias("_datehour"), F.posexplode(elements).alias("element", "_e")
    )
    return exploded.select(
        *keep,
        F.col("element").cast("int").alias("element"),
        *[F.col("_e").getField(f.name).alias(f.name) for f in _EVENT.fields],
        F.col("_datehour").alias("datehour"),
    )


def parse_event_lines(event_lines: DataFrame) -> DataFrame:
    """Delivered lines (file_path, line_no, line) of accepted files to raw rows.

    Accepted files are ``*.json`` directly inside a ``datehour=<value>`` folder.
    """
    accepted = event_lines.where(is_hour_file("file_path"))
    return parse_lines(accepted, hour_of("file_path"), keep=["file_path", "line_no"])


def raw_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows restricted to the raw event columns."""
    return parsed.select(*RAW_COLUMNS)


def line_stats(lines: DataFrame, group: list[Column]) -> DataFrame:
    """Per group: lines, blank lines, malformed lines and parsed rows."""
    # A column of its own, so that a line is parsed once and not for each count.
    parsed = lines.select(*group, is_blank("line").alias("_blank"), F.array_size(parsed_events("line")).alias("_events"))
    malformed = ~F.col("_blank") & F.col("_events").isNull()
    return parsed.groupBy(*parsed.columns[: len(group)]).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if(malformed).alias("malformed_lines"),
        F.sum(F.when(F.col("_blank"), 0).otherwise(F.coalesce("_events", F.lit(1)))).cast("long").alias("rows"),
    )


def malformed_counts(event_lines: DataFrame) -> DataFrame:
    """Per hour folder of accepted files: lines, blank, malformed and parsed rows."""
    accepted = event_lines.where(is_hour_file("file_path"))
    return line_stats(accepted, [hour_of("file_path").alias("datehour")])


def file_inventory(event_lines: DataFrame) -> DataFrame:
    """Per delivered file: hour, whether a load reads it, line counts and arrival time."""
    stats = event_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank("line")).alias("blank_lines"),
        F.count_if(~is_blank("line") & parsed_events("line").isNull()).alias("malformed_lines"),
        F.sum(
            F.when(is_blank("line"), 0).when(parsed_events("line").isNull(), 1).otherwise(F.size(parsed_events("line")))
        ).cast("long").alias("rows"),
        F.min("arrived_at").alias("arrived_at"),
    )
    part = partition_of("file_path")
    return stats.select(
        "file_path",
        hour_of("file_path").alias("datehour"),
        (part["valid"] & is_json_file("file_path")).alias("accepted"),
        "lines",
        "blank_lines",
        "malformed_lines",
        "rows",
        "arrived_at",
    )


def path_partitions(event_lines: DataFrame) -> DataFrame:
    """Per distinct file path: folder, partition name and value, validity, and .json name."""
    paths = event_lines.select("file_path").distinct()
    part = partition_of("file_path")
    return paths.select(
        "file_path",
        part["folder"].alias("folder"),
        part["partition_name"].alias("partition_name"),
        part["partition_value"].alias("partition_value"),
        part["valid"].alias("valid"),
        is_json_file("file_path").alias("is_json"),
    )


def field_inventory(event_lines: DataFrame) -> DataFrame:
    """Every field that delivered objects hold, with its kinds of value, counts and hours.

    Reads accepted files. Objects are lines that are one and elements of lines that are arrays of objects. The
    fields of a ``user`` object are listed with ``in_user``. ``in_schema`` tells
    whether a load reads the field.
    """
    spark = event_lines.sparkSession
    lines = event_lines.where(is_hour_file("file_path") & parsed_events("line").isNotNull())
    found = F.coalesce(F.from_json("line", "array<variant>"), F.array(F.from_json("line", "variant")))
    objects = lines.select(hour_of("file_path").alias("datehour"), F.explode(found).alias("_object"))

    def fields(rows: DataFrame, column: str) -> DataFrame:
        return rows.lateralJoin(spark.tvf.variant_explode(F.col(column).outer())).select(
            "datehour", F.col("key").alias("field"), F.col("value").alias("_value")
        )

    top = fields(objects, "_object")
    users = top.where((F.col("field") == "user") & (_kind(F.col("_value")) == "object")).withColumnRenamed("_value", "_user")
    both = top.withColumn("in_user", F.lit(False)).union(fields(users.drop("field"), "_user").withColumn("in_user", F.lit(True)))
    known = F.when(F.col("in_user"), F.col("field").isin(_USER.names)).otherwise(F.col("field").isin(_EVENT.names))
    return both.groupBy("in_user", "field", _kind(F.col("_value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("objects"), F.min("datehour").alias("first_datehour"), F.max("datehour").alias("last_datehour")
    ).withColumn("in_schema", known)


def relative_file_path(full_path: Column, root: str) -> Column:
    """A listed file's path from the landing folder's own name on, like ``landing/<hour>/<file>``."""
    name = root.rstrip("/").rsplit("/", 1)[-1]
    return F.concat(F.lit(name + "/"), F.substring_index(full_path, "/" + name + "/", -1))


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of every file under a landing folder: file_path and line.

    Files are listed recursively without partition discovery, so folders not
    of the form ``name=value`` do not break the read; the path decides later
    which files a load takes.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root.rstrip("/"))
    path = relative_file_path(F.col("_metadata.file_path"), root)
    return lines.select(path.alias("file_path"), F.col("value").alias("line"))


def read_event_folders(spark: SparkSession, root: str) -> DataFrame:
    """Raw events from ``<root>/datehour=<hour>/*.json``, one event per line (or per array element).

    Spark's JSON reader with the fixed schema: ``datehour`` comes from the
    folder through partition discovery, malformed lines become rows null
    except ``datehour`` (permissive mode). Other files and folders under
    ``root`` are left alone.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .option("basePath", root.rstrip("/"))
        .json(f"{root.rstrip('/')}/datehour=*")
        .select(*RAW_COLUMNS)
    )
