"""Deduplication, validation and normalisation of raw events.

Deduplication keeps one row per ``(datehour, id)``. Conflicting copies are
resolved by a fixed order: complete rows first, then ``datetime``, ``type``,
``domain``, ``user.id``, ``user.country``, ``user.token`` ascending with nulls
last (code-point order). It is written as ``min`` of an ordering struct in a
``groupBy``, so Spark combines copies map-side before the shuffle: a hot
key, such as the null id of an hour, never reaches one task as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consent_analytics.functions.consent import consent_flag
from consent_analytics.model import CLEAN_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from consent_analytics.runtime import stored

DEDUP_KEY = ["datehour", "id"]

# Survivor order among copies of one event, after completeness.
SURVIVOR_ORDER = ["datetime", "type", "domain", "user.id", "user.country", "user.token"]


def is_complete(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """True when every required top-level column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])


def survivor_rank(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """Struct whose ascending order is the survivor order (nulls last per field).

    Each value appears once, so the row can be rebuilt from the struct and
    nothing is carried twice through the shuffle.
    """
    fields = [(~is_complete(required)).alias("incomplete")]
    for i, path in enumerate(SURVIVOR_ORDER):
        fields.append(F.col(path).isNull().alias(f"n{i}"))
        fields.append(F.col(path).alias(f"v{i}"))
    # A null user and a user record of nulls tie on every field above.
    fields.append(F.col("user").isNull().alias("no_user"))
    return F.struct(*fields)


def survivor_fields(best: Column) -> dict[str, Column]:
    """The raw columns other than the key, rebuilt from a ``survivor_rank`` struct."""
    user = F.when(
        ~best.getField("no_user"),
        F.struct(
            best.getField("v3").alias("id"),
            best.getField("v4").alias("country"),
            best.getField("v5").alias("token"),
        ),
    )
    return {
        "datetime": best.getField("v0").alias("datetime"),
        "type": best.getField("v1").alias("type"),
        "domain": best.getField("v2").alias("domain"),
        "user": user.alias("user"),
    }


def deduplicate(raw: DataFrame, key: list[str] = DEDUP_KEY) -> DataFrame:
    """One row per ``key`` (arrival hour and event id), keeping the fixed survivor.

    The schema is unchanged. The result is idempotent and independent of
    input order and partitioning.
    """
    columns = raw.columns
    if sorted(columns) != sorted(RAW_COLUMNS) or sorted(key) != sorted(DEDUP_KEY):
        return _deduplicate_any(raw, key)
    best = F.min(survivor_rank()).alias("best")
    rebuilt = survivor_fields(F.col("best"))
    out = raw.groupBy(*key).agg(best)
    return out.select(*[rebuilt.get(c, F.col(c)) for c in columns])


def complete_events(raw: DataFrame) -> DataFrame:
    """The deduplicated events that pass validation; same rows as ``deduplicate``, then ``drop_incomplete``.

    Complete copies come first in the survivor order, so the others can go before. With them go the
    null ids, so a key is one event's copies within an hour. The rows are dealt by key first and sorted
    there: a task that sorted all it reads from a file would need several times the file's size in memory.
    """
    return raw.transform(drop_incomplete).repartition(*DEDUP_KEY).transform(deduplicate)


def _deduplicate_any(raw: DataFrame, key: list[str]) -> DataFrame:
    columns = raw.columns
    best = F.min(F.struct(survivor_rank().alias("rank"), F.struct(*columns).alias("row")))
    return raw.groupBy(*key).agg(best.alias("best")).select(
        *[F.col("best.row").getField(c).alias(c) for c in columns]
    )


def drop_incomplete(raw: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose required top-level columns are all non-null.

    A ``user`` record that exists but holds null fields passes.
    """
    return raw.where(is_complete(required))


def with_consent(raw: DataFrame) -> DataFrame:
    """Append ``user_consent``: 1 when the event's token enables a purpose, else 0."""
    return raw.withColumn("user_consent", consent_flag(F.col("user.token")))


def flatten(raw_with_consent: DataFrame) -> DataFrame:
    """Raw columns to the clean event columns; ``datetime`` and the token are left out."""
    return raw_with_consent.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("domain"),
        F.col("datehour"),
        F.col("user.id").alias("user_id"),
        F.col("user.country").alias("user_country"),
        F.col("user_consent"),
    )


def normalize(raw: DataFrame) -> DataFrame:
    """Raw events to clean event rows: validate, flag consent, flatten. No deduplication."""
    return raw.transform(drop_incomplete).transform(with_consent).transform(flatten)


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicated, validated, consent-flagged events with the clean event columns."""
    return raw.transform(complete_events).transform(with_consent).transform(flatten).select(*CLEAN_COLUMNS)


def without_needless_tokens(table: DataFrame) -> DataFrame:
    """The complete events of a stored table with ``user_consent``; tokens stay only where they choose a survivor.

    That is between copies of an event that agree in all else and differ in their flags. A first pass over the table
    finds them by a hash; where hashes collide, a token more stays.
    """
    alike = F.xxhash64(*DEDUP_KEY, *SURVIVOR_ORDER[:-1]).alias("_alike")
    flagged = table.transform(drop_incomplete).transform(with_consent).select("*", alike)
    flags = flagged.groupBy("_alike").agg(F.min("user_consent").alias("least"), F.max("user_consent").alias("most"))
    disputed = stored(flags.where("least < most").select("_alike", F.lit(True).alias("_disputed")), "disputed-events")
    token = F.when(F.col("_disputed"), F.col("user.token"))
    light = flagged.join(disputed, "_alike", "left").withColumn("user", F.col("user").withField("token", token))
    return light.select(*RAW_COLUMNS, "user_consent")


def flagged_events(table: DataFrame) -> DataFrame:
    """The same events and flags as ``complete_events``, then ``with_consent``, but without tokens.

    For stored tables, since it reads them twice. Tokens make up most of an event, so dealing the rows
    by key without them shuffles far less.
    """
    rows = table.transform(without_needless_tokens).select(*DEDUP_KEY, survivor_rank().alias("rank"), "user_consent")
    best = rows.repartition(*DEDUP_KEY).groupBy(*DEDUP_KEY).agg(F.min(F.struct("rank", "user_consent")).alias("best"))
    fields = survivor_fields(F.col("best.rank"))
    fields["user"] = fields["user"].dropFields("token").alias("user")
    return best.select(*[fields.get(c, F.col(c)) for c in RAW_COLUMNS], "best.user_consent")


def clean_stored_events(table: DataFrame) -> DataFrame:
    """``clean_events`` of a stored table, which is read twice to shuffle less."""
    return table.transform(flagged_events).transform(flatten).select(*CLEAN_COLUMNS)


def clean_events_with_time(raw: DataFrame) -> DataFrame:
    """Clean events that keep ``datetime`` as well, for event-time reports."""
    return raw.transform(complete_events).transform(with_consent).transform(_flatten_with_time)


def clean_stored_events_with_time(table: DataFrame) -> DataFrame:
    """``clean_events_with_time`` of a stored table, which is read twice to shuffle less."""
    return table.transform(flagged_events).transform(_flatten_with_time)


def _flatten_with_time(kept: DataFrame) -> DataFrame:
    return kept.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        "domain",
        "datehour",
        F.col("user.id").alias("user_id"),
        F.col("user.country").alias("user_country"),
        "user_consent",
        "datetime",
    )


def clean_events_with_token(raw: DataFrame) -> DataFrame:
    """Clean events that keep the raw token, for token and vendor reports."""
    kept = raw.transform(complete_events).transform(with_consent)
    return kept.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        "domain",
        "datehour",
        F.col("user.id").alias("user_id"),
        F.col("user.country").alias("user_country"),
        "user_consent",
        F.col("user.token").alias("token"),
    )


def missing_fields(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """Array of the names of null required columns, in schema order."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def quarantine(deduplicated: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows failing validation, with ``missing``: the names of their null required columns."""
    return deduplicated.where(~is_complete(required)).select(
        *RAW_COLUMNS, missing_fields(required).alias("missing")
    )
