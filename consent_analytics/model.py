"""Schemas and the default event vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)

# One delivered event line, as the collector writes it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("user", USER_SCHEMA),
        T.StructField("datehour", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Top-level fields an event needs to be counted; nulls inside ``user`` are allowed.
REQUIRED_COLUMNS = ["id", "datetime", "type", "domain", "user", "datehour"]

_LIST = T.ArrayType(T.StringType())
_LISTS = T.StructType([T.StructField("enabled", _LIST), T.StructField("disabled", _LIST)])

# The consent token held as JSON text in ``user.token``.
TOKEN_SCHEMA = T.StructType([T.StructField("vendors", _LISTS), T.StructField("purposes", _LISTS)])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("datehour", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_country", T.StringType()),
        T.StructField("user_consent", T.IntegerType(), nullable=False),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Report metric stem -> the exact ``type`` value it counts, in report column order.
VOCABULARY: dict[str, str] = {
    "pageviews": "pageview",
    "consents_asked": "consent.asked",
    "consents_given": "consent.given",
}

PAGEVIEW = VOCABULARY["pageviews"]

# The hourly report key.
REPORT_KEY = ["datehour", "domain", "country"]

COUNT_COLUMNS = list(VOCABULARY)
CONSENTED_COUNT_COLUMNS = [f"{m}_with_consent" for m in VOCABULARY]
REPORT_COLUMNS = REPORT_KEY + COUNT_COLUMNS + CONSENTED_COUNT_COLUMNS + ["avg_pageviews_per_user"]

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_KEY]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS + CONSENTED_COUNT_COLUMNS]
    + [T.StructField("avg_pageviews_per_user", T.DoubleType(), nullable=False)]
)
