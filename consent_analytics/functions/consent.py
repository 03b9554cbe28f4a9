"""Consent token decoding.

The token is JSON text. Spark's JSON parser accepts single-quoted strings,
ignores text after the first complete value and matches keys exactly, which
is the reading the reports need. Each list is decoded with its own narrow
schema, so a wrongly typed sibling member can never null a list, whatever
the session's partial-results setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = T.ArrayType(T.StringType())
_LIST_PATHS = {
    "purposes_enabled": ("purposes", "enabled"),
    "purposes_disabled": ("purposes", "disabled"),
    "vendors_enabled": ("vendors", "enabled"),
    "vendors_disabled": ("vendors", "disabled"),
}
# Parsed as an array of objects, an object gives one element, any other
# non-array value gives null.
_OBJECTS = T.ArrayType(T.StructType([T.StructField("_", T.StringType())]))


def _as_column(token: Column | str) -> Column:
    return F.col(token) if isinstance(token, str) else token


def token_list(token: Column | str, name: str) -> Column:
    """One list of the token (``purposes_enabled`` etc.): array of text, or null.

    Null when the token is not an object, the path is missing or the value
    there is not an array. Elements keep their order; numbers become their
    text and null elements stay.
    """
    outer, inner = _LIST_PATHS[name]
    schema = T.StructType(
        [T.StructField(outer, T.StructType([T.StructField(inner, _LIST)]))]
    )
    return F.from_json(_as_column(token), schema).getField(outer).getField(inner)


def decode_token(token: Column | str, names: list[str] | None = None) -> Column:
    """Struct of the requested token lists, all four by default."""
    names = list(_LIST_PATHS) if names is None else names
    return F.struct(*[token_list(token, n).alias(n) for n in names])


def token_is_object(token: Column | str) -> Column:
    """True when the token parses as a JSON object, false otherwise (null text included).

    Text after the first complete value is ignored, as in decoding.
    """
    t = _as_column(token)
    parses = F.from_json(t, _OBJECTS).isNotNull()
    return F.coalesce(parses & t.rlike(r"^\s*\{"), F.lit(False))


def consent_flag(token: Column | str) -> Column:
    """1 when the token enables at least one purpose, else 0; never null."""
    enabled = token_list(token, "purposes_enabled")
    return F.when(F.size(enabled) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
