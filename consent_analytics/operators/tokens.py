"""Purpose and vendor statistics from decoded consent tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consent_analytics.functions.consent import token_list


def _distinct_items(token_col: str, name: str):
    return F.array_distinct(F.filter(token_list(F.col(token_col), name), lambda x: x.isNotNull()))


def purpose_enablement(clean_with_token: DataFrame) -> DataFrame:
    """Per enabled purpose: clean events listing it (once per event) and distinct visitors."""
    items = clean_with_token.select("user_id", F.explode(_distinct_items("token", "purposes_enabled")).alias("purpose"))
    per_visitor = items.groupBy("purpose", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_visitor.groupBy("purpose").agg(
        F.sum("_n").alias("events"), F.count_if(F.col("user_id").isNotNull()).alias("visitors")
    )


def vendor_enablement(clean_with_token: DataFrame) -> DataFrame:
    """Per vendor: clean events listing it as enabled and as disabled (once per event and list)."""
    enabled = clean_with_token.select(
        F.explode(_distinct_items("token", "vendors_enabled")).alias("vendor"), F.lit(1).alias("_e"), F.lit(0).alias("_d")
    )
    disabled = clean_with_token.select(
        F.explode(_distinct_items("token", "vendors_disabled")).alias("vendor"), F.lit(0).alias("_e"), F.lit(1).alias("_d")
    )
    return enabled.unionByName(disabled).groupBy("vendor").agg(
        F.sum("_e").cast("long").alias("enabled_events"), F.sum("_d").cast("long").alias("disabled_events")
    )


def vendor_visitor_sets(clean_with_token: DataFrame) -> DataFrame:
    """(vendor, user_id) rows of clean events enabling the vendor; user_id may be null.

    Every enabled vendor appears, including vendors seen only on events
    without a visitor id, which then reach no identified visitor.
    """
    return clean_with_token.select(F.explode(_distinct_items("token", "vendors_enabled")).alias("vendor"), "user_id")
