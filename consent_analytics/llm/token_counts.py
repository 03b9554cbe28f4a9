"""How many tokens a corpus has, for every context limit, from one histogram.

Documents are counted by their exact encoded length. Sums over the histogram from
a length upwards then answer how many documents a context limit cuts, how many
tokens are left after cutting and which length a share of the documents reaches,
without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consent_analytics.runtime import stored

SPAN = 1024


def length_histogram(docs: DataFrame, n_tokens: str | Column) -> DataFrame:
    """``n_tokens`` and ``documents``, the number of documents of exactly that length."""
    length = F.col(f"`{n_tokens}`") if isinstance(n_tokens, str) else n_tokens
    return docs.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For each length as context limit, what lies below, at and above it.

    ``longer_documents`` and ``longer_tokens`` are the documents over the limit and
    their tokens; ``kept_tokens`` is what remains if they are cut at the limit;
    ``share_within`` is the share of documents that fit, so the least limit with a
    share of at least q is the q-quantile of the lengths. An empty histogram has no
    limits. Lengths are summed up by spans first, so that no task needs them all.
    """
    histogram = stored(histogram, "token-counts")
    rows = histogram.withColumns({"span": F.expr(f"n_tokens div {SPAN}"), "tokens": F.col("n_tokens") * F.col("documents")})
    spans = rows.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum("tokens").alias("span_tokens"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_documents").over(above), F.lit(0)).alias("above_documents"),
        F.coalesce(F.sum("span_tokens").over(above), F.lit(0)).alias("above_tokens"),
        F.sum("span_documents").over(every).alias("all_documents"),
        F.sum("span_tokens").over(every).alias("all_tokens"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    documents = F.col("above_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens = F.col("above_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (
        rows.join(spans, "span")
        .withColumns({"longer_documents": documents, "longer_tokens": tokens})
        .select(
            "n_tokens", "documents", "longer_documents", "longer_tokens",
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("kept_tokens"),
            "all_documents", "all_tokens",
            (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within"),
        )
    )


def kept_tokens(totals: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit`` and ``kept_tokens`` for any limits, also lengths that no document has."""
    wanted = F.explode(F.array([F.lit(limit).cast("long") for limit in limits])).alias("context_limit")
    kept = F.when(F.col("n_tokens") <= F.col("context_limit"), F.col("n_tokens")).otherwise(F.col("context_limit"))
    return (
        totals.select(wanted, "n_tokens", "documents")
        .groupBy("context_limit")
        .agg(F.sum(kept * F.col("documents")).alias("kept_tokens"))
    )


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The least length that at least this share of the documents does not exceed."""
    return totals.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]
