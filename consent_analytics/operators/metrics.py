"""Consent metrics per hour, site and country.

The default report is one plan with two stacked aggregates and no join:
clean events are first counted per group and visitor, then those counts
are summed per group; the visitor rows also give the average. Both
aggregates combine map-side, so a heavy site or visitor is reduced before
each shuffle. ``combine_metrics`` joins separately built metric sets the
way a full outer join does, for callers who want null keys kept apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consent_analytics.functions.rounding import half_up_ratio
from consent_analytics.model import PAGEVIEW, REPORT_COLUMNS, REPORT_KEY, VOCABULARY

CONSENT_SUFFIX = "_with_consent"


def _group_columns(time_column: str, time_name: str) -> list[Column]:
    return [
        F.col(time_column).alias(time_name),
        F.col("domain"),
        F.col("user_country").alias("country"),
    ]


def _is_type(wire_value: str) -> Column:
    return F.col("event_type") == F.lit(wire_value)


def _consented() -> Column:
    return F.col("user_consent") == 1


def count_by_type(
    clean: DataFrame,
    vocabulary: Mapping[str, str] = VOCABULARY,
    with_consent: bool = False,
    time_column: str = "datehour",
    time_name: str = "datehour",
) -> DataFrame:
    """One count column per metric, in vocabulary order, per (hour, domain, country).

    Types match exactly. Every group of the input appears, with zeros when it
    holds only other types. With ``with_consent`` only consented events count,
    columns get the ``_with_consent`` suffix and groups without a consented
    event are absent.
    """
    events = clean.where(_consented()) if with_consent else clean
    suffix = CONSENT_SUFFIX if with_consent else ""
    counts = [F.count_if(_is_type(v)).alias(f"{m}{suffix}") for m, v in vocabulary.items()]
    return events.groupBy(*_group_columns(time_column, time_name)).agg(*counts)


def pageviews_per_user(
    clean: DataFrame,
    pageview: str = PAGEVIEW,
    time_column: str = "datehour",
    time_name: str = "datehour",
) -> DataFrame:
    """Pageviews per (hour, domain, country, user_id); null user ids are one visitor."""
    return (
        clean.where(_is_type(pageview))
        .groupBy(*_group_columns(time_column, time_name), F.col("user_id"))
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )


def mean_views_per_user(
    per_user: DataFrame, key: list[str] | None = None, digits: int = 2
) -> DataFrame:
    """Average of ``pageviews`` over visitor rows per group, rounded half up."""
    key = REPORT_KEY if key is None else key
    return per_user.groupBy(*key).agg(
        half_up_ratio(F.sum("pageviews"), F.count(F.lit(1)), digits).alias("avg_pageviews_per_user")
    )


def avg_pageviews_per_user(clean: DataFrame, pageview: str = PAGEVIEW) -> DataFrame:
    """Average pageviews per visitor for each group with pageviews."""
    return mean_views_per_user(pageviews_per_user(clean, pageview))


def consent_report(
    clean: DataFrame,
    vocabulary: Mapping[str, str] = VOCABULARY,
    time_column: str = "datehour",
    time_name: str = "datehour",
    pageview: str = PAGEVIEW,
    keep_counts: bool = False,
) -> DataFrame:
    """The seven consent metrics per (time, domain, country) in one pass.

    Counts are taken per group and visitor, then summed per group. The
    average divides the group's pageviews by its visitors with a pageview
    (null ids being one visitor), rounded half up; 0.0 without pageviews.
    A null country is one group.
    """
    group = _group_columns(time_column, time_name)
    key = [time_name, "domain", "country"]
    metrics = list(vocabulary)
    per_visitor = clean.groupBy(*group, F.col("user_id")).agg(
        *[F.count_if(_is_type(v)).alias(m) for m, v in vocabulary.items()],
        *[
            F.count_if(_is_type(v) & _consented()).alias(f"{m}{CONSENT_SUFFIX}")
            for m, v in vocabulary.items()
        ],
        F.count_if(_is_type(pageview)).alias("_views"),
        F.count_if(_consented()).alias("_consented"),
    )
    totals = per_visitor.groupBy(*key).agg(
        *[F.sum(m).alias(m) for m in metrics],
        *[F.sum(f"{m}{CONSENT_SUFFIX}").alias(f"{m}{CONSENT_SUFFIX}") for m in metrics],
        F.sum("_views").alias("_views"),
        F.count_if(F.col("_views") > 0).alias("_viewers"),
        F.sum("_consented").alias("_consented"),
    )
    average = F.coalesce(half_up_ratio(F.col("_views"), F.col("_viewers")), F.lit(0.0))
    extra = ["_views", "_consented"] if keep_counts else []
    return totals.select(
        *key,
        *metrics,
        *[f"{m}{CONSENT_SUFFIX}" for m in metrics],
        average.alias("avg_pageviews_per_user"),
        *extra,
    )


def hourly_report(clean: DataFrame, vocabulary: Mapping[str, str] = VOCABULARY) -> DataFrame:
    """The hourly consent report: seven metrics per (datehour, domain, country)."""
    return consent_report(clean, vocabulary).select(*_report_columns(vocabulary))


def hourly_report_split(clean: DataFrame, vocabulary: Mapping[str, str] = VOCABULARY) -> DataFrame:
    """The hourly report with null countries split the way a full outer join splits them.

    Groups with a country are the default report's rows. A group with a null
    country gives up to three rows, zero in every metric not named: the
    counts (always), the consented counts (when the group has a consented
    event of any type) and the average (when it has a pageview). Built from
    the one-pass report, so no join is needed; ``hourly_report_by_join``
    gives the same rows through ``combine_metrics``.
    """
    metrics = list(vocabulary)
    consented = [f"{m}{CONSENT_SUFFIX}" for m in metrics]
    report = consent_report(clean, vocabulary, keep_counts=True)
    zero = F.lit(0).cast("long")

    def part(counts: bool, consent: bool, average: bool, present) -> Column:
        return F.struct(
            present.alias("present"),
            *[(F.col(m) if counts else zero).alias(m) for m in metrics],
            *[(F.col(m) if consent else zero).alias(m) for m in consented],
            (F.col("avg_pageviews_per_user") if average else F.lit(0.0)).alias("avg_pageviews_per_user"),
        )

    parts = F.when(
        F.col("country").isNull(),
        F.array(
            part(True, False, False, F.lit(True)),
            part(False, True, False, F.col("_consented") > 0),
            part(False, False, True, F.col("_views") > 0),
        ),
    ).otherwise(F.array(part(True, True, True, F.lit(True))))
    rows = report.select(*REPORT_KEY, F.explode(parts).alias("p")).where(F.col("p.present"))
    return rows.select(*REPORT_KEY, *[F.col("p").getField(c).alias(c) for c in _report_columns(vocabulary)[3:]])


def _report_columns(vocabulary: Mapping[str, str]) -> list[str]:
    if list(vocabulary) == list(VOCABULARY):
        return REPORT_COLUMNS
    metrics = list(vocabulary)
    return REPORT_KEY + metrics + [f"{m}{CONSENT_SUFFIX}" for m in metrics] + ["avg_pageviews_per_user"]


def combine_metrics(
    metric_sets: list[DataFrame], key: list[str] | None = None, null_keys: str = "match"
) -> DataFrame:
    """Full outer join of metric sets on the report key, missing metrics set to 0.

    ``null_keys="match"`` joins null key values null-safely, so each group is
    one row. ``null_keys="split"`` uses plain equality, where null never
    matches: a group with a null key value gives one partial row per set it
    appears in.
    """
    if null_keys not in ("match", "split"):
        raise ValueError("null_keys must be 'match' or 'split'")
    key = REPORT_KEY if key is None else key

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if null_keys == "split":
            return left.join(right, on=key, how="full")
        lk = left.select(*[F.col(k).alias(f"_l_{k}") for k in key], *[c for c in left.columns if c not in key])
        rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], *[c for c in right.columns if c not in key])
        cond = reduce(lambda a, b: a & b, [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in key])
        joined = lk.join(rk, on=cond, how="full")
        merged = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in key]
        rest = [c for c in joined.columns if not c.startswith(("_l_", "_r_"))]
        return joined.select(*merged, *rest)

    combined = reduce(join, metric_sets)
    metrics = [c for c in combined.columns if c not in key]
    filled = [
        F.coalesce(F.col(c), F.lit(0.0) if dict(combined.dtypes)[c] == "double" else F.lit(0)).alias(c)
        for c in metrics
    ]
    return combined.select(*key, *filled)


def hourly_report_by_join(
    clean: DataFrame, vocabulary: Mapping[str, str] = VOCABULARY, null_keys: str = "match"
) -> DataFrame:
    """The hourly report built as three metric sets combined by ``combine_metrics``.

    With ``null_keys="split"`` a group with a null country gives up to three
    rows: the counts, the consented counts, and the average.
    """
    sets = [
        count_by_type(clean, vocabulary),
        count_by_type(clean, vocabulary, with_consent=True),
        avg_pageviews_per_user(clean),
    ]
    return combine_metrics(sets, null_keys=null_keys).select(*_report_columns(vocabulary))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two reports that differ: ``status`` (added, removed or changed) and both reports' figures.

    The figures of a report that lacks the group are 0. A null country is one group. Both
    reports go through one grouping, so no join has to match null keys.
    """
    group = REPORT_KEY
    figures = [c for c in old.columns if c not in group]
    row = F.struct(*figures)
    both = old.select(*group, row.alias("_old"), F.lit(None).alias("_new")).unionByName(
        new.select(*group, F.lit(None).alias("_old"), row.alias("_new"))
    )
    matched = both.groupBy(*group).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    status = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return matched.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *group,
        status.alias("status"),
        *[F.coalesce(F.col(f"_{side}")[c], F.lit(0)).alias(f"{side}_{c}") for side in ("old", "new") for c in figures],
    )
