"""Block and allow decisions for addresses and all their aliases.

Rules name a host and the beginning of a path; the longest rule that fits an
address decides it. Addresses that redirect to each other, name each other as
canonical, or differ only in what does not change the page (scheme, ``www.`` or
``m.``, fragment, tracking parameters, closing slash) are the same page. They form
connected components, and a decision on one address holds for the aliases that no
rule fits. An explicit allow goes first: it is never overruled by a blocked alias,
and aliases of an allowed and a blocked address are allowed.
"""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consent_analytics.operators.graph import connected_components
from consent_analytics.runtime import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = "(utm_[^=&]*|ref|fbclid|gclid)=[^&]*"
CANONICAL = r"""(?is)<link\b[^>]*\brel=["']?canonical["']?[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh["']?[^>]*>"""


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the path, in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From after the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_form(url: Column) -> Column:
    """The address without what does not change the page; null for null."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(^|&){TRACKING}", ""), "^&", "")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/|/index\.html?|\.html?)$", "")
    plain = F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.isNull(), None).when(url.contains("://"), plain).otherwise(url)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links that pages declare: ``address`` and ``target``.

    Relative targets are resolved against the page's own address.
    """

    def resolve(address, target):
        try:
            return urljoin(address, target)
        except ValueError:
            return target

    page = F.col(f"`{html}`")
    canonical = F.regexp_extract(F.regexp_extract(page, CANONICAL, 0), r"""(?i)href=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(page, REFRESH, 0), r"""(?i)url=["']?([^"'\s>]+)""", 1)
    declared = pages.select(
        F.col(f"`{url}`").alias("address"), F.explode(F.array(canonical, refresh)).alias("target")
    ).where("target != ''")
    return declared.select("address", F.udf(resolve, "string")("address", "target").alias("target")).where(
        F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    )


def rule_decisions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each distinct host and path that a rule fits.

    ``rules`` has ``rule``, a host and the beginning of a path, and ``verdict``,
    ``allow`` or ``block``. Rules of equal length that both fit are settled for allow.
    """
    split = rules.dropna().select(
        F.regexp_extract("rule", "^[^/]*", 0).alias("suffix"), F.regexp_extract("rule", "(?s)/.*$", 0).alias("prefix"),
        "rule", "verdict",
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = (
        addresses.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .join(split, "suffix")
        .where(F.col("path").startswith(F.col("prefix")))
    )
    choice = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(choice).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judged(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` are pairs of addresses of the same page, which need not be in ``pages``
    for the rules to hold for them. ``rule`` is the rule that
    fits the address itself, else null. Addresses that neither a rule nor an alias
    decides are allowed, as are null ones. Columns of these names are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    address = F.col(f"`{url}`")
    parts = pages.select(
        F.struct(kept).alias("row"), host_of(address).alias("host"), path_of(address).alias("path"),
        canonical_form(address).alias("page"),
    )
    links = stored(links, "url-links")
    first, second = links.columns[:2]
    end = F.col("end")
    ends = links.select(F.explode(F.array(F.col(f"`{first}`"), F.col(f"`{second}`"))).alias("end")).select(
        host_of(end).alias("host"), path_of(end).alias("path"), canonical_form(end).alias("page")
    )
    addresses = parts.select("host", "path", "page").union(ends).distinct()
    decisions = stored(rule_decisions(addresses, rules), "url-rules")
    components = connected_components(
        links.select(canonical_form(F.col(f"`{first}`")), canonical_form(F.col(f"`{second}`")))
    )
    known = addresses.join(decisions, ["host", "path"]).select("page", "verdict")
    group = F.coalesce("component", "page").alias("group")
    groups = (
        known.join(components, known["page"] == components["node"], "left")
        .groupBy(group)
        .agg(F.min("verdict").alias("alias_verdict"))
    )
    return (
        parts.join(decisions, ["host", "path"], "left")
        .join(components, F.col("page") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "page"))
        .join(groups, "group", "left")
        .select("row.*", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    )
