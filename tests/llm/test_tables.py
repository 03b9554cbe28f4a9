"""Sharding, token totals, address rules and nearest neighbours against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from consent_analytics.llm import neighbours, sharding, token_counts, url_filter


def test_every_shard_has_the_mixture(spark, tmp_path):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", "old") for i in range(1001)]
    rows += [(None, "big", "old"), (5, "big", "old")]
    docs = spark.createDataFrame(rows, "id long, source string, Shard string")
    sharded = sharding.interleaved_shards(docs, "source", "id", 10)
    found = sharded.collect()
    assert Counter((r["id"], r["source"]) for r in found) == Counter((i, s) for i, s, _ in rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(10)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {100, 101}
    mixture = Counter((r["source"], r["shard"]) for r in found)
    for source in ("big", "small", None):
        counts = [mixture[source, s] for s in range(10)]
        assert max(counts) - min(counts) <= 2
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert sharding.interleaved_shards(docs.limit(0), "source", "id", 10).count() == 0
    few = sharding.interleaved_shards(docs.limit(3), "source", "id", 10).collect()
    assert sorted((r["shard"], r["slot"]) for r in few) == [(0, 0), (1, 0), (2, 0)]


def test_sources_of_one_row_spread_over_all_shards(spark):
    docs = spark.createDataFrame([(i, "big" if i % 2 else f"site{i}") for i in range(2_000)], "id long, source string")
    found = sharding.interleaved_shards(docs, "source", "id", 10).where("source = 'big'").groupBy("shard").count().collect()
    assert len(found) == 10 and all(70 <= r["count"] <= 130 for r in found)


def test_totals_for_every_limit(spark):
    pick = random.Random(1)
    lengths = [pick.choice([0, 1, 5, 900, 5_000, pick.randrange(20_000)]) for _ in range(500)]
    docs = spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n int")
    lengths.append(0)
    totals = token_counts.totals_by_limit(token_counts.length_histogram(docs, "n"))
    for r in totals.collect():
        limit = r["n_tokens"]
        assert r["documents"] == lengths.count(limit) and r["all_tokens"] == sum(lengths)
        assert r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
    kept = {r["context_limit"]: r["kept_tokens"] for r in token_counts.kept_tokens(totals, [3, 4096]).collect()}
    assert kept == {limit: sum(min(n, limit) for n in lengths) for limit in (3, 4096)}
    assert token_counts.length_quantile(totals, 0.5) == sorted(lengths)[250]
    assert token_counts.totals_by_limit(token_counts.length_histogram(docs.limit(0), "n")).count() == 0


def test_aliases_share_decisions(spark):
    rules = spark.createDataFrame(
        [("net/", "block"), ("good.net/en/", "allow"), ("org/x/", "block"), (None, "block")], "rule string, verdict string"
    )
    urls = {
        "http://A.net/1?q#f": ("net/", "block"), "http://good.net/en/1": ("good.net/en/", "allow"),
        "http://net": (None, "allow"), "http://one.test/a": (None, "block"), "https://www.one.test/a/?utm_source=z": (None, "block"),
        "http://two.test/a": (None, "allow"), "http://three.test/a": (None, "allow"), "no address": (None, "allow"),
        None: (None, "allow"), "": (None, "allow"), "http://s.org/x/y": ("org/x/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "id int, url string, Rule string")
    links = spark.createDataFrame(
        [
            ("http://one.test/a", "http://a.net/1?q"), ("http://two.test/a", "http://good.net/en/1"),
            ("http://two.test/a", "http://a.net/2"), (None, "http://a.net/1"), ("http://one.test/a", "http://one.test/a"),
        ],
        "a string, b string",
    )
    rows = url_filter.judged(pages, rules, links).collect()
    assert len(rows) == 2 * len(urls) and {r["url"]: (r["rule"], r["verdict"]) for r in rows} == urls
    assert url_filter.judged(pages.limit(0), rules, links.limit(0)).count() == 0


def test_pages_declare_links(spark):
    html = '<LINK rel="canonical" href="http://b.test/1"><meta http-equiv=refresh content="0; url=http://c.test/">'
    pages = spark.createDataFrame([("http://a.test", html), ("http://d.test", None), (None, "")], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://a.test", "http://b.test/1"), ("http://a.test", "http://c.test/")
    }


def test_relative_links_and_targets_that_are_no_pages(spark):
    html = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame(
        [
            ("http://a.test/b/c", html.format("/x?u=http://y.test")), ("http://b.test/b/c", html.format("../d")),
            ("http://c.test/1", html.format("//bad.test/1")), ("http://d.test/1", html.format("http://bad.test/2")),
            ("http://e.test/1", html.format("mailto:x")), ("http://f.test/1", html.format("/out/1")),
        ],
        "url string, html string",
    )
    links = url_filter.page_links(pages)
    assert {tuple(r) for r in links.collect()} == {
        ("http://a.test/b/c", "http://a.test/x?u=http://y.test"), ("http://b.test/b/c", "http://b.test/d"),
        ("http://c.test/1", "http://bad.test/1"), ("http://d.test/1", "http://bad.test/2"), ("http://f.test/1", "http://f.test/out/1"),
    }
    rules = spark.createDataFrame([("bad.test/", "block"), ("f.test/out/", "block")], "rule string, verdict string")
    blocked = url_filter.judged(pages, rules, links).where("verdict = 'block'").collect()
    assert {r["url"] for r in blocked} == {"http://c.test/1", "http://d.test/1", "http://f.test/1"}


def test_neighbours_reach_nine_in_ten_of_brute_force(spark):
    random_rows = np.random.default_rng(2).normal(size=(1_500, 24))
    vectors = [(i, v.tolist()) for i, v in enumerate(random_rows)] + [(2_000 + i, random_rows[0].tolist()) for i in range(60)]
    odd = [(9_000, None), (9_020, [0.0] * 24), (9_040, [float("nan")] * 24), (9_060, [None] * 24), (9_080, [1.0]), (0, vectors[0][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = matrix @ matrix[ids == query][0]
        best = [i for i in ids[np.lexsort([ids, -score.round(9)])] if i != query][:10]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r["score"] - score[ids == r["vec_id"]][0]) < 1e-9 for r in mine)
        hits, total = hits + len({r["vec_id"] for r in mine} & set(best)), total + 10
    assert hits >= 0.9 * total and all(r["query_id"] < 9_000 for r in found)
    few = neighbours.nearest(rows.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0
