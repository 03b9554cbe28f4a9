"""Back-fills, erasures, visitor data, site ranks, visitor summaries and visits kept up to date."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import duckdb
import numpy as np

from consent_analytics.operators import cleaning, graph
from consent_analytics.plans import estimates, journeys
from consent_analytics.runtime import read_raw_events
from tests.helpers import  duckdb_rows


def _solved(nodes, moves, follow=0.85):
    """The walk's shares by solving its linear equations."""
    place = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for source, target, count in moves:
        step[place[target], place[source]] = count
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / len(nodes))
    shares = np.linalg.solve(np.eye(len(nodes)) - follow * step, np.full(len(nodes), (1 - follow) / len(nodes)))
    return dict(zip(nodes, shares))


def test_site_ranks_solve_the_walk(spark, odd_dir):
    rows = {r["domain"]: r for r in journeys.site_rank_by_moves(spark, odd_dir).collect()}
    moves = list(duckdb_rows(odd_dir, journeys.SITE_MOVES_SQL))
    expected = _solved(sorted(rows), moves)
    assert max(abs(rows[d]["rank"] - share) for d, share in expected.items()) < 1e-9
    assert {d: r["moves_in"] for d, r in rows.items() if r["moves_in"]} == dict(sum((Counter({t: n}) for _, t, n in moves), Counter()))
    assert {d: r["moves_out"] for d, r in rows.items() if r["moves_out"]} == dict(sum((Counter({s: n}) for s, _, n in moves), Counter()))


def test_walk_over_nodes_without_moves(spark):
    moves = spark.createDataFrame([("a", "b", 3), ("c", "b", 1)], "source string, target string, moves long")
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    shares = {r["node"]: r["rank"] for r in graph.walk_shares(nodes, moves).collect()}
    expected = _solved(list("abcd"), [("a", "b", 3), ("c", "b", 1)])
    assert all(abs(shares[n] - expected[n]) < 1e-9 for n in "abcd")
    assert graph.walk_shares(nodes.limit(0), moves.limit(0)).count() == 0


def test_reach_is_close_to_exact_counts(spark, sf001):
    clean = cleaning.clean_events(read_raw_events(spark, sf001)).toPandas()
    con = duckdb.connect()
    con.register("clean", clean)
    exact = con.execute("""
      WITH hours AS (SELECT DISTINCT domain, datehour, strptime(datehour, '%Y-%m-%d-%H') AS h FROM clean),
      seen AS (SELECT DISTINCT domain, user_id, strptime(datehour, '%Y-%m-%d-%H') AS h FROM clean)
      SELECT a.domain, a.datehour, count(DISTINCT b.user_id) FILTER (WHERE b.h > a.h - INTERVAL 24 HOUR), count(DISTINCT b.user_id)
      FROM hours a JOIN seen b ON b.domain = a.domain AND b.h <= a.h GROUP BY ALL""").fetchall()
    found = {(r[0], r[1]): r[2:] for r in estimates.visitor_reach_by_period(spark, sf001).collect()}
    assert len(found) == len(exact)
    for domain, hour, *counts in exact:
        for count, estimate in zip(counts, found[domain, hour]):
            assert abs(count - estimate) <= (2 if count < 40 else 0.05 * count)
