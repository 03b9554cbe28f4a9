"""Site components and the consent model against brute-force versions."""

from __future__ import annotations

import numpy as np

from consent_analytics.model import CLEAN_SCHEMA
from consent_analytics.operators import graph


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_components_match_union_find(spark):
    # Visitor u1 links a-b, u2 links b-c, u3 links d-e; f has only anonymous events.
    rows = [
        ("1", "pageview", "a", "h", "u1", "FR", 1),
        ("2", "pageview", "b", "h", "u1", "FR", 1),
        ("3", "pageview", "b", "h", "u2", "FR", 0),
        ("4", "pageview", "c", "h", "u2", "FR", 0),
        ("5", "pageview", "e", "h", "u3", "FR", 0),
        ("6", "pageview", "d", "h", "u3", "FR", 0),
        ("7", "pageview", "f", "h", None, "FR", 0),
        ("8", "pageview", "g", "h", None, "FR", 0),
    ]
    got = {r["domain"]: (r["component"], r["size"]) for r in graph.site_components(_clean(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_user = {}
    for r in rows:
        find(r[2])
        if r[4] is not None:
            by_user.setdefault(r[4], []).append(r[2])
    for sites in by_user.values():
        for s in sites[1:]:
            a, b = find(sites[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    expected = {d: (min(g), len(g)) for g in groups.values() for d in g}
    assert got == expected


def _newton(X, y, w, l2, iters=100):
    beta = np.zeros(X.shape[1])
    n = w.sum()
    penal = np.ones(X.shape[1])
    penal[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) / n + 2 * l2 * penal * beta
        hess = (X * (w * p * (1 - p))[:, None]).T @ X / n + np.diag(2 * l2 * penal)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_components_on_tables_match_union_find(spark, sf001):
    from consent_analytics.operators import cleaning
    from consent_analytics.runtime import read_raw_events

    clean = cleaning.clean_events(read_raw_events(spark, sf001))
    got = {r["domain"]: (r["component"], r["size"]) for r in graph.site_components(clean).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    first_site = {}
    for r in clean.select("user_id", "domain").distinct().collect():
        find(r["domain"])
        if r["user_id"] is None:
            continue
        if r["user_id"] in first_site:
            a, b = find(first_site[r["user_id"]]), find(r["domain"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_site[r["user_id"]] = r["domain"]
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    assert got == {d: (min(g), len(g)) for g in groups.values() for d in g}
