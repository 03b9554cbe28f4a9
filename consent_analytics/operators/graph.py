"""Connected components, clusters of sites linked by shared visitors, and long-run shares of a random walk.

Components use alternating star contraction: every node repeatedly passes its
least neighbour on to its other neighbours, which turns each component into a
star around its least node in a number of rounds that grows with the logarithm
of its size, long chains included. The edges of each round are written to the
shared checkpoint folder, so a lost executor costs at most one round. Their
joins always sort and merge: tables sent to every executor would pass through the
driver, round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consent_analytics.runtime import stored


def _pass_to_larger(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the least node around it."""
    both = edges.union(edges.select("parent", "node"))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        both.join(least.hint("merge"), "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
        .distinct()
    )


def _pass_to_smaller(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (
        edges.join(least.hint("merge"), "node")
        .where(F.col("parent") > F.col("least"))
        .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    )
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node connected to it, where that is another node.

    The first two columns of ``edges`` are the ends of undirected edges; null
    ends, self-loops and repeats are ignored. Nodes that are not listed are the
    least of their component, or have no edge to another node.
    """
    one, two = (F.col(f"`{name}`") for name in edges.columns[:2])
    current = stored(
        edges.where(one != two)
        .select(F.greatest(one, two).alias("node"), F.least(one, two).alias("parent"))
        .distinct(),
        "components",
    )
    seen = None
    while True:
        mark = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
        ).first()
        if mark == seen or not mark[0]:
            return current.select("node", F.col("parent").alias("component"))
        seen = mark
        current = stored(_pass_to_smaller(_pass_to_larger(current)), "components")


def site_components(clean: DataFrame) -> DataFrame:
    """Per domain: ``component`` (least domain connected to it) and its ``size``.

    Events are read once, for the distinct sites of each visitor. Each visitor links its
    least site to its other sites, and the components are found on those distinct site links.
    """
    seen = stored(clean.select("user_id", "domain").distinct(), "visited-sites")
    visits = seen.where(F.col("user_id").isNotNull())
    least = visits.groupBy("user_id").agg(F.min("domain").alias("least"))
    links = visits.join(least, "user_id").where(F.col("domain") != F.col("least"))
    found = connected_components(links.select("domain", "least"))
    labels = (
        seen.select("domain")
        .distinct()
        .join(found, F.col("domain") == F.col("node"), "left")
        .select("domain", F.coalesce("component", "domain").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("domain", "component", "size")


def walk_shares(nodes: DataFrame, moves: DataFrame, follow: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """``nodes`` (node) with ``rank``: the long-run share of steps that a random walk spends there.

    With probability ``follow`` the walk takes one of the node's ``moves`` (source, target, moves),
    each equally likely. Otherwise, and where there are none, it goes to any node. The shares are
    passed along the moves until they change by less than ``tolerance`` in total. Each turn is one join and one
    aggregate over the distinct pairs of nodes, written out so that lineage stays short.
    """
    total = Window.partitionBy("source")
    links = stored(moves.select("source", "target", (F.col("moves") / F.sum("moves").over(total)).alias("_part")), "walk-links")
    size = nodes.count()
    if not size:
        return nodes.withColumn("rank", F.lit(0.0))
    # What a node receives along moves; the rest of the walk's steps spread evenly over all nodes.
    received, arrived, change = stored(nodes.withColumn("_in", F.lit(1.0 / size)), "walk-shares"), 1.0, 1.0
    rank = F.col("_in") * follow + (1 - follow * arrived) / size
    while change > tolerance:
        passed = links.join(received.select(F.col("node").alias("source"), rank.alias("_rank")), "source")
        inflow = passed.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("_part") * F.col("_rank")).alias("_new"))
        turn = received.select("node", F.col("_in").alias("_old")).join(inflow, "node", "left")
        received = stored(turn.select("node", F.coalesce("_new", F.lit(0.0)).alias("_in"), "_old"), "walk-shares")
        arrived, change = received.agg(F.sum("_in"), F.sum(F.abs(F.col("_in") - F.col("_old")))).first()
        rank = F.col("_in") * follow + (1 - follow * arrived) / size
    return received.select("node", rank.alias("rank"))
