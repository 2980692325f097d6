"""Connected components of a graph by alternating star steps.

Each round replaces the edges by fewer and shorter ones that keep the components: first every
node sends its larger neighbours to the smallest node it knows, then its smaller ones. The
number of rounds grows with the logarithm of the longest chain, not with its length. A round is
two grouped minimums and two joins; a node with very many neighbours costs one row per neighbour,
never a pair of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over (a, b) edges with a > b."""
    seen = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    moved = seen.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (two columns of comparable ids) with their component's smallest id.

    Returns (node, component) for every node with an edge to another node. NULL ends and edges
    from a node to itself link nothing. Each round is written with ``checkpoint()``, so a lost
    executor repeats one round at most.
    """
    shared_root(edges.sparkSession)
    first, second = edges.columns
    a, b = F.col(first), F.col(second)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _star(_star(edges, both_ways=True), both_ways=False).checkpoint()
        # Settled edges are stars around the smallest nodes; a further round changes nothing.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
