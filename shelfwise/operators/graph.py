"""Connected components of a large graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialise


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node on an edge; the component is named by
    its smallest node. Nodes may be of any orderable type; edges with a null
    end and loops link nothing.

    Alternates large-star and small-star steps: a node's neighbours are
    re-linked to the smallest of them until every component is a star. The
    number of rounds grows with the logarithm of the longest path, not with
    its length. Each round is a few aggregates and joins over the edges and is
    written to the session's shared folder, so a lost executor repeats one
    round at most and no component is ever gathered in one place.
    """
    pairs = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    pairs = pairs.where(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("hi") > F.col("lo")))
    pairs = materialise(pairs.select("hi", "lo").distinct(), "components")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct()
            )
        seen = state
        pairs = materialise(_small_star(_large_star(pairs)), "components")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return linked.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = pairs.join(smallest, "hi").where(F.col("lo") > F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(smallest.select("hi", F.col("m").alias("lo"))).distinct()
