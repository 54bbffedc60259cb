"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.lake import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node it reaches.

    Alternates two steps until the edges stop changing: each node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Paths halve
    with each round, so the number of rounds grows with the logarithm of the longest
    path. Each round is written under the shared working folder, which keeps the
    plan short. NULL ends and self-links are ignored.
    """
    edges = staged(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(down.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set: two are equal only for equal sets, up to hash collisions."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
