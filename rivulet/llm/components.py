"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them or the node itself.

    ``larger`` picks the neighbours above the node; else those below, and the node.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = both.where("b > a") if larger else both
    linked = near.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        linked = linked.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from edges ``a``, ``b``.

    Nodes without edges don't appear. Each round stores its edges, and the number of
    rounds grows with the logarithm of the longest path.
    """
    edges, before = stored(edges.where("a <> b").select("a", "b"), "edges"), None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
