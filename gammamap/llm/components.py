"""Connected components of an edge table, by alternating star contraction.

Each round rewires every node to the smallest node it can see, first towards
larger neighbours and then towards smaller ones, until each component is a star
around its smallest node.  The number of rounds grows with the logarithm of the
longest path, edges never outgrow the input, and each round is written to
shared storage, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gammamap.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    rewired = edges.join(_smallest(edges), "a")
    return rewired.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                          F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (a, b): root is the smallest node reachable.

    Self-links and repeated or reversed edges are allowed; nodes that only
    link to themselves are left out.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges, seen = materialize(_small_star(_large_star(edges)), "edges"), state
