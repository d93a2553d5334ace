"""Connected components of an edge table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is the
    smallest node that it reaches.

    Alternating star contraction: each round hangs the larger neighbours of a
    node, then its smaller ones, on the smallest neighbour, until every edge
    leads straight to a root. Rounds grow with the logarithm of the longest
    chain. Each round is stored, so a lost executor costs one round at most.
    Self-loops and repeated edges change nothing; no edges give no rows.
    """
    edges = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not _is_star_forest(edges):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = cut_lineage(
            hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
            .union(lowest).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    roots = edges.select(F.col("b").alias("a"), F.lit(1).alias("as_root"), F.lit(0).alias("as_leaf"))
    leaves = edges.select("a", F.lit(0).alias("as_root"), F.lit(1).alias("as_leaf"))
    return (roots.union(leaves).groupBy("a").agg(F.max("as_root").alias("r"), F.sum("as_leaf").alias("n"))
            .where("r + n > 1").isEmpty())
