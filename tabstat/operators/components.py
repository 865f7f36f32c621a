"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.session import settled


def _stars(edges: DataFrame, centre: str, other: str) -> DataFrame:
    """Edges with the smallest neighbour of their centre as ``low`` (or the centre itself if smaller)."""
    low = edges.groupBy(F.col(centre).alias("_c")).agg(F.min(other).alias("low"))
    return edges.join(low, F.col(centre) == F.col("_c")).select(centre, other, F.least("low", centre).alias("low"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node of an undirected edge table; a component is named by its smallest node.

    Every round points the larger neighbours of each node, then its smaller
    ones, at the smallest node nearby (large star and small star), which
    halves path lengths. It goes on until the edges no longer change, however
    long the chains are. Rounds are joins and minima on (node, node) rows, so
    a node with very many neighbours is pre-aggregated and can be split by
    adaptive skew handling. Self links keep a node in the result; null ends
    are ignored.
    """
    ends = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).dropna()
    now = settled(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = now.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    now = now.where("u > v")
    mark = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _stars(large, "u", "v")
        small = small.select("u", F.col("low").alias("v")).union(small.select(F.col("v").alias("u"), F.col("low").alias("v")))
        now = settled(small.where("u > v").distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    roots = now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
