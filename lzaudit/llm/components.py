"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.sources.storage import write_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _to_lowest(pairs: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` (only those above it if ``up``) to the lowest node of its neighbourhood."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = pairs.join(lowest, "a")
    if up:
        linked = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return linked.filter(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """(node, component): every node with an edge, and the lowest node it can reach.

    ``edges`` has long columns ``a`` and ``b``. Each round links neighbourhoods
    to their lowest node, first upwards, then downwards, and writes what is
    left; rounds grow with the logarithm of the longest path. A node may have
    any number of edges: they are aggregated and joined, never gathered.
    """
    edges = write_table(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{work_dir}/edges_0")
    k = 0
    while True:
        k += 1
        up = _to_lowest(_both_ways(edges), up=True)
        edges = write_table(_to_lowest(up, up=False), f"{work_dir}/edges_{k}")
        # Done when every node has one lower neighbour at most, and that one has none itself.
        several = edges.groupBy("a").count().filter("count > 1")
        if several.isEmpty() and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
