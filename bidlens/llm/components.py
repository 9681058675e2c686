"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b). A component is
    named by its smallest node.

    Every round ties the larger neighbours of each node to its smallest
    neighbour, then the smaller ones (the large-star and small-star steps), until
    every node is tied to its component's smallest node alone. The number of
    rounds grows with the logarithm of the longest path. Only a count reaches the
    driver."""
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while unsettled_nodes(edges):
        edges = saved(small_star(large_star(edges)), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()


def unsettled_nodes(edges: DataFrame) -> int:
    """Number of nodes that are tied to several smaller ones, or to a smaller and
    a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    ties = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return ties.where("smaller > 1 or (smaller = 1 and larger = 1)").count()


def large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    others = edges.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
