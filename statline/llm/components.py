"""Connected components of a large graph, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.words import saved


def _hang(edges: DataFrame) -> DataFrame:
    """Link each of a node's neighbours, and the node, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node can reach.

    ``edges`` has two columns of nodes, ``a`` and ``b``; the result has ``node`` and ``component``.
    Self-links, repeated edges and an empty graph are fine; edges with a null end are left out. Each
    step makes at most as many edges as there were, and the number of steps grows with the logarithm
    of the largest component. No step holds a component in one task.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct()
        hung = _hang(large)
        edges = saved(hung.select("b", "root").union(hung.select("a", "root")).toDF("a", "b").where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
