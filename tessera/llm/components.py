"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link in ``links(a, b)``; a component is named by its
    smallest node.

    Every round points each node's larger neighbours at its smallest one, then the node itself and its smaller
    neighbours. Links only ever move towards smaller nodes, long chains halve each round, and no list of
    neighbours is ever held together. Rounds end when every node points straight at its component. Links with a
    null end and links from a node to itself say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).checkpoint()
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.distinct().checkpoint()
        least = moved.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        joined = moved.join(least, "a")
        turned = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        turned = turned.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        if turned.join(turned.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return turned.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                turned.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = turned
