"""Connected components of a graph of any size by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import checkpointed


def _towards_minimum(edges: DataFrame, own_side: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them and the node itself.

    Edges point from the larger to the smaller id. With ``own_side`` the smaller neighbours are
    linked, otherwise the larger ones. The smallest neighbour is an aggregate joined back, so a
    node with very many links is combined before the shuffle and split by adaptive execution.
    """
    around = edges if own_side else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("node", "least").alias("least"))
    if own_side:
        linked = edges.join(least, edges.a == least.node).select(
            F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        linked = edges.join(least, edges.b == least.node).select("a", F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``), where the
    component is the smallest node that can be reached. Loops, repeated and reversed edges are
    allowed; no edges give no rows. Every round at least shortens each path by a constant
    factor, so the number of rounds grows with the logarithm of the longest one."""
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = checkpointed(_towards_minimum(_towards_minimum(edges, False), True))
