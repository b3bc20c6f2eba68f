"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.storage import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(smallest, "a").select("a", "b", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``edges`` (``a``, ``b``); a component is its smallest node.

    Two steps alternate until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Links then
    form stars around each component's smallest node. The number of rounds grows
    with the logarithm of the longest chain.
    """
    known = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        found = _to_smallest(down)
        edges = written(found.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            found.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                roots.select("node", F.col("node").alias("component")))
        known = state
