"""Connected components by contracting the graph in rounds.

In every round each node joins the node of its neighbourhood, itself included,
that a hash puts first. Joined nodes become one, links inside it vanish, and the
next round works on the smaller graph with another hash. As the order is random,
a long chain shrinks by a constant share per round, too, so the number of rounds
grows with the logarithm of the graph. No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``, in either order, none of them NULL).

    ``component`` is one of its nodes, the same for all of them. Nodes linked to
    nothing but themselves are left out. Each round's graph is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b")
    links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    if links.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined: list[DataFrame] = []
    while not links.isEmpty():
        def place(node: str, seed: int = len(joined)) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("place"), F.col(node).alias("node"))

        first = links.groupBy("a").agg(F.min(place("b")).alias("first"))
        step = first.select("a", F.least("first", place("a"))["node"].alias("to")).checkpoint()
        other = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = (links.join(step, "a").join(other, "b").where("to <> to_b")
                 .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct().checkpoint())
        joined.append(step.toDF("node", "component"))
    # From the smallest graph back to the whole one: where a node went, and where that one went later.
    found = joined.pop()
    while joined:
        later = found.toDF("component", "later")
        found = joined.pop().join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    return found
