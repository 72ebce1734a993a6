"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import store_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    Nodes of one component get the same, arbitrary, node of it. Each pass sends
    every node to the first of itself and its neighbours and carries the links
    over, until none is left; then the passes are followed backwards. "First"
    is by value and by a fresh hash in turn: the former ends stars at once, the
    latter shortens long chains by a fixed share. Passes only use joins and
    minima, so no node's links have to meet in one task, and each is stored.
    """
    links = links.where("a <> b")
    passes = []
    while True:
        both = store_table(links.union(links.select("b", "a")).distinct(), "links")
        if both.isEmpty():
            break
        order = [] if len(passes) % 2 == 0 else [F.xxhash64(F.lit(len(passes)), "node")]
        near = both.union(both.select("a", "a")).toDF("from", "node")
        first = near.groupBy("from").agg(F.min(F.struct(*order, "node")).alias("first"))
        step = store_table(first.select(F.col("from").alias("node"), F.col("first.node").alias("to")), "first-neighbours")
        passes.append(step)
        links = (both.where("a < b").join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b"))
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop().toDF("node", "component")
    while passes:
        found = (passes.pop().join(found.toDF("to", "component"), "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
    return found
