"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with the smallest node of its component: rows (node, component).

    Each round merges every node into the lowest of its neighbours and keeps the links between what is left. Rounds take
    turns between two orders: by node, which folds stars at once, and by a hash, which halves long chains in any order.
    """
    both = links.select("a", "b").where("a <> b")
    edges = stored(both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    turn = 0
    while not edges.isEmpty():
        def rank(node: str):
            order = F.lit(0) if turn % 2 == 0 else F.xxhash64(F.lit(turn), node)
            return F.struct(order.cast("long").alias("order"), F.col(node).alias("node"))
        lowest = edges.groupBy("a").agg(F.min(rank("b")).alias("low"))
        into = stored(lowest.select("a", F.least("low", rank("a"))["node"].alias("into")), "merges")
        labels = stored(labels.join(into, labels["label"] == into["a"], "left")
                        .select("node", F.coalesce("into", "label").alias("label")), "labels")
        left, right = into.toDF("a", "into_a"), into.toDF("b", "into_b")
        edges = stored(edges.join(left, "a").join(right, "b").where("into_a <> into_b")
                       .select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct(), "links")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
