"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); nodes share a root exactly when a path joins them.

    Randomised contraction: in every round each node moves to the neighbour (or
    itself) that comes first in a new random order, and links between merged
    nodes vanish.  A constant share of the nodes goes each round, whatever the
    shape of the graph, so long chains take few rounds too.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    root = None
    for turn in count():
        if root is not None and edges.isEmpty():
            return root

        def placed(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("node"))

        nearest = edges.groupBy("a").agg(F.min(placed("b")).alias("best"))
        step = stored(nearest.select("a", F.least("best", placed("a"))["node"].alias("to")), "steps")
        moved = edges.join(step, "a").select("b", F.col("to").alias("a_to"))
        moved = moved.join(step.withColumnRenamed("a", "b"), "b").select(F.col("a_to").alias("a"), F.col("to").alias("b"))
        edges = stored(moved.where("a <> b").distinct(), "links")
        if root is None:
            root = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            later = step.select(F.col("a").alias("root"), "to")
            root = stored(root.join(later, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
