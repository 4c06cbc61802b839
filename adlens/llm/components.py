"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of the edges ``a`` - ``b``: ``node`` and ``component``, its smallest node.

    Each round every node joins the first of itself and its neighbours in an
    order drawn anew, and the edges are redrawn between the nodes that remain.
    That removes a fixed share of the nodes on average, whatever the graph's
    shape, so the rounds grow with the logarithm of its size.  Edges are only
    joined and aggregated; no node's neighbours are gathered in one place.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = stored(nodes.select("node", F.col("node").alias("label")), "labels")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda column: F.struct(F.xxhash64(F.lit(turn), column).alias("order"), F.col(column).alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        first = stored(first.select("a", F.least("other", rank("a")).getField("node").alias("to")), "steps")
        labels = stored(labels.join(first, labels.label == first.a, "left")
                        .select("node", F.coalesce("to", "label").alias("label")), "labels")
        edges = edges.join(first.withColumnRenamed("to", "new_a"), "a")
        edges = edges.join(first.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
        edges = stored(edges.where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                       .distinct(), "edges")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
