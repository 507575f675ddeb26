"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.llm.staging import discard, stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two columns of numbers. Each round hangs the neighbours of a node on the
    smallest among them, first those larger than the node, then those smaller. Paths shorten
    by half or more, so long chains end soon, and no step needs a node's links in one place.
    """
    a, b = links.columns
    edges = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .where("node != root").distinct(), "links")
    before = None
    while before != (state := edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()):
        before = state
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        hung = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        hung = stage(hung.where("node != root").distinct(), "links")
        discard(edges)
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = hung.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stage(moved.where("node != root").union(lowest).distinct(), "links")
        discard(hung)
    return edges
