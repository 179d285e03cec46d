"""Connected components of a graph given as links, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every end of the links a, b.

    Each round points every node's larger neighbours, then its smaller ones, to the smallest
    neighbour seen, until a round changes nothing. Links stay as many as nodes, and the number
    of rounds grows with the logarithm of the longest path. Each round is written to the shared
    folder, so a lost executor repeats one round at most. Tables of nodes are joined by merging, as
    broadcasting one each round would fill the driver's memory.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = saved(smaller.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
