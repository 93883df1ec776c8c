"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows.  Links stay
    as many as at the start at most, and the rounds grow with the logarithm of
    the longest chain.  A node's smallest neighbour is a plain minimum that is
    joined back, so a node with a third of all links is no single task's work.
    """
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u")
        edges = saved(smaller.select("u", F.col("low").alias("v"))
                      .unionAll(smaller.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                      .distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return nodes.unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
