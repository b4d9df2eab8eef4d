"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Alternates two steps until the edges no longer change.  The large-star step links every
    larger neighbour of a node to the smallest one near it, the small-star step
    does so for the node and its smaller neighbours.  A node with very many
    neighbours is handled by aggregation and joins, never as one list.
    """
    def smallest_near(by: DataFrame) -> DataFrame:
        return by.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = saved(links, "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest_near(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = saved(large.filter("u <> v").distinct(), "components")
        low = smallest_near(large)
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
        links = saved(small.filter("u <> v").distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
