"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the stored links ``name, other``; a component is named by
    its lowest node.

    Each round links every node's neighbours to the lowest of them instead, first the higher ones,
    then the lower ones, so paths shorten quickly and no node gathers more links than it had. It
    ends when every node has one link, to a node without a lower neighbour.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low")
    unsettled = True
    while unsettled:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
        large = both.where("near > node").join(lowest, "node").select(F.col("near").alias("high"), F.col("lowest").alias("low"))
        floor = large.groupBy("high").agg(F.min("low").alias("floor"))
        small = large.join(floor, "high")
        edges = stored(small.select(F.when(F.col("low") == F.col("floor"), F.col("high")).otherwise(F.col("low")).alias("high"),
                                    F.col("floor").alias("low")).where("high != low").distinct())
        ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("lower")).union(edges.select("low", F.lit(None)))
        links_of = ends.groupBy("node").agg(F.count("lower").alias("lower"), F.count("*").alias("all"))
        unsettled = not links_of.where("lower > 1 or lower = 1 and all > 1").isEmpty()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
