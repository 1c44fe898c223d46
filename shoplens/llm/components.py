"""Connected components of a graph held in a DataFrame of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for linked nodes.

    ``links`` has two columns of the same ordered type, one row per undirected link; repeats,
    self-links and NULLs add nothing. Distributed union-find: every node takes turns in hanging
    its larger and its smaller neighbours below the smallest one it knows, until each
    component is a star. The rounds grow with the logarithm of a component's longest path, and
    every round is made of sums by key and joins, so no component is gathered in one task.
    Nodes without links are not returned; without any link the result is empty.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    links = checkpointed(links)
    while not _all_stars(links):
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("lowest"))
        larger = (both.join(lowest, "node").where("low > node")
                  .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "lowest"), F.struct(F.col("low").alias("node"), "lowest"))).alias("x"))
        links = checkpointed(smaller.select("x.node", F.col("x.lowest").alias("low")).where("node > low").distinct())
    return links.withColumnRenamed("low", "component")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one other node that hangs below none."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))).alias("x"))
    wrong = (ends.groupBy("x.node").agg(F.sum("x.above").alias("above"), F.max("x.below").alias("below"))
             .where("above > 1 or (above = 1 and below = 1)"))
    return wrong.isEmpty()
