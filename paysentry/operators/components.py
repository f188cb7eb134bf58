"""Connected components of a graph whose links are rows, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``component``) for each node of the links; a component is named by its smallest node.

    Every node is hung below the smallest of its neighbours, first for the larger ones and then for the
    smaller ones, until only stars are left. This takes few rounds, as the distance to the centre about
    halves in each. The links are stored between rounds.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where("node > component").distinct().checkpoint())
    while True:
        # Every neighbour larger than the node goes to the node's smallest neighbour.
        ends = F.array(F.struct("node", F.col("component").alias("near")), F.struct(F.col("component").alias("node"), F.col("node").alias("near")))
        least = links.select(F.inline(ends)).groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        large = (links.select(F.col("component").alias("node"), F.col("node").alias("far")).join(least, "node")
                 .select(F.col("far").alias("node"), F.col("least").alias("component")).distinct())
        # The node and its smaller neighbours go to the smallest of them.
        low = large.groupBy("node").agg(F.min("component").alias("least"))
        small = (large.join(low, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
                 .where("node > component").distinct().checkpoint())
        if links.count() == small.count() and links.exceptAll(small).isEmpty():
            break
        links = small
    return links.select(F.explode(F.array("node", "component")).alias("node"), "component").distinct()
