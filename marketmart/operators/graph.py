"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.store import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """node and group, the smallest node it is connected with, for every node of the columns a and b.

    Every node takes the smallest group among its neighbours, and then the group of that group's own
    node. The second step doubles the distance covered each time, so long chains need few passes.
    Direction, repeats and links of a node with itself don't matter; NULLs are left out.
    """
    links = links.dropna().select("a", "b").distinct()
    both = materialize(links.union(links.select("b", "a")).distinct())
    groups = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("group")))
    while True:
        near = both.join(groups.withColumnsRenamed({"node": "b", "group": "near"}), "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = groups.join(near, groups.node == near.a).select("node", F.least("group", "near").alias("new"), "group")
        jump = lower.select(F.col("node").alias("new"), F.col("new").alias("further"))
        moved = lower.join(jump, "new").select("node", F.least("new", "further").alias("new"), (F.col("group") != F.least("new", "further")).alias("moved"))
        moved = materialize(moved)
        groups = moved.select("node", F.col("new").alias("group"))
        if moved.filter("moved").isEmpty():
            return groups
