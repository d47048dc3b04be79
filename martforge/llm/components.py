"""Connected components of a graph given by its links, without a task or the driver ever holding one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b): the root is the smallest node reachable.

    Each round lowers a node's root to the smallest root among its neighbours, then
    to that root's own root, so distances shrink by more than half a round. Both
    results are checkpointed, which also lets joins on a popular root be split.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        lowered = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("low")).checkpoint()
        above = lowered.select(F.col("node").alias("low"), F.col("low").alias("higher"))
        after = lowered.join(above, "low").select("node", F.least("low", "higher").alias("root"), F.col("root").alias("old"))
        after = after.checkpoint()
        roots = after.select("node", "root")
        if after.where("root <> old").isEmpty():
            return roots
