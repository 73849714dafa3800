"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.warehouse import Warehouse


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of `edges` (a, b).

    Each round takes the smallest label among a node's neighbours, then the label of that
    label, so paths shorten by half or more. Labels are written every round: no round is
    computed twice, and nothing is collected.
    """

    def written(df: DataFrame, label: str) -> DataFrame:
        return Warehouse.fresh(df.sparkSession, label).write(df, label)

    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = written(both, "edges")
    labels = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("c")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "c"), "b").groupBy("a").agg(F.min("c").alias("near"))
        low = labels.join(near, "a").select("a", F.col("c").alias("was"), F.least("c", "near").alias("c"))
        target = labels.select(F.col("a").alias("c"), F.col("c").alias("next"))
        low = low.join(target, "c").select("a", "was", F.least("c", "next").alias("c"))
        low = written(low, "labels")
        labels = low.drop("was")
        if low.where("c < was").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("c").alias("component"))
