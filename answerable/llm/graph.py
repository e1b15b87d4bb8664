"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerable.llm.storage import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of the links (a, b).

    In each round a node takes the smallest label among its neighbours and then the label
    of that label, so that even long chains need few rounds.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")), "edges")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        after = kept(
            lower.join(jump, "lower").select("node", F.least("lower", "beyond").alias("component"), F.col("component").alias("before")),
            "labels",
        )
        changed = not after.where("component != before").isEmpty()
        labels = after.select("node", "component")
        if not changed:
            return labels
