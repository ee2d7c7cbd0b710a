"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voclens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns ``a`` and ``b``): columns ``node`` and ``component``, its smallest node.

    Each node takes the smallest label among its neighbours, then the label of
    that label, which halves the way to go in every round.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        pulled = labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("next"), "component")
        of = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = staged(pulled.join(of, "next").select("node", F.least("next", "jump").alias("new"), "component"))
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels
