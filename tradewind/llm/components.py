"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.sources.sinks import staged


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of ``a``-``b`` links.

    In each round every node takes the smallest label among its neighbours,
    then the label of its label, so labels cross long chains in few rounds. It
    ends when no label changes. Each round is written below ``folder``.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), f"{folder}/links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), f"{folder}/round-0")
    for i in range(1, 1 << 30):
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        best = labels.join(heard, F.col("node") == F.col("a")).select("node", F.least("component", "heard").alias("best"), F.col("component").alias("before"))
        of_label = labels.select(F.col("node").alias("best"), F.col("component").alias("next"))
        moved = staged(best.join(of_label, "best", "left").select("node", F.least("best", "next").alias("component"), "before"), f"{folder}/round-{i}")
        labels = moved.drop("before")
        if moved.where("component <> before").isEmpty():
            return labels
    return labels
