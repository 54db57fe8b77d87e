"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id, component`` for links ``a, b``.

    Each round hands every node its neighbours' smallest label, then replaces labels by their own labels, which
    halves long chains. Rounds end when nothing changes. Nodes with many links are aggregated before the shuffle.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("id"), F.least("a", "near").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("next"), "component")
        lower = cut_lineage(lower)
        above = lower.select(F.col("id").alias("next"), F.col("next").alias("higher"))
        jumped = cut_lineage(lower.join(above, "next").select("id", F.least("next", "higher").alias("component"), (F.least("next", "higher") != F.col("component")).alias("moved")))
        labels = jumped.select("id", "component")
        if jumped.where("moved").isEmpty():
            return labels
