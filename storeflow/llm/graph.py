"""Connected components of a table of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of ids, ``a`` and ``b``. Returns ``node`` and
    ``component``. Each round gives every node the smallest label among its
    neighbours and then follows that label's own label, so that long chains
    shorten quickly; it ends when no label changes.
    """
    edges = cut_lineage(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where("a <> b").distinct())
    labels = cut_lineage(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jumps = labels.select(F.col("node").alias("label"), F.col("component").alias("jump"))
        labels = cut_lineage(
            lower.join(jumps, "label")
            .select("node", "before", F.least("label", "jump").alias("component")))
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
