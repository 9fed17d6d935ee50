"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two columns of ids, ``a`` and ``b``. Returns ``node`` and ``group``.
    In each round every node moves to its neighbour that comes first in a new random
    order, and links between nodes that met disappear. Random orders make long chains
    shrink by a share of their length each round, whatever their ids, so that few
    rounds are needed; a node with very many links is done after one.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    placed = cut_lineage(ends.withColumn("at", F.col("node")))
    turn = 0
    while not links.isEmpty():
        def order(column: str, turn=turn):
            return F.xxhash64(F.lit(turn), column)

        both = links.union(links.select("b", "a"))
        moves = cut_lineage(
            both.groupBy("a").agg(F.min_by("b", order("b")).alias("to")).where(order("to") < order("a")))
        placed = cut_lineage(
            placed.join(moves.withColumnRenamed("a", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at")))
        links = links.join(moves, "a", "left").select(F.coalesce("to", "a").alias("a"), "b")
        links = links.join(moves.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("to", "b").alias("b"))
        links = cut_lineage(links.where("a <> b").distinct())
        turn += 1
    smallest = placed.groupBy("at").agg(F.min("node").alias("group"))
    return placed.join(smallest, "at").select("node", "group")
