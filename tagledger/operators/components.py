"""Connected components: everything that is linked, through any number of steps, under one id.

Each round points every node's larger neighbours, then its smaller ones, to the smallest of them. Paths
shrink to stars in a number of rounds that grows with the logarithm of their length. Each round's
edges are checkpointed to the session's shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.session import checkpoint_dir


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """(low, high) after one half of a round; ``edges`` has low < high."""
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    near = down.union(edges) if larger else down
    smallest = near.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    moved = near.join(smallest, "node")
    if larger:
        moved = moved.where("near > node").select("least", "near")
    else:
        moved = moved.select("least", "near").union(smallest.select("least", "node"))
    return moved.toDF("low", "high").where("low < high").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of ``edges`` that is linked to a smaller one: the smallest it is linked to."""
    checkpoint_dir(edges.sparkSession)
    now = edges.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high")).where("low < high").distinct()
    now = now.checkpoint(eager=True)
    while True:
        moved = _to_smallest(_to_smallest(now, larger=True), larger=False).checkpoint(eager=True)
        if moved.exceptAll(now).isEmpty() and now.exceptAll(moved).isEmpty():
            return moved.select(F.col("high").alias("node"), F.col("low").alias("root"))
        now = moved
