"""Replacement chains: recompute each subscription's contract root and depth from parent links and
check them against the stored root.

A subscription starts its own chain when it has no parent or its parent is not in the table (an
archived subscription); its depth is 0. Conflicting parents or cycles leave root and depth NULL.
The stored root counts only when all of the subscription's rows agree on one non-NULL value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.operators.chains import resolve_chains
from tagledger.sources.tables import Tables


def stored_roots(links: DataFrame) -> DataFrame:
    agree = (F.count("root_id") == F.count(F.lit(1))) & (F.min("root_id") == F.max("root_id"))
    return links.groupBy("subscription_id").agg(
        F.when(agree, F.max("root_id")).alias("stored_root_id")
    )


def replacement_chain_resolution(activations: DataFrame) -> DataFrame:
    links = (
        activations.select("subscription_id", "parent_id", "root_id")
        .where(F.col("subscription_id").isNotNull())
        .distinct()
    )
    resolved = resolve_chains(links, "subscription_id", "parent_id")
    checked = resolved.join(stored_roots(links), "subscription_id", "left")
    return checked.select(
        "subscription_id",
        "resolved_root",
        "depth",
        "stored_root_id",
        F.coalesce(F.col("resolved_root") == F.col("stored_root_id"), F.lit(False)).alias(
            "consistent"
        ),
    )


def run_replacement_chain_resolution(spark: SparkSession, source: str) -> DataFrame:
    return replacement_chain_resolution(Tables(spark, source).activations)
