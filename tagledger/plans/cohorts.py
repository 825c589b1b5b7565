"""Replacement cohorts: contracts by activation month and months until their replacement.

An entry is a billable snapshot row taken in the month its contract (root subscription) was
activated. Each entry is matched with the contract's replacement orders of later months; the bucket
is the number of calendar month boundaries from the cohort month to the order (``M01``, ``M02``,
...), or ``none``. Counts are distinct contracts per (cohort month, bucket).

Before the range join both sides are reduced to what the counts depend on: distinct (cohort month,
contract) entries and distinct (contract, order month) replacements. The join then pairs at most a
contract's months with its replacement months, however many snapshot rows or orders it has.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.config import CohortConfig
from tagledger.functions.columns import (
    lit_date,
    matches,
    month_boundaries,
    month_start,
    padded_label,
)
from tagledger.sources.tables import Tables

ENTRY_COLUMNS = [
    "ref_date",
    "origin",
    "document",
    "root_id",
    "tag_id",
    "subscription_id",
    "plan_name",
    "tag_status",
    "activation_month",
]


def root_activation_months(activations: DataFrame) -> DataFrame:
    """Root subscriptions of individual customers with the first day of their activation month."""
    return activations.where(F.col("is_individual") & F.col("parent_id").isNull()).select(
        F.col("subscription_id").alias("root_id"),
        month_start("activated_ts").alias("activation_month"),
    )


def cohort_entries(
    snapshots: DataFrame, activations: DataFrame, as_of: date, cfg: CohortConfig
) -> DataFrame:
    """Billable snapshot rows in ``[start, D)`` dated on their contract's activation month."""
    d = as_of - timedelta(days=1)
    s = snapshots.where(
        (F.col("billable") == 1)
        & (F.col("ref_date") >= lit_date(cfg.start))
        & (F.col("ref_date") < lit_date(d))
    )
    origin = F.when(
        matches("campaign", cfg.campaign_like, ignore_case=False), cfg.campaign_label
    ).otherwise(cfg.campaign_fallback)
    roots = root_activation_months(activations)
    joined = s.join(
        roots,
        (s["root_id"] == roots["root_id"]) & (s["ref_date"] == roots["activation_month"]),
    )
    return joined.select(
        s["ref_date"],
        origin.alias("origin"),
        s["document"],
        s["root_id"],
        s["tag_id"],
        s["subscription_id"],
        s["plan_name"],
        s["tag_status"],
        roots["activation_month"],
    )


def cohort_matrix(entries: DataFrame, replacements: DataFrame, as_of: date) -> DataFrame:
    """Distinct contracts per (cohort month, bucket), and how many were replaced in the bucket."""
    cutoff = date(as_of.year, as_of.month, 1)
    e = entries.select(F.col("ref_date").alias("cohort_month"), "root_id").distinct()
    r = replacements.where(
        (F.col("order_date") < lit_date(cutoff)) & F.col("root_id").isNotNull()
    ).select(
        F.col("root_id").alias("r_root"), month_start("order_date").alias("order_month")
    ).distinct()
    matched = e.join(
        r, (e["root_id"] == r["r_root"]) & (r["order_month"] > e["cohort_month"]), "left"
    )
    bucket = padded_label(month_boundaries("cohort_month", "order_month"), "M", 2, "none")
    return (
        matched.withColumn("bucket", F.when(F.col("r_root").isNull(), "none").otherwise(bucket))
        .groupBy("cohort_month", "bucket")
        .agg(
            F.countDistinct("root_id").alias("contracts"),
            F.countDistinct("r_root").alias("replaced_contracts"),
        )
    )


def run_cohort_entries(
    spark: SparkSession, source: str, cfg: CohortConfig = CohortConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return cohort_entries(t.tag_snapshots, t.activations, cfg.as_of, cfg).select(*ENTRY_COLUMNS)


def run_replacement_cohorts(
    spark: SparkSession, source: str, cfg: CohortConfig = CohortConfig()
) -> DataFrame:
    t = Tables(spark, source)
    entries = cohort_entries(t.tag_snapshots, t.activations, cfg.as_of, cfg)
    return cohort_matrix(entries, t.replacement_log, cfg.as_of)
