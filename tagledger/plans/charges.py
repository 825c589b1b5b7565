"""Usage booked on tags that were not in service: charges to refund or to investigate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.columns import first_match
from tagledger.plans.usage import current_versions
from tagledger.sources.tables import Tables


def inactive_tag_charges(current: DataFrame, activations: DataFrame) -> DataFrame:
    """Per subscription and reason: transactions, net charge and the time they span.

    ``current`` has one row per transaction. The reason is the first that holds of ``unknown_tag``,
    ``before_activation`` and ``after_cancellation``; a missing time fails no check.
    """
    service = activations.groupBy("subscription_id").agg(
        F.min("activated_ts").alias("activated_ts"), F.min("cancelled_ts").alias("cancelled_ts"), F.lit(True).alias("known"))
    judged = current.where("subscription_id IS NOT NULL").join(service, "subscription_id", "left")
    reason = first_match([
        (F.col("known").isNull(), "unknown_tag"),
        (F.col("txn_ts") < F.col("activated_ts"), "before_activation"),
        (F.col("txn_ts") >= F.col("cancelled_ts"), "after_cancellation"),
    ])
    charge = F.col("amount") - F.coalesce("discount", F.lit(0).cast("decimal(12,2)"))
    return judged.withColumn("reason", reason).where("reason IS NOT NULL").groupBy("subscription_id", "reason").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(charge).alias("charged"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )


def run_inactive_tag_charges(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    columns = ["txn_id", "subscription_id", "txn_ts", "amount", "discount"]
    return inactive_tag_charges(current_versions(t.toll_txns, columns), t.activations)
