"""Tags that seem to be parked at two merchants at once: cloned tags or wrong charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger.plans.usage import current_versions
from tagledger.sources.tables import Tables


def cloned_tag_suspects(current: DataFrame) -> DataFrame:
    """One row per subscription with stays at different merchants that overlap.

    ``current`` holds one row per transaction. Stays that overlap share a day, so each day of a
    subscription is scanned by itself and a busy subscription spreads over many tasks. In order of
    entry, a stay conflicts with an earlier one if one at another merchant still lasts, and with a
    later one if the next stay at another merchant begins before this one ends.
    """
    stays = current.where(
        (F.col("kind") == "parking") & F.col("subscription_id").isNotNull() & F.col("merchant_id").isNotNull()
        & (F.col("entry_ts") < F.col("txn_ts"))
    ).select("subscription_id", "txn_id", "merchant_id", "entry_ts", F.col("txn_ts").alias("exit_ts"))
    days = stays.withColumn("day", F.explode(F.sequence(F.to_date("entry_ts"), F.to_date("exit_ts"))))
    in_order = Window.partitionBy("subscription_id", "day").orderBy("entry_ts", "txn_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    elsewhere = F.col("merchant_id") != F.col("last.merchant_id")
    scanned = (
        days.withColumn("last", F.max(F.struct("exit_ts", "merchant_id")).over(before))
        .withColumn("moved", F.col("merchant_id") != F.lag("merchant_id").over(in_order))
        # The latest exit at merchants other than that of ``last``: what each stay there adds to it.
        .withColumn("other_exit", F.max(F.when(elsewhere, F.least("exit_ts", "last.exit_ts"))).over(before))
        .withColumn("next_entry", F.min(F.when(F.col("moved"), F.col("entry_ts"))).over(after))
    )
    lasting = F.when(elsewhere, F.col("last.exit_ts")).otherwise(F.col("other_exit")) > F.col("entry_ts")
    conflict = F.coalesce(lasting, F.lit(False)) | F.coalesce(F.col("next_entry") < F.col("exit_ts"), F.lit(False))
    judged = scanned.groupBy("subscription_id", "txn_id", "merchant_id").agg(
        F.max(conflict).alias("conflict"), F.min(F.when(lasting, F.col("entry_ts"))).alias("since"))
    return judged.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count(F.when(F.col("conflict"), 1)).alias("conflicting_stays"),
        F.countDistinct(F.when(F.col("conflict"), F.col("merchant_id"))).alias("merchants"),
        F.min("since").alias("first_conflict_ts"),
    ).where("conflicting_stays > 0")


def run_cloned_tag_suspects(spark: SparkSession, source: str) -> DataFrame:
    columns = ["txn_id", "subscription_id", "merchant_id", "kind", "txn_ts", "entry_ts"]
    return cloned_tag_suspects(current_versions(Tables(spark, source).toll_txns, columns))
