"""Month-end settlement: what transactions that arrive or change after the close are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger.functions.columns import month_start
from tagledger.sources.tables import Tables


def merchant_settlement_adjustments(txns: DataFrame) -> DataFrame:
    """Per month and merchant: transactions at the month's close, those known now, and the difference.

    A version of a transaction holds from its arrival until the next version's. It was settled when
    that span covers the close of its own month, and is current when no version follows.
    """
    payload = F.struct("txn_ts", "merchant_id", "amount")
    versions = (
        txns.select("txn_id", "posted_ts", payload.alias("version"))
        .repartition("txn_id")  # serves the grouping and the window
        .groupBy("txn_id", "posted_ts")
        .agg(F.max("version").alias("version"))
        .withColumn("replaced_ts", F.lead("posted_ts").over(Window.partitionBy("txn_id").orderBy("posted_ts")))
        .select("posted_ts", "replaced_ts", "version.*")
        .withColumn("month", month_start("txn_ts"))
    )
    close = F.add_months("month", 1).cast("timestamp_ntz")
    current = F.col("replaced_ts").isNull()
    closed = (F.col("posted_ts") < close) & (current | (F.col("replaced_ts") >= close))
    amount = lambda held: F.coalesce(F.sum(F.when(held, F.col("amount"))), F.lit(0).cast("decimal(22,2)"))
    return (
        versions.where(closed | current)
        .groupBy("month", "merchant_id")
        .agg(
            F.count(F.when(closed, 1)).alias("closed_count"),
            amount(closed).alias("closed_amount"),
            F.count(F.when(current, 1)).alias("current_count"),
            amount(current).alias("current_amount"),
        )
        .withColumn("adjustment", F.col("current_amount") - F.col("closed_amount"))
    )


def run_merchant_settlement_adjustments(spark: SparkSession, source: str) -> DataFrame:
    return merchant_settlement_adjustments(Tables(spark, source).toll_txns)
