"""Monthly movement of the active tag base: stock, new and replacement activations, cancellations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger.functions.columns import lit_ts, month_start
from tagledger.sources.tables import Tables


def subscription_base_movement(activations: DataFrame, as_of: date) -> DataFrame:
    """One row per plan and month, from the plan's first activation to the month before ``as_of``.

    Each closing stock is the next month's opening stock. Subscriptions cancelled before they were
    activated are left out, and cancellations from ``as_of`` on have not happened yet.
    """
    started, ended = F.col("activated_ts"), F.col("cancelled_ts")
    base = (
        activations.where((started < lit_ts(as_of)) & (ended.isNull() | (ended >= started)))
        .select("subscription_id", "plan_name", "parent_id", "activated_ts", "cancelled_ts")
        .dropDuplicates(["subscription_id"])
    )
    start = F.struct(month_start(started).alias("month"), F.when(F.col("parent_id").isNull(), "new").otherwise("replacement").alias("what"))
    end = F.when(ended < lit_ts(as_of), F.struct(month_start(ended).alias("month"), F.lit("cancelled").alias("what")))
    moves = base.select("plan_name", F.explode(F.array_compact(F.array(start, end))).alias("move"))
    count = lambda what: F.count(F.when(F.col("move.what") == what, 1))
    moved = moves.groupBy("plan_name", F.col("move.month").alias("month")).agg(
        count("new").alias("new_count"), count("replacement").alias("replacement_count"), count("cancelled").alias("cancelled_count"))
    last = (as_of - timedelta(days=1)).replace(day=1)
    months = moved.groupBy("plan_name").agg(F.min("month").alias("first")).select(
        "plan_name", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # From here on there is one row per plan and month.
    filled = months.join(moved, ["plan_name", "month"], "left").na.fill(0)
    change = F.col("new_count") + F.col("replacement_count") - F.col("cancelled_count")
    closing = F.sum(change).over(Window.partitionBy("plan_name").orderBy("month"))
    return filled.withColumn("closing", closing).select(
        "plan_name", "month", (F.col("closing") - change).alias("opening"),
        "new_count", "replacement_count", "cancelled_count", "closing")


def run_subscription_base_movement(spark: SparkSession, source: str, as_of: date = date(2024, 7, 1)) -> DataFrame:
    return subscription_base_movement(Tables(spark, source).activations, as_of)
