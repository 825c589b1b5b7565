"""Exact transactions and subscribers of each merchant, group and the network by day, month and year.

Distinct counts do not add up, so a table of daily counts could not serve months or groups. The saved
daily table therefore keeps who came: one row per day, merchant and subscription, with the number of
transactions. Every other figure follows from it, and a new month only adds its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.plans.usage import current_versions
from tagledger.session import checkpoint_dir
from tagledger.sources.tables import Tables

VISITS_TOGETHER = 100_000  # visits that one task adds up; each becomes up to nine rows
DAILY = "merchant_id bigint, subscription_id bigint, txn_count bigint, day date"


def daily_visits(current: DataFrame) -> DataFrame:
    """One row per day, merchant and subscription, with its transactions (``current`` has one row for each)."""
    return current.groupBy("merchant_id", "subscription_id", F.to_date("txn_ts").alias("day")).agg(F.count(F.lit(1)).alias("txn_count"))


def save_daily_visits(visits: DataFrame, path: str) -> None:
    """Save whole months; months already in the table are replaced, all others stay."""
    by_month = visits.withColumn("month", F.trunc("day", "month"))
    by_month.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def merchant_reach(visits: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions and distinct subscriptions per (scope, scope_id, period, start).

    A subscription is counted once per scope and period: visits are first added up per subscription, which
    spreads the largest merchants over all tasks, then counted. Visits are dealt by subscription and year to as
    many tasks as their number asks for, so that a task's tables stay small. ``visits`` is read twice and should
    come from files.
    """
    tasks = visits.count() // VISITS_TOGETHER + 1
    groups = merchants.groupBy("merchant_id").agg(F.max("group_id").cast("bigint").alias("group_id"))
    rows = visits.join(groups, "merchant_id", "left").withColumn("year", F.year("day")).repartition(tasks, "year", "subscription_id")
    scopes = F.array(*[F.struct(F.lit(name).alias("scope"), id.cast("bigint").alias("scope_id")) for name, id in (
        ("merchant", F.col("merchant_id")), ("group", F.col("group_id")), ("network", F.lit(None)))])
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("day", F.col("day")), ("month", F.trunc("day", "month")), ("year", F.trunc("day", "year")))])
    # Days are merged into months and years, then merchants into groups and the network.
    keys = ["year", "period", "start", "subscription_id"]
    by_merchant = rows.select("merchant_id", "group_id", "year", "subscription_id", "txn_count", F.inline(periods)).groupBy(
        "merchant_id", "group_id", *keys).agg(F.sum("txn_count").alias("txn_count"))
    by_scope = by_merchant.select(*keys, "txn_count", F.inline(scopes)).groupBy("scope", "scope_id", *keys).agg(
        F.sum("txn_count").alias("txn_count"))
    return by_scope.groupBy("scope", "scope_id", "period", "start").agg(
        F.sum("txn_count").alias("txn_count"), F.count("subscription_id").alias("subscriptions"))


def run_merchant_reach_rollup(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Save the daily table at ``path``, by default in a new shared folder, and report from it."""
    t = Tables(spark, source)
    path = path or f"{checkpoint_dir(spark)}/daily-visits-{uuid.uuid4().hex}"
    save_daily_visits(daily_visits(current_versions(t.toll_txns, ["txn_id", "subscription_id", "merchant_id", "txn_ts"])), path)
    return merchant_reach(spark.read.schema(DAILY).parquet(path), t.merchants)
