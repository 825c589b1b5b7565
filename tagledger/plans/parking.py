"""Parking reports: monthly revenue, month coverage, the activity feed and reconciliation.

Transactions are the large side; merchants is a fixed dimension and is broadcast after a row-count
check. Activations are joined by subscription id with an ordinary shuffle join: the report counts
every matching pair (repeated rows multiply the sum, not the distinct counts), so it must stay a
real join rather than a semi-join. A fleet subscription or a big merchant holding a large share of
the rows is split by adaptive skew-join handling and reduced map-side by the partial aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.config import ParkingConfig
from tagledger.functions.columns import day_of, lit_date, lit_ts, month_start, not_matches
from tagledger.operators.sets import union_tagged
from tagledger.sources.tables import Tables

REVENUE_COLUMNS = [
    "month",
    "txn_count",
    "gross_value",
    "subscription_count",
    "group_name",
    "trade_name",
    "segment",
    "subsegment",
]


def _parking_since(txns: DataFrame, cfg: ParkingConfig) -> DataFrame:
    # Both bounds are on raw columns so they reach the Parquet scan.
    return txns.where(
        (F.col("kind") == "parking")
        & (F.col("txn_ts") >= lit_ts(cfg.start))
        & (F.col("reference_date") >= lit_date(cfg.start))
    )


def _revenue_join(txns: DataFrame, merchants: DataFrame, activations: DataFrame) -> DataFrame:
    t = txns.select("txn_id", "subscription_id", "merchant_id", "txn_ts", "amount", "discount")
    m = merchants.select("merchant_id", "group_id", "group_name", "trade_name")
    a = activations.select("subscription_id", "segment", "subsegment")
    return (
        t.join(m, "merchant_id")
        .join(a, "subscription_id")
        .withColumn("month", month_start("txn_ts"))
        .withColumn("ticket", F.col("amount") + F.col("discount"))
    )


def _revenue_measures() -> list:
    return [
        F.countDistinct("txn_id").alias("txn_count"),
        F.sum("ticket").alias("gross_value"),
        F.countDistinct("subscription_id").alias("subscription_count"),
    ]


def parking_revenue_monthly(
    txns: DataFrame, merchants: DataFrame, activations: DataFrame, cfg: ParkingConfig
) -> DataFrame:
    """Monthly parking revenue of one merchant group and portfolio segment.

    With ``by_ticket_price`` (the report's own grouping) rows are also split by the hidden ticket
    price ``amount + discount``, so the visible keys can repeat; without it they are true totals.
    """
    m = merchants.where(F.upper("group_name") == cfg.group_name)
    a = activations.where(
        (F.upper("segment") == cfg.segment)
        & not_matches("subsegment", cfg.excluded_subsegment_ilike, ignore_case=True)
    )
    joined = _revenue_join(_parking_since(txns, cfg), m, a)
    keys = ["month", "group_name", "trade_name", "segment", "subsegment"]
    if cfg.by_ticket_price:
        keys = keys + ["ticket"]
    return joined.groupBy(*keys).agg(*_revenue_measures()).select(*REVENUE_COLUMNS)


def parking_revenue_all_groups(
    txns: DataFrame, merchants: DataFrame, activations: DataFrame, cfg: ParkingConfig
) -> DataFrame:
    """Monthly parking revenue for every merchant group and stored segment at once."""
    joined = _revenue_join(_parking_since(txns, cfg), merchants, activations)
    return joined.groupBy("month", "group_id", "segment").agg(*_revenue_measures())


def parking_month_coverage(txns: DataFrame, merchants: DataFrame, cfg: ParkingConfig) -> DataFrame:
    """Distinct months after ``coverage_after`` with parking transactions of the group, ascending.

    "Month later than the first of a month" is written as a bound on the raw timestamp, the first
    day of the following month, so it is pushed into the scan.
    """
    after = cfg.coverage_after
    first_later = date(after.year + after.month // 12, after.month % 12 + 1, 1)
    bound = lit_ts(first_later)
    m = merchants.where(F.col("group_id") == cfg.group_id).select("merchant_id")
    t = txns.where((F.col("kind") == "parking") & (F.col("txn_ts") >= bound))
    months = t.join(m, "merchant_id").select(month_start("txn_ts").alias("month")).distinct()
    return months.orderBy("month")


def parking_month_coverage_all_groups(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant group and month, the number of distinct parking transactions."""
    t = txns.where(F.col("kind") == "parking").select("txn_id", "merchant_id", "txn_ts")
    m = merchants.select("merchant_id", "group_id")
    return (
        t.join(m, "merchant_id")
        .groupBy("group_id", month_start("txn_ts").alias("month"))
        .agg(F.countDistinct("txn_id").alias("txn_count"))
    )


def parking_activity_feed(
    txns: DataFrame,
    authorizations: DataFrame,
    merchants: DataFrame,
    activations: DataFrame,
    cfg: ParkingConfig,
) -> DataFrame:
    """Parking transactions and authorization requests of one group since ``start``, stacked.

    Each branch is deduplicated on its own; rows are not removed across branches.
    """
    group = merchants.where(F.col("group_id") == cfg.group_id).select("merchant_id")
    since = lit_ts(cfg.start)
    known = activations.select("subscription_id")
    feed_cols = [
        day_of("entry_ts").alias("day"),
        "txn_id",
        "amount",
        "subscription_id",
    ]
    txn_branch = (
        txns.where((F.col("kind") == "parking") & (F.col("entry_ts") >= since))
        .join(group, "merchant_id", "left_semi")
        .join(known, "subscription_id", "left_semi")
        .select(*feed_cols)
        .distinct()
    )
    auth_branch = (
        authorizations.where(F.col("entry_ts") >= since)
        .join(group, "merchant_id", "left_semi")
        .select(*feed_cols)
        .distinct()
    )
    return union_tagged({"transactions": txn_branch, "authorizations": auth_branch})


def parking_auth_reconciliation(txns: DataFrame, authorizations: DataFrame) -> DataFrame:
    """Per day and merchant: distinct parking transactions, authorizations, and how many match.

    Both sides are reduced to distinct (day, merchant, txn_id) and joined with a full outer join on
    all three, so matching never leaves the day and merchant of the row.
    """
    t = (
        txns.where(F.col("kind") == "parking")
        .select(day_of("entry_ts").alias("day"), "merchant_id", "txn_id")
        .distinct()
        .withColumn("_t", F.lit(True))
    )
    a = (
        authorizations.select(day_of("entry_ts").alias("day"), "merchant_id", "txn_id")
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    on = (
        t["day"].eqNullSafe(a["day"])
        & t["merchant_id"].eqNullSafe(a["merchant_id"])
        & t["txn_id"].eqNullSafe(a["txn_id"])
    )
    both = t.join(a, on, "full_outer").select(
        F.coalesce(t["day"], a["day"]).alias("day"),
        F.coalesce(t["merchant_id"], a["merchant_id"]).alias("merchant_id"),
        F.coalesce(t["txn_id"], a["txn_id"]).alias("txn_id"),
        F.coalesce("_t", F.lit(False)).alias("_t"),
        F.coalesce("_a", F.lit(False)).alias("_a"),
    )
    counted = both.groupBy("day", "merchant_id").agg(
        F.count(F.when(F.col("_t"), F.col("txn_id"))).alias("txns"),
        F.count(F.when(F.col("_a"), F.col("txn_id"))).alias("auths"),
        F.count(F.when(F.col("_t") & F.col("_a"), F.col("txn_id"))).alias("matched"),
    )
    return counted.select(
        "day",
        "merchant_id",
        "txns",
        "auths",
        "matched",
        (F.col("txns") - F.col("matched")).alias("txn_only"),
        (F.col("auths") - F.col("matched")).alias("auth_only"),
    )


def run_parking_revenue_monthly(
    spark: SparkSession, source: str, cfg: ParkingConfig = ParkingConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return parking_revenue_monthly(t.toll_txns, t.merchants, t.activations, cfg)


def run_parking_revenue_monthly_totals(
    spark: SparkSession, source: str, cfg: ParkingConfig = ParkingConfig(by_ticket_price=False)
) -> DataFrame:
    t = Tables(spark, source)
    return parking_revenue_monthly(t.toll_txns, t.merchants, t.activations, cfg)


def run_parking_revenue_all_groups(
    spark: SparkSession, source: str, cfg: ParkingConfig = ParkingConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return parking_revenue_all_groups(t.toll_txns, t.merchants, t.activations, cfg)


def run_parking_month_coverage(
    spark: SparkSession, source: str, cfg: ParkingConfig = ParkingConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return parking_month_coverage(t.toll_txns, t.merchants, cfg)


def run_parking_month_coverage_all_groups(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return parking_month_coverage_all_groups(t.toll_txns, t.merchants)


def run_parking_activity_feed(
    spark: SparkSession, source: str, cfg: ParkingConfig = ParkingConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return parking_activity_feed(
        t.toll_txns, t.authorizations, t.merchants, t.activations, cfg
    )


def run_parking_auth_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return parking_auth_reconciliation(t.toll_txns, t.authorizations)
