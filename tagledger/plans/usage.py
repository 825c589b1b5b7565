"""Usage transactions: corrected current versions, daily and monthly totals, data checks, sketches.

Transactions arrive late, are replayed verbatim and are re-sent as corrections with a later
``posted_ts``. The current version of a transaction is the one posted last; it is chosen with an
aggregation per ``txn_id`` (map-side combined), not a window, so replays of one id never pile up
in a single task. Totals are plain aggregations whose partial step absorbs the hot merchant and the
fleet subscription before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.columns import month_start
from tagledger.operators.dedup import earliest_per_key, latest_per_key
from tagledger.session import checkpoint_dir
from tagledger.sources.tables import Tables

TXN_COLUMNS = [
    "txn_id",
    "subscription_id",
    "merchant_id",
    "kind",
    "txn_ts",
    "reference_date",
    "entry_ts",
    "posted_ts",
    "amount",
    "discount",
    "gateway_ref",
]


def current_versions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the version with the greatest ``posted_ts``.

    ``columns`` narrows the carried payload to what the caller reads, so totals never shuffle the
    long gateway references; differing versions tied on ``posted_ts`` may then resolve to another,
    equally current, version.
    """
    keep = columns or TXN_COLUMNS
    cols = ["txn_id", "posted_ts", *[c for c in keep if c not in ("txn_id", "posted_ts")]]
    latest = latest_per_key(txns.select(*cols), ["txn_id"], "posted_ts", nulls_win=False)
    return latest.select(*[c for c in TXN_COLUMNS if c in cols])


def first_versions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the version with the smallest ``posted_ts``."""
    return earliest_per_key(txns.select(*TXN_COLUMNS), ["txn_id"], "posted_ts")


def daily_merchant_totals(current: DataFrame) -> DataFrame:
    """Per accounting day and merchant: rows, distinct subscriptions, gross and discounts."""
    return current.groupBy(F.col("reference_date").alias("day"), "merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.sum("amount").alias("gross"),
        F.sum("discount").alias("discount_total"),
    )


def subscription_monthly_usage(current: DataFrame) -> DataFrame:
    """Per subscription and month: transactions by merchant kind and net spend."""
    kind = F.col("kind")
    spend = F.when(F.col("amount").isNotNull(), F.col("amount") - F.coalesce("discount", F.lit(0)))
    return current.groupBy("subscription_id", month_start("txn_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(kind == "toll", 1)).alias("toll_count"),
        F.count(F.when(kind == "parking", 1)).alias("parking_count"),
        F.count(F.when(kind == "fuel", 1)).alias("fuel_count"),
        F.sum(spend).alias("spend"),
    )


def quarantine_reason(merchant_known: str = "_known") -> F.Column:
    """The first failing check of a transaction row, or NULL when it passes all of them."""
    return (
        F.when(F.col("subscription_id").isNull(), "no_subscription")
        .when(F.col("merchant_id").isNull(), "no_merchant")
        .when(~F.col(merchant_known), "unknown_merchant")
        .when(F.col("amount").isNull(), "no_amount")
    )


def with_quarantine_reason(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every transaction row with its ``reason`` (NULL when clean); rows are never merged."""
    known = merchants.select("merchant_id").distinct().withColumn("_known", F.lit(True))
    judged = txns.join(known, "merchant_id", "left").withColumn(
        "_known", F.coalesce("_known", F.lit(False))
    )
    return judged.withColumn("reason", quarantine_reason()).select(*TXN_COLUMNS, "reason")


def write_quarantine_split(judged: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows passing every check to ``clean_path`` and failing rows, with their reason, to
    ``quarantine_path``. Each row is judged once (the judged rows are checkpointed), so the two
    tables together hold exactly the input rows."""
    checkpoint_dir(judged.sparkSession)
    judged = judged.checkpoint(eager=True)
    judged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def approx_distinct_subscriptions(txns: DataFrame) -> DataFrame:
    """Estimated distinct subscriptions per month and merchant.

    A theta sketch keeps a few kilobytes per group however many rows the group has; it is exact for
    groups of up to some thousand subscriptions and about 1% off for larger ones.
    """
    sketch = F.theta_sketch_agg("subscription_id")
    return txns.groupBy(month_start("txn_ts").alias("month"), "merchant_id").agg(
        F.theta_sketch_estimate(sketch).alias("approx_subscriptions")
    )


def approx_ticket_percentiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per merchant kind.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about 1/accuracy),
    merged across partitions, so a kind holding most rows costs no more memory than a small one.
    """
    amounts = txns.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("kind").agg(q.alias("_q")).select(
        "kind",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def run_txn_upsert_latest(spark: SparkSession, source: str) -> DataFrame:
    return current_versions(Tables(spark, source).toll_txns)


TOTALS_COLUMNS = ["reference_date", "merchant_id", "subscription_id", "amount", "discount"]
USAGE_COLUMNS = ["subscription_id", "txn_ts", "kind", "amount", "discount"]


def run_daily_merchant_totals(spark: SparkSession, source: str) -> DataFrame:
    txns = Tables(spark, source).toll_txns
    return daily_merchant_totals(current_versions(txns, TOTALS_COLUMNS))


def run_subscription_monthly_usage(spark: SparkSession, source: str) -> DataFrame:
    txns = Tables(spark, source).toll_txns
    return subscription_monthly_usage(current_versions(txns, USAGE_COLUMNS))


def run_quarantine_bad_txns(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    judged = with_quarantine_reason(t.toll_txns, t.merchants)
    return judged.where(F.col("reason").isNotNull())


def split_bad_txns(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> None:
    """Check every transaction row and write the clean and quarantine tables."""
    t = Tables(spark, source)
    write_quarantine_split(
        with_quarantine_reason(t.toll_txns, t.merchants), clean_path, quarantine_path
    )


def run_approx_distinct_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_subscriptions(Tables(spark, source).toll_txns)


def run_approx_ticket_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_ticket_percentiles(Tables(spark, source).toll_txns)
