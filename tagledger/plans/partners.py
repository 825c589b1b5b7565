"""Partner membership: the customers and subscriptions covered by one partner's contracts.

Partner reports (revenue or activity of a partner's customers) filter their rows by this
membership with a semi-join, which never multiplies rows however many contracts cover a
subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.columns import month_start, strip_leading_zeros
from tagledger.plans.usage import current_versions
from tagledger.sources.tables import Tables


def partner_members(contracts: DataFrame, links: DataFrame, partner_id: int) -> DataFrame:
    """Distinct (document, subscription_id) of the partner's contracts.

    ``contracts`` holds contract_id, partner_id and document; ``links`` holds contract_id and
    subscription_id. Documents lose punctuation and leading zeros, which partners write differently.
    """
    document = strip_leading_zeros(F.translate("document", ".-", "")).alias("document")
    own = contracts.where(F.col("partner_id") == partner_id).select("contract_id", document)
    return (
        own.join(links.select("contract_id", "subscription_id"), "contract_id")
        .select("document", "subscription_id")
        .distinct()
    )


def restrict_to_members(df: DataFrame, members: DataFrame, on: str = "subscription_id") -> DataFrame:
    """Rows of ``df`` whose ``on`` column belongs to the membership."""
    return df.join(members.select(on).where(F.col(on).isNotNull()).distinct(), on, "left_semi")


def partner_parking_statement(
    contracts: DataFrame, links: DataFrame, current: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Per partner, month and merchant group: members who parked, how often and for how much.

    ``current`` holds one row per transaction. Usage is summed per subscription before it meets the
    memberships, so a subscription with very many transactions joins as one row a month.
    """
    members = (
        contracts.select("contract_id", "partner_id")
        .join(links, "contract_id")
        .where(F.col("partner_id").isNotNull() & F.col("subscription_id").isNotNull())
        .select("partner_id", "subscription_id")
        .distinct()
    )
    used = (
        current.where((F.col("kind") == "parking") & F.col("subscription_id").isNotNull())
        .join(merchants.select("merchant_id", "group_id"), "merchant_id", "left")
        .groupBy("subscription_id", month_start("txn_ts").alias("month"), "group_id")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum(F.col("amount") + F.col("discount")).alias("gross"))
    )
    return used.join(members, "subscription_id").groupBy("partner_id", "month", "group_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("txns").alias("txn_count"),
        F.sum("gross").cast("decimal(23,2)").alias("gross_value"),
    )


def run_partner_members(spark: SparkSession, source: str, partner_id: int = 1) -> DataFrame:
    t = Tables(spark, source)
    return partner_members(t.partner_contracts, t.contract_activations, partner_id)


def run_partner_parking_statement(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    columns = ["txn_id", "subscription_id", "merchant_id", "kind", "txn_ts", "amount", "discount"]
    current = current_versions(t.toll_txns, columns)
    return partner_parking_statement(t.partner_contracts, t.contract_activations, current, t.merchants)
