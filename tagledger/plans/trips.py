"""Trips through the toll network, by the merchants where they begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.operators.sessions import with_sessions
from tagledger.plans.usage import current_versions
from tagledger.sources.tables import Tables

LONGEST_PAUSE = "4 HOURS"


def toll_trip_matrix(current: DataFrame, pause: str = LONGEST_PAUSE) -> DataFrame:
    """Per first and last toll merchant of a trip: trips, passes, subscriptions and tolls.

    Passes of a subscription with at most ``pause`` between them are one trip. ``current`` has one row per
    transaction.
    """
    passes = current.where("kind = 'toll' AND subscription_id IS NOT NULL AND merchant_id IS NOT NULL")
    order = F.struct("txn_ts", "txn_id")
    trips = with_sessions(passes, "subscription_id", "txn_ts", "txn_id", pause).groupBy("subscription_id", "session").agg(
        F.min_by("merchant_id", order).alias("origin_id"),
        F.max_by("merchant_id", order).alias("destination_id"),
        F.count(F.lit(1)).alias("passes"),
        F.sum("amount").alias("toll"),
    )
    return trips.groupBy("origin_id", "destination_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passes").alias("passes"),
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.sum("toll").cast("decimal(22,2)").alias("toll_total"),
    )


def run_toll_trip_matrix(spark: SparkSession, source: str) -> DataFrame:
    columns = ["txn_id", "subscription_id", "merchant_id", "kind", "txn_ts", "amount"]
    return toll_trip_matrix(current_versions(Tables(spark, source).toll_txns, columns))
