"""Replacement risk: the chance that an active contract's tag is replaced within 12 months.

Each contract (the chain of subscriptions with one root; active while any of them is) is described,
as of a cutoff day, by the plan of its newest active subscription, the channel and
campaign of its customer's first order, its portfolio segment and a usage band (transactions of
the whole chain in the three months before the cutoff). The model is additive log-odds: for every
feature value, the replacement rate among training contracts with that value, smoothed toward the
overall rate, contributes its log-odds difference from the overall rate. Fitting is one
aggregation per feature; scoring is one join to the small weight table and a sum per contract.

Training is point in time: features as of ``as_of - 12 months`` and the outcome observed in the 12
months after it (up to ``as_of``); the fitted weights then score the contracts active at
``as_of`` with features as of ``as_of``.
"""

from __future__ import annotations

import calendar
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.columns import lit_ts, strip_leading_zeros
from tagledger.operators.dedup import earliest_per_key, latest_per_key
from tagledger.sources.tables import Tables

FEATURES = ["plan_name", "channel", "segment", "campaign", "usage_band"]
HORIZON_MONTHS = 12
USAGE_MONTHS = 3


def _shift_months(d: date, n: int) -> date:
    m = d.year * 12 + d.month - 1 + n
    year, month = m // 12, m % 12 + 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def _category(c) -> F.Column:
    """Case, blanks and repeated spaces do not make a new category; NULL is 'unknown'."""
    cleaned = F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))
    return F.coalesce(F.when(cleaned != "", cleaned), F.lit("unknown"))


def contract_features(
    activations: DataFrame, orders: DataFrame, txns: DataFrame, cutoff: date
) -> DataFrame:
    """One row per contract active at ``cutoff`` with its categorical features."""
    at = lit_ts(cutoff)
    active = (
        activations.where(
            F.col("root_id").isNotNull()
            & (F.col("activated_ts") < at)
            & (F.col("cancelled_ts").isNull() | (F.col("cancelled_ts") >= at))
        )
        .select(
            F.col("root_id").alias("contract_id"),
            "activated_ts",
            "document",
            _category(F.col("plan_name")).alias("plan_name"),
            _category(F.col("segment")).alias("segment"),
        )
    )
    contracts = latest_per_key(active, ["contract_id"], "activated_ts")
    first_orders = earliest_per_key(
        orders.where(F.col("ordered_ts") < at).select(
            strip_leading_zeros("document").alias("document"), "ordered_ts", "channel", "campaign"
        ),
        ["document"],
        "ordered_ts",
    ).select(
        "document",
        _category(F.col("channel")).alias("channel"),
        _category(F.col("campaign")).alias("campaign"),
    )
    chain = activations.select("subscription_id", "root_id").where(F.col("root_id").isNotNull())
    recent = txns.where(
        (F.col("txn_ts") >= lit_ts(_shift_months(cutoff, -USAGE_MONTHS))) & (F.col("txn_ts") < at)
    ).select("subscription_id")
    usage = (
        recent.join(chain.distinct(), "subscription_id")
        .groupBy(F.col("root_id").alias("contract_id"))
        .agg(F.count(F.lit(1)).alias("_txns"))
    )
    n = F.coalesce(F.col("_txns"), F.lit(0))
    band = F.when(n == 0, "none").when(n <= 10, "low").when(n <= 50, "mid").otherwise("high")
    return (
        contracts.join(first_orders, "document", "left")
        .join(usage, "contract_id", "left")
        .select(
            "contract_id",
            "plan_name",
            F.coalesce("channel", F.lit("unknown")).alias("channel"),
            "segment",
            F.coalesce("campaign", F.lit("unknown")).alias("campaign"),
            band.alias("usage_band"),
        )
    )


def replacement_outcomes(activations: DataFrame, start: date, months: int = HORIZON_MONTHS) -> DataFrame:
    """Contracts with a replacement activation in ``[start, start + months)``."""
    end = _shift_months(start, months)
    return (
        activations.where(
            F.col("parent_id").isNotNull()
            & F.col("root_id").isNotNull()
            & (F.col("activated_ts") >= lit_ts(start))
            & (F.col("activated_ts") < lit_ts(end))
        )
        .select(F.col("root_id").alias("contract_id"))
        .distinct()
        .withColumn("replaced", F.lit(1))
    )


def labelled(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    return features.join(outcomes, "contract_id", "left").withColumn(
        "replaced", F.coalesce("replaced", F.lit(0))
    )


def _long(features: DataFrame) -> DataFrame:
    """(contract_id, feature, value) rows, five per contract."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return features.select("contract_id", F.explode(pairs).alias("_p")).select(
        "contract_id", "_p.feature", "_p.value"
    )


def fit_weights(train: DataFrame, prior: float = 20.0) -> tuple[float, DataFrame]:
    """Overall log-odds and a (feature, value, weight) table from labelled contracts."""
    base_rate = train.agg(F.avg("replaced")).first()[0] or 0.0
    base_rate = min(max(base_rate, 1e-6), 1 - 1e-6)
    base_logit = math.log(base_rate / (1 - base_rate))
    long = _long(train).join(train.select("contract_id", "replaced"), "contract_id")
    stats = long.groupBy("feature", "value").agg(
        F.sum("replaced").alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    rate = (F.col("_pos") + F.lit(prior * base_rate)) / (F.col("_n") + F.lit(prior))
    weights = stats.select(
        "feature", "value", (F.log(rate / (1 - rate)) - F.lit(base_logit)).alias("weight")
    )
    return base_logit, weights


def score(features: DataFrame, base_logit: float, weights: DataFrame) -> DataFrame:
    """Each contract's probability of a replacement within the horizon."""
    logit = (
        _long(features)
        .join(weights, ["feature", "value"], "left")
        .groupBy("contract_id")
        .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("_w"))
        .select("contract_id", (F.lit(base_logit) + F.col("_w")).alias("_logit"))
    )
    return features.join(logit, "contract_id").select(
        *features.columns, (1 / (1 + F.exp(-F.col("_logit")))).alias("score")
    )


def replacement_risk_scores(
    activations: DataFrame, orders: DataFrame, txns: DataFrame, as_of: date
) -> DataFrame:
    train_at = _shift_months(as_of, -HORIZON_MONTHS)
    train = labelled(
        contract_features(activations, orders, txns, train_at),
        replacement_outcomes(activations, train_at),
    )
    base_logit, weights = fit_weights(train)
    current = contract_features(activations, orders, txns, as_of)
    return score(current, base_logit, weights)


def run_replacement_risk_scores(
    spark: SparkSession, source: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    t = Tables(spark, source)
    return replacement_risk_scores(t.activations, t.tag_orders, t.toll_txns, as_of)
