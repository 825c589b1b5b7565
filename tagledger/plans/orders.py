"""Order counter extract: approved campaign orders with delivery and activation dates, numbered.

Orders of D's month and the six months before it (D = the day before the run date) are paired with
every shipped tag of the order, then with the latest activation of each tag matched by tag code
ignoring case. One row is kept per order, the earliest activated (an activated row wins over one
without activation), and the rows are numbered 1..N by order number without funnelling the table
through one task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.config import OrderExtractConfig
from tagledger.functions.columns import day_of, lit_ts, matches, payment_label
from tagledger.operators.dedup import earliest_per_key, latest_per_key
from tagledger.operators.sequence import global_sequence
from tagledger.sinks.exports import MAX_FILE_BYTES, append_export_log, dated_name, export_delimited
from tagledger.sources.audit import require_declared
from tagledger.sources.tables import Tables

APPROVED_COLUMNS = [
    "order_no",
    "campaign",
    "order_date",
    "delivery_date",
    "nfc",
    "auto_activation",
    "channel",
    "document",
    "payment_method",
    "is_replacement",
    "is_free",
]

EXTRACT_COLUMNS = [
    "row_no",
    "order_no",
    "campaign",
    "order_date",
    "delivery_date",
    "activation_date",
    "channel",
    "document",
    "payment_method",
    "auto_activation",
    "is_replacement",
    "free_shipping",
]


def window_start(as_of: date, months_back: int) -> date:
    """First day of the month ``months_back`` months before D's month."""
    d = as_of - timedelta(days=1)
    months = d.year * 12 + (d.month - 1) - months_back
    return date(months // 12, months % 12 + 1, 1)


def approved_orders(
    orders: DataFrame, shipments: DataFrame, as_of: date, cfg: OrderExtractConfig
) -> DataFrame:
    """Approved campaign orders of the window from allowed origins, one row per shipped tag."""
    start = window_start(as_of, cfg.months_back)
    o = orders.where(
        F.col("status").isin(*cfg.statuses)
        & matches("campaign", cfg.campaign_ilike, ignore_case=True)
        & F.col("origin_id").isin(*cfg.origins)
        & (F.col("ordered_ts") >= lit_ts(start))
        & (F.col("ordered_ts") < lit_ts(as_of))
    )
    s = shipments.select("order_no", "delivered_ts", "nfc")
    replacement = F.col("replaced_id").isNotNull() | F.col("is_replacement").eqNullSafe(True)
    paid = (
        (F.col("amount_cents") != 0) | F.col("amount_cents").isNull() | (F.col("order_total") != 0)
    )
    return (
        o.join(s, "order_no", "left")
        .select(
            "order_no",
            "campaign",
            day_of("ordered_ts").alias("order_date"),
            day_of("delivered_ts").alias("delivery_date"),
            "nfc",
            "auto_activation",
            "channel",
            "document",
            payment_label("payment_method_id").alias("payment_method"),
            F.when(replacement, 1).otherwise(0).alias("is_replacement"),
            F.when(paid, 0).otherwise(1).alias("is_free"),
        )
        .distinct()
    )


def latest_activation_per_tag(activations: DataFrame, as_of: date) -> DataFrame:
    """Per tag, the activation with the latest time before ``as_of``: (nfc key, activation date)."""
    before = activations.where(F.col("activated_ts") < lit_ts(as_of)).select(
        "tag_id", "activated_ts", "nfc"
    )
    latest = latest_per_key(before, ["tag_id"], "activated_ts", nulls_win=False)
    return latest.select(
        F.upper("nfc").alias("_nfc_key"), day_of("activated_ts").alias("activation_date")
    ).where(F.col("_nfc_key").isNotNull())


def attach_activation(approved: DataFrame, activations: DataFrame, as_of: date) -> DataFrame:
    """Each approved row with the activation date of its tag code, or NULL."""
    acts = latest_activation_per_tag(activations, as_of)
    keyed = approved.withColumn("_nfc_key", F.upper("nfc"))
    return keyed.join(acts, "_nfc_key", "left").drop("_nfc_key").distinct()


def order_extract_rows(attached: DataFrame, cfg: OrderExtractConfig) -> DataFrame:
    """One row per order (earliest activation, NULL last) cast to the extract's columns."""
    one = earliest_per_key(attached, ["order_no"], "activation_date", nulls_win=False)
    is_replacement = F.col("is_replacement") == 1
    if cfg.free_shipping_from == "price":
        free = F.when(is_replacement, F.col("is_free") == 1)
    else:
        free = is_replacement
    return one.select(
        "order_no",
        "campaign",
        "order_date",
        "delivery_date",
        "activation_date",
        "channel",
        "document",
        "payment_method",
        "auto_activation",
        is_replacement.alias("is_replacement"),
        free.alias("free_shipping"),
    )


def order_counter_extract(
    orders: DataFrame,
    shipments: DataFrame,
    activations: DataFrame,
    as_of: date,
    cfg: OrderExtractConfig,
) -> DataFrame:
    approved = approved_orders(orders, shipments, as_of, cfg)
    rows = order_extract_rows(attach_activation(approved, activations, as_of), cfg)
    return global_sequence(rows, ["order_no"], name="row_no").select(*EXTRACT_COLUMNS)


def run_approved_orders(
    spark: SparkSession, source: str, cfg: OrderExtractConfig = OrderExtractConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return approved_orders(t.tag_orders, t.shipment_tags, cfg.as_of, cfg).select(*APPROVED_COLUMNS)


def run_order_counter_extract(
    spark: SparkSession, source: str, cfg: OrderExtractConfig = OrderExtractConfig()
) -> DataFrame:
    t = Tables(spark, source)
    return order_counter_extract(t.tag_orders, t.shipment_tags, t.activations, cfg.as_of, cfg)


def run_order_counter_extract_price_free(
    spark: SparkSession,
    source: str,
    cfg: OrderExtractConfig = OrderExtractConfig(free_shipping_from="price"),
) -> DataFrame:
    return run_order_counter_extract(spark, source, cfg)


def export_order_counter_extract(
    spark: SparkSession,
    source: str,
    destinations: list[str],
    log_path: str,
    cfg: OrderExtractConfig = OrderExtractConfig(),
    *,
    suffix: str = "_order_counters",
    label: str = "Order counters",
    exported_at: datetime | None = None,
    run_id: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> list[str]:
    """Write the extract, sorted by number, to every destination folder; log the first one.

    The rows are computed once; the log row is appended only after all writes succeeded, and once per
    ``run_id`` if one is given.
    """
    require_declared(spark, source, ["tag_orders", "shipment_tags", "activations"])
    rows = run_order_counter_extract(spark, source, cfg)
    name = dated_name(cfg.as_of, suffix)
    paths = [f"{d.rstrip('/')}/{name}" for d in destinations]
    export_delimited(rows, paths, ",", max_bytes=max_bytes, order=["row_no"])
    append_export_log(spark, log_path, paths[0], label, exported_at or datetime.now(), run_id)
    return paths


def order_fulfilment_lag(extract_rows: DataFrame) -> DataFrame:
    """Per order month: orders, how many were delivered and activated, and the approximate median
    and 90th percentile of days from order to delivery and from delivery to activation.

    Percentiles keep a bounded summary per month (``percentile_approx``), so a busy month costs no
    more memory than a quiet one.
    """
    to_delivery = F.datediff("delivery_date", "order_date")
    to_activation = F.datediff("activation_date", "delivery_date")
    grouped = extract_rows.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_date").alias("delivered"),
        F.count("activation_date").alias("activated"),
        F.percentile_approx(to_delivery, [0.5, 0.9], 10_000).alias("_d"),
        F.percentile_approx(to_activation, [0.5, 0.9], 10_000).alias("_a"),
    )
    return grouped.select(
        "month",
        "orders",
        "delivered",
        "activated",
        F.col("_d")[0].alias("delivery_days_p50"),
        F.col("_d")[1].alias("delivery_days_p90"),
        F.col("_a")[0].alias("activation_days_p50"),
        F.col("_a")[1].alias("activation_days_p90"),
    )


def run_order_fulfilment_lag(
    spark: SparkSession, source: str, cfg: OrderExtractConfig = OrderExtractConfig()
) -> DataFrame:
    t = Tables(spark, source)
    approved = approved_orders(t.tag_orders, t.shipment_tags, cfg.as_of, cfg)
    rows = order_extract_rows(attach_activation(approved, t.activations, cfg.as_of), cfg)
    return order_fulfilment_lag(rows)
