"""Monthly billable tag snapshot: one billable row per tag for the month, for the sponsor.

From the saved monthly snapshot, the rows flagged billable for one period are relabelled (campaign
codes outside the sponsored campaign become the fallback label), their order date is raised to the
programme start, the last transaction date to the activation date, and one row per tag is kept:
the one with the latest order, where a missing order date ranks first.

The same rows feed three outputs: the monthly ``,`` export with its log, the weekly ``;`` CSV, and a
backfill table partitioned by year and month.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.config import SnapshotConfig
from tagledger.functions.columns import clamp_floor, label_by_pattern, lit_date
from tagledger.operators.dedup import latest_per_key
from tagledger.session import checkpoint_dir
from tagledger.sinks.exports import (
    MAX_FILE_BYTES,
    append_export_log,
    dated_name,
    export_csv,
    export_delimited,
)
from tagledger.sinks.periods import replace_periods
from tagledger.sources.audit import require_declared
from tagledger.sources.tables import Tables, read_if_present

SNAPSHOT_COLUMNS = [
    "ref_year",
    "ref_month",
    "campaign",
    "bin",
    "tag_id",
    "order_date",
    "activation_date",
    "plan_name",
    "tag_status",
    "last_txn_date",
    "channel",
    "remuneration",
    "document",
    "rn",
]


def snapshot_rows(snapshots: DataFrame, cfg: SnapshotConfig) -> DataFrame:
    """Billable rows with the campaign relabelled and both dates clamped (all periods)."""
    return snapshots.where(F.col("billable") == 1).select(
        "ref_year",
        "ref_month",
        label_by_pattern("campaign", [cfg.campaign_ilike], cfg.campaign_fallback, ignore_case=True)
        .alias("campaign"),
        "bin",
        "tag_id",
        F.col("order_date").alias("raw_order_date"),
        clamp_floor("order_date", lit_date(cfg.order_date_floor)).alias("order_date"),
        F.col("offer_activation_date").alias("activation_date"),
        "plan_name",
        "tag_status",
        clamp_floor("last_txn_date", F.col("offer_activation_date")).alias("last_txn_date"),
        "channel",
        "remuneration",
        "document",
    )


def latest_order_per_tag(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the latest raw order date, a NULL date first; then rn = 1."""
    picked = latest_per_key(rows, keys, "raw_order_date", nulls_win=True)
    return picked.withColumn("rn", F.lit(1)).select(*SNAPSHOT_COLUMNS)


def monthly_tag_snapshot(snapshots: DataFrame, as_of: date, cfg: SnapshotConfig) -> DataFrame:
    """The snapshot of ``as_of``'s month (the export is named after the day before)."""
    period = snapshots.where(
        (F.col("ref_year") == as_of.year) & (F.col("ref_month") == as_of.month)
    )
    return latest_order_per_tag(snapshot_rows(period, cfg), ["tag_id"])


def snapshot_backfill(snapshots: DataFrame, cfg: SnapshotConfig) -> DataFrame:
    """The monthly snapshot of every period present, one row per (year, month, tag)."""
    dated = snapshots.where(F.col("ref_year").isNotNull() & F.col("ref_month").isNotNull())
    return latest_order_per_tag(snapshot_rows(dated, cfg), ["ref_year", "ref_month", "tag_id"])


def run_monthly_tag_snapshot(
    spark: SparkSession, source: str, cfg: SnapshotConfig = SnapshotConfig()
) -> DataFrame:
    return monthly_tag_snapshot(Tables(spark, source).tag_snapshots, cfg.as_of, cfg)


def run_snapshot_backfill(
    spark: SparkSession, source: str, cfg: SnapshotConfig = SnapshotConfig()
) -> DataFrame:
    return snapshot_backfill(Tables(spark, source).tag_snapshots, cfg)


def export_monthly_tag_snapshot(
    spark: SparkSession,
    source: str,
    folder: str,
    log_path: str,
    cfg: SnapshotConfig = SnapshotConfig(),
    *,
    suffix: str = "_tags_active_inactive",
    label: str = "Tag snapshot",
    exported_at: datetime | None = None,
    run_id: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Write the month's snapshot as ``,``-delimited text named after D, then log the export.

    The log row is appended only after the write succeeded; a same-day rerun replaces the export
    and adds a second log row, as a rerun should be visible, unless it repeats the ``run_id`` of the first.
    """
    require_declared(spark, source, ["tag_snapshots"])
    rows = run_monthly_tag_snapshot(spark, source, cfg)
    dest = f"{folder.rstrip('/')}/{dated_name(cfg.as_of, suffix)}"
    export_delimited(rows, [dest], ",", max_bytes=max_bytes)
    append_export_log(spark, log_path, dest, label, exported_at or datetime.now(), run_id)
    return dest


def export_weekly_tag_snapshot_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    cfg: SnapshotConfig = SnapshotConfig(),
    *,
    max_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Write the month's snapshot as a quoted ``;`` CSV to a fixed destination (no log)."""
    require_declared(spark, source, ["tag_snapshots"])
    export_csv(run_monthly_tag_snapshot(spark, source, cfg), destination, ";", max_bytes=max_bytes)
    return destination


def write_snapshot_backfill(rows: DataFrame, path: str, periods: list[tuple[int, int]] | None = None) -> None:
    """Save snapshot rows as a table partitioned by year and month.

    Only ``periods``, by default those present in ``rows``, are replaced, so rebuilding one month leaves every
    other month untouched; a month that no longer has rows becomes empty.
    """
    replace_periods(rows, path, periods)


def run_saved_snapshot_backfill(
    spark: SparkSession, source: str, cfg: SnapshotConfig = SnapshotConfig()
) -> DataFrame:
    """The backfill as a table in a new shared folder, read from there."""
    path = f"{checkpoint_dir(spark)}/snapshots-{uuid.uuid4().hex}"
    rows = run_snapshot_backfill(spark, source, cfg)
    write_snapshot_backfill(rows, path)
    written = read_if_present(spark, path, rows.schema)
    return rows if written is None else written.select(*SNAPSHOT_COLUMNS)
