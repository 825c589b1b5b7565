"""Every batch report by name, and a command line to run one into a Parquet folder.

    python -m tagledger.catalog <report> <tables folder> <output folder> [--as-of YYYY-MM-DD]

Reports that take a run date use the configuration defaults with ``--as-of`` replacing the date.
The output folder is written in overwrite mode.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tagledger.plans import (
    billing, chains, charges, clones, cohorts, identity, movement, occupancy, orders, parking, partners, reach,
    risk, settlement, snapshot, trips, usage,
)
from tagledger.session import apply_recommended
from tagledger.sources import audit

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "approved_orders": orders.run_approved_orders,
    "order_counter_extract": orders.run_order_counter_extract,
    "order_counter_extract_price_free": orders.run_order_counter_extract_price_free,
    "order_fulfilment_lag": orders.run_order_fulfilment_lag,
    "monthly_tag_snapshot": snapshot.run_monthly_tag_snapshot,
    "monthly_tag_snapshot_backfill": snapshot.run_snapshot_backfill,
    "cohort_entries": cohorts.run_cohort_entries,
    "replacement_cohorts": cohorts.run_replacement_cohorts,
    "individual_activations": billing.run_individual_activations,
    "customer_documents": billing.run_customer_documents,
    "approved_card_tokens": billing.run_approved_card_tokens,
    "enrich_orders": billing.run_enrich_orders,
    "attribute_origin": billing.run_attribute_origin,
    "replacement_candidates": billing.run_replacement_candidates,
    "one_tag_per_order": billing.run_one_tag_per_order,
    "one_tag_per_order_prefer_activated": billing.run_one_tag_per_order_prefer_activated,
    "activation_for_order": billing.run_activation_for_order,
    "card_bin_at_order": billing.run_card_bin_at_order,
    "classify_eligibility": billing.run_classify_eligibility,
    "billing_timeline": billing.run_billing_timeline,
    "limit_free_replacements": billing.run_limit_free_replacements,
    "sponsor_invoice_summary": billing.run_sponsor_invoice_summary,
    "replacement_billing": billing.run_replacement_billing,
    "replacement_history_refresh": billing.run_replacement_history_refresh,
    "replacement_billing_backfill": billing.run_replacement_billing_backfill,
    "replacement_chain_resolution": chains.run_replacement_chain_resolution,
    "replacement_risk_scores": risk.run_replacement_risk_scores,
    "parking_revenue_monthly": parking.run_parking_revenue_monthly,
    "parking_revenue_monthly_totals": parking.run_parking_revenue_monthly_totals,
    "parking_revenue_all_groups": parking.run_parking_revenue_all_groups,
    "parking_month_coverage": parking.run_parking_month_coverage,
    "parking_month_coverage_all_groups": parking.run_parking_month_coverage_all_groups,
    "parking_activity_feed": parking.run_parking_activity_feed,
    "parking_auth_reconciliation": parking.run_parking_auth_reconciliation,
    "txn_upsert_latest": usage.run_txn_upsert_latest,
    "daily_merchant_totals": usage.run_daily_merchant_totals,
    "subscription_monthly_usage": usage.run_subscription_monthly_usage,
    "cloned_tag_suspects": clones.run_cloned_tag_suspects,
    "merchant_settlement_adjustments": settlement.run_merchant_settlement_adjustments,
    "partner_parking_statement": partners.run_partner_parking_statement,
    "subscription_base_movement": movement.run_subscription_base_movement,
    "partner_members": partners.run_partner_members,
    "inactive_tag_charges": charges.run_inactive_tag_charges,
    "merchant_reach_rollup": reach.run_merchant_reach_rollup,
    "parking_peak_occupancy": occupancy.run_parking_peak_occupancy,
    "toll_trip_matrix": trips.run_toll_trip_matrix,
    "customer_identity_resolution": identity.run_customer_identity_resolution,
    "quarantine_bad_txns": usage.run_quarantine_bad_txns,
    "approx_distinct_subscriptions": usage.run_approx_distinct_subscriptions,
    "approx_ticket_percentiles": usage.run_approx_ticket_percentiles,
    "input_schema_audit": audit.run_input_schema_audit,
}


def run_report(spark: SparkSession, name: str, source: str, as_of: date | None = None) -> DataFrame:
    """The named report over the tables in ``source``, for ``as_of`` when the report takes one."""
    fn = REPORTS[name]
    if as_of is None:
        return fn(spark, source)
    params = inspect.signature(fn).parameters
    if "cfg" in params and params["cfg"].default is not inspect.Parameter.empty:
        return fn(spark, source, dataclasses.replace(params["cfg"].default, as_of=as_of))
    if "as_of" in params:
        return fn(spark, source, as_of=as_of)
    return fn(spark, source)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one report into a Parquet folder.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("source", help="folder holding <table>.parquet for every input")
    parser.add_argument("output", help="Parquet folder to write (overwritten)")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tagledger-{args.report}").getOrCreate()
    apply_recommended(spark)
    run_report(spark, args.report, args.source, args.as_of).write.mode("overwrite").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
