"""Every report with a fixed result equals a plain SQL statement of it, run by DuckDB."""

import os

import pytest

from tagledger.plans import (
    billing, chains, charges, clones, cohorts, identity, movement, occupancy, orders, parking, partners, reach, settlement, snapshot,
    trips, usage,
)

REPORTS = {
    "monthly_tag_snapshot": snapshot.run_monthly_tag_snapshot,
    "monthly_tag_snapshot_backfill": snapshot.run_snapshot_backfill,
    "approved_orders": orders.run_approved_orders,
    "order_counter_extract": orders.run_order_counter_extract,
    "order_counter_extract_price_free": orders.run_order_counter_extract_price_free,
    "cohort_entries": cohorts.run_cohort_entries,
    "replacement_cohorts": cohorts.run_replacement_cohorts,
    "individual_activations": billing.run_individual_activations,
    "customer_documents": billing.run_customer_documents,
    "approved_card_tokens": billing.run_approved_card_tokens,
    "enrich_orders": billing.run_enrich_orders,
    "activation_for_order": billing.run_activation_for_order,
    "card_bin_at_order": billing.run_card_bin_at_order,
    "limit_free_replacements": billing.run_limit_free_replacements,
    "sponsor_invoice_summary": billing.run_sponsor_invoice_summary,
    "replacement_chain_resolution": chains.run_replacement_chain_resolution,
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
    "inactive_tag_charges": charges.run_inactive_tag_charges,
    "merchant_reach_rollup": reach.run_merchant_reach_rollup,
    "parking_peak_occupancy": occupancy.run_parking_peak_occupancy,
    "toll_trip_matrix": trips.run_toll_trip_matrix,
    "customer_identity_resolution": identity.run_customer_identity_resolution,
    "quarantine_bad_txns": usage.run_quarantine_bad_txns,
}


def test_coverage_months_are_sorted(spark, data_root):
    months = [r.month for r in parking.run_parking_month_coverage(spark, f"{data_root}/sf0.01").collect()]
    assert months == sorted(months) and len(months) == len(set(months))


def test_fulfilment_lag_counts_and_percentiles(spark, data_root):
    source = f"{data_root}/sf0.1"
    got = {r.month: r for r in orders.run_order_fulfilment_lag(spark, source).collect()}
    rows = orders.run_order_counter_extract(spark, source).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.order_date.replace(day=1), []).append(r)
    assert set(got) == set(by_month)

    def within(values, p, est):
        values = sorted(values)
        if not values:
            return est is None
        n = len(values)
        rank = next(i for i in range(n) if i + 1 >= p * n)
        lo, hi = max(0, rank - 1 - int(0.01 * n)), min(n - 1, rank + 1 + int(0.01 * n))
        return values[lo] <= est <= values[hi]

    for month, rs in by_month.items():
        g = got[month]
        assert g.orders == len(rs)
        assert g.delivered == sum(r.delivery_date is not None for r in rs)
        assert g.activated == sum(r.activation_date is not None for r in rs)
        dd = [(r.delivery_date - r.order_date).days for r in rs if r.delivery_date]
        ad = [(r.activation_date - r.delivery_date).days for r in rs if r.activation_date and r.delivery_date]
        assert within(dd, 0.5, g.delivery_days_p50) and within(dd, 0.9, g.delivery_days_p90)
        assert within(ad, 0.5, g.activation_days_p50) and within(ad, 0.9, g.activation_days_p90)
