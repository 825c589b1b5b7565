"""Physical plans of the batch reports: no pairwise joins, no Python in the hot path, no single
partition over fact rows, and filters and column pruning pushed into the scans."""

import re
from collections import defaultdict
from datetime import date

import pytest

from tagledger.plans import billing, chains, cohorts, orders, parking, reach, snapshot, usage

BATCH = {
    "monthly_tag_snapshot": snapshot.run_monthly_tag_snapshot,
    "monthly_tag_snapshot_backfill": snapshot.run_snapshot_backfill,
    "approved_orders": orders.run_approved_orders,
    "order_counter_extract": orders.run_order_counter_extract,
    "cohort_entries": cohorts.run_cohort_entries,
    "replacement_cohorts": cohorts.run_replacement_cohorts,
    "enrich_orders": billing.run_enrich_orders,
    "attribute_origin": billing.run_attribute_origin,
    "activation_for_order": billing.run_activation_for_order,
    "card_bin_at_order": billing.run_card_bin_at_order,
    "limit_free_replacements": billing.run_limit_free_replacements,
    "replacement_billing": billing.run_replacement_billing,
    "replacement_history_refresh": billing.run_replacement_history_refresh,
    "replacement_chain_resolution": chains.run_replacement_chain_resolution,
    "parking_revenue_monthly": parking.run_parking_revenue_monthly,
    "parking_revenue_all_groups": parking.run_parking_revenue_all_groups,
    "parking_month_coverage": parking.run_parking_month_coverage,
    "parking_activity_feed": parking.run_parking_activity_feed,
    "parking_auth_reconciliation": parking.run_parking_auth_reconciliation,
    "txn_upsert_latest": usage.run_txn_upsert_latest,
    "daily_merchant_totals": usage.run_daily_merchant_totals,
    "subscription_monthly_usage": usage.run_subscription_monthly_usage,
    "quarantine_bad_txns": usage.run_quarantine_bad_txns,
    "approx_distinct_subscriptions": usage.run_approx_distinct_subscriptions,
    "approx_ticket_percentiles": usage.run_approx_ticket_percentiles,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_plan_has_no_pairwise_join_or_python(spark, data_root, name):
    plan = _plan(BATCH[name](spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def _gathers(plan: str) -> list[str]:
    """Single-partition exchanges, except those merging a runtime bloom filter, a fixed-size
    sketch that the optimizer builds to prune a join's large side."""
    lines = plan.splitlines()
    return [
        line for i, line in enumerate(lines)
        if "SinglePartition" in line and "bloom_filter_agg" not in lines[i - 1]
    ]


@pytest.mark.parametrize("name", sorted(set(BATCH) - {"order_counter_extract", "parking_month_coverage"}))
def test_no_single_partition_exchange(spark, data_root, name):
    plan = _plan(BATCH[name](spark, f"{data_root}/sf0.001"))
    assert not _gathers(plan), name


def test_numbering_gathers_only_range_counts(spark, data_root):
    plan = _plan(orders.run_order_counter_extract(spark, f"{data_root}/sf0.001"))
    # The only single-partition step is the window over one count per range.
    assert len(_gathers(plan)) <= 1


def test_revenue_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(parking.run_parking_revenue_monthly(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "toll_txns" in line][0]
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(txn_ts), IsNotNull(reference_date), EqualTo(kind,parking)" in scan
    assert "gateway_ref" not in scan and "posted_ts" not in scan


def test_fixed_dimension_is_broadcast(spark, data_root):
    plan = _plan(parking.run_parking_revenue_all_groups(spark, f"{data_root}/sf0.001"))
    assert "BroadcastExchange" in plan


def test_reach_deals_visits_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(reach, "VISITS_TOGETHER", 20)
    rows = [(i % 7 or None, i % 11 or None, 1 + i % 3, date(2023 + i % 2, 1 + i % 12, 1 + i % 5)) for i in range(200)]
    visits = spark.createDataFrame(rows, reach.DAILY)
    found = reach.merchant_reach(visits, spark.createDataFrame([(i, i % 2) for i in range(1, 6)], "merchant_id long, group_id long"))
    expected = defaultdict(lambda: [0, set()])
    for merchant, subscription, count, day in rows:
        group = merchant % 2 if merchant and merchant < 6 else None
        for scope in (("merchant", merchant), ("group", group), ("network", None)):
            for period in (("day", day), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))):
                expected[scope + period][0] += count
                expected[scope + period][1] |= {subscription} - {None}
    assert {tuple(r) for r in found.collect()} == {(*key, count, len(ids)) for key, (count, ids) in expected.items()}
    assert re.search(r"hashpartitioning\(year#\d+, subscription_id#\d+L, 11\)", found._jdf.queryExecution().toString())
