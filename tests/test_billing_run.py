"""A whole billing run over a handful of made-up contracts, worked out by hand."""

from datetime import date, datetime

import pytest

from tagledger.config import BillingConfig
from tagledger.plans import billing
from tagledger.schemas import DECLARED
from tagledger.sources.tables import Tables

GOOD, OTHER = "411111", "999999"
ORDERED, RUN = datetime(2024, 6, 5, 9), datetime(2024, 7, 1)
# order number: what is special about it; contract k has root 10 * k, replaced by 10 * k + 1
ORDERS = {
    101: {},
    102: {},  # an earlier free replacement is in the saved verdicts
    103: {"tag_price": 10},
    104: {"channel": "Helpdesk"},
    105: {"replaced_id": None},
    106: {},  # pays with a card that is not on offer
}


def _tables():
    order = {"ordered_ts": ORDERED, "status": 6, "campaign": "OfferLifetime", "channel": "App", "amount_cents": 0, "tag_price": 0,
             "is_replacement": True, "origin_id": 5, "customer_origin": "web", "replacement_fee": 0}
    tables = {name: [] for name in DECLARED}
    for no, special in ORDERS.items():
        k = no - 100
        tag = {"customer_id": k, "is_individual": True, "document": f"{k}00", "root_id": 10 * k, "plan_name": "P", "fee": 1}
        tables["activations"] += [
            tag | {"subscription_id": 10 * k, "tag_id": 1000 * k, "nfc": f"old{k}", "activated_ts": datetime(2021, 5, 1)},
            tag | {"subscription_id": 10 * k + 1, "parent_id": 10 * k, "tag_id": 1000 * k + 1, "nfc": f"NEW{k}", "activated_ts": datetime(2024, 6, 9)}]
        tables["tag_orders"].append(order | {"order_no": no, "sales_order_id": no, "document": f"{k}00".zfill(11), "replaced_id": 10 * k} | special)
        tables["shipment_tags"].append({"shipment_id": no, "order_no": no, "nfc": f"new{k}"})
        tables["card_tokens"].append({"token_id": k, "document": f"{k}00".zfill(14), "bin": OTHER if k == 6 else GOOD, "payment_method": "credit",
                                      "result": "Approved", "created_ts": datetime(2024, 1, 1)})
    # The first contract came with a campaign order, the second from an event.
    tables["tag_orders"].append(order | {"order_no": 50, "ordered_ts": datetime(2024, 5, 2), "is_replacement": False})
    tables["shipment_tags"].append({"shipment_id": 50, "order_no": 50, "nfc": "OLD1"})
    tables["promo_tags"].append({"nfc": "OLD2", "campaign": "Festival Summer"})
    tables["bin_offers"] += [{"offer_id": 315, "kind": "Bin", "value": GOOD}, {"offer_id": 1, "kind": "Bin", "value": OTHER}]
    saved = {"ref_year": 2024, "order_date": date(2024, 2, 3), "reason": "ok"}
    tables["replacement_log"] += [saved | {"ref_month": 2, "order_no": 60, "root_id": 20}, saved | {"ref_month": 6, "order_no": 61, "root_id": 10}]
    return tables


def _write(spark, folder, tables):
    for name, rows in tables.items():
        names = DECLARED[name].fieldNames()
        money = {f.name for f in DECLARED[name].fields if f.dataType.typeName() == "decimal"}
        text = [[str(r[c]) if c in money and c in r else r.get(c) for c in names] for r in rows]
        loose = ", ".join(f"`{f.name}` {'string' if f.name in money else f.dataType.simpleString()}" for f in DECLARED[name].fields)
        table = spark.createDataFrame(text, loose)
        for c in money:
            table = table.withColumn(c, table[c].cast(DECLARED[name][c].dataType))
        table.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("billing"))
    _write(spark, folder, _tables())
    return folder


REASONS = {101: "ok", 102: "repeat_free", 103: "customer_paid", 104: "helpdesk", 105: "no_replaced_id", 106: "invalid_card"}
AMOUNTS = {"ok": 8, "repeat_free": 0}


def _expected_report():
    rows = set()
    for no, reason in REASONS.items():
        k, known = no - 100, no != 105
        rows.add((2024, 6, OTHER if k == 6 else GOOD, 1000 * k if known else None, date(2024, 6, 5), 1000 * k + 1, date(2024, 6, 9),
                  ("campaign" if k == 1 else "legacy") if known else None, 10 * k if known else None, no, AMOUNTS.get(reason),
                  0 if no == 103 else 1, reason, RUN))
    return rows


def test_report_gives_each_reason(spark, source):
    got = [tuple(r) for r in billing.run_replacement_billing(spark, source).collect()]
    assert len(got) == 6 and set(got) == _expected_report()


def test_origins_follow_the_root(spark, source):
    got = {tuple(r) for r in billing.run_attribute_origin(spark, source).collect()}
    assert got == {(10 * k + i, 10 * k, k, f"{k}00", "campaign" if k == 1 else "legacy", date(2021, 10, 1)) for k in range(1, 7) for i in (0, 1)}


def test_candidates_carry_the_activation_they_led_to(spark, source):
    got = {(r.order_no, r.new_real, r.replaced_real, r.replaced_id) for r in billing.run_replacement_candidates(spark, source).collect()}
    assert got == {(no, 10 * (no - 100) + 1, 10 * (no - 100), None if no == 105 else 10 * (no - 100)) for no in ORDERS}


def test_verdicts_before_and_after_the_yearly_rule(spark, source):
    classified = {r.order_no: (r.reason, r.billable, r.bin_on_offer) for r in billing.run_classify_eligibility(spark, source).collect()}
    assert classified == {no: ("ok", 1, True) if no < 103 else (REASONS[no], 0, no != 106) for no in ORDERS}
    timeline = {(r.order_no, r.reason, r.root_id) for r in billing.run_billing_timeline(spark, source).collect()}
    roots = {no: None if no == 105 else 10 * (no - 100) for no in ORDERS}
    assert timeline == {(no, classified[no][0], roots[no]) for no in ORDERS} | {(60, "ok", 20)}
    history = {(r.ref_month, r.order_no, r.reason, r.root_id) for r in billing.run_replacement_history_refresh(spark, source).collect()}
    assert history == {(6, no, REASONS[no], roots[no]) for no in ORDERS} | {(2, 60, "ok", 20)}


def test_backfill_starts_with_the_oldest_order(spark, source, monkeypatch):
    billed = []
    run_months = billing.run_months
    monkeypatch.setattr(billing, "run_months", lambda *ends: billed.extend(run_months(*ends)) or billed)
    got = {tuple(r) for r in billing.run_replacement_billing_backfill(spark, source).collect()}
    assert billed == [date(2024, 6, 1), date(2024, 7, 1)]
    assert {r[:-1] for r in got} == {r[:-1] for r in _expected_report()}


def test_backfill_reads_earlier_verdicts_in_a_fixed_number_of_steps(spark, scratch):
    """The second order is a repeat, so it does not block the third; nor does a saved verdict that the backfill renewed."""
    tables = _tables()
    order = next(o for o in tables["tag_orders"] if o["order_no"] == 101)
    dates = {210: datetime(2022, 6, 5), 220: datetime(2023, 5, 20), 230: datetime(2024, 5, 12), 240: datetime(2024, 5, 13)}
    tables["tag_orders"] = [order | {"order_no": no, "sales_order_id": no, "ordered_ts": at} for no, at in dates.items()]
    tables["shipment_tags"] = [{"shipment_id": no, "order_no": no, "nfc": f"n{no}"} for no in dates]
    tables["card_tokens"][0]["created_ts"] = datetime(2022, 1, 1)
    tables["replacement_log"] = [{"ref_year": 2023, "ref_month": 5, "order_no": 215, "order_date": date(2023, 5, 25), "root_id": 10, "reason": "ok"}]
    _write(spark, scratch, tables)

    def backfilled(first_month):
        group = f"backfill since {first_month}"
        spark.sparkContext.setJobGroup(group, group)
        rows = billing.run_replacement_billing_backfill(spark, scratch, first_month=first_month).collect()
        return {(r.ref_year, r.ref_month, r.order_no, r.reason, r.processed_at) for r in rows}, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    found, jobs = backfilled(date(2022, 6, 1))
    assert found == {
        (2022, 6, 210, "ok", datetime(2022, 7, 1)), (2023, 5, 220, "repeat_free", datetime(2023, 6, 1)),
        (2024, 5, 230, "ok", datetime(2024, 6, 1)), (2024, 5, 240, "repeat_free", datetime(2024, 6, 1))}
    again, more_months = backfilled(date(2015, 1, 1))
    assert again == found and more_months <= jobs + 5


def test_a_saved_campaign_table_gives_the_same_report(spark, source, scratch):
    t, path = Tables(spark, source), f"{scratch}/campaigns"
    billing.save_tag_campaigns(t, path, BillingConfig(as_of=date(2024, 6, 1)), all_months=True)
    before = spark.read.parquet(path).count()
    billing.save_tag_campaigns(t, path)
    billing.save_tag_campaigns(t, path)  # a rerun changes nothing
    saved = spark.read.parquet(path)
    assert before == 1 and {(r.nfc, r.ref_month) for r in saved.collect()} == {("OLD1", 5)} | {(f"NEW{k}", 6) for k in range(1, 7)}
    run = billing.BillingRun(t, campaigns=saved)
    assert {tuple(r) for r in run.report().collect()} == _expected_report()
