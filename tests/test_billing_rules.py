"""Billing rules on small made-up rows, each checked against a direct reading of the rule."""

import random
from datetime import date, datetime, timedelta


from tagledger.plans.billing import card_at_order, limit_free_replacements, one_tag_per_order


def _add_months(d, n):
    m = d.year * 12 + d.month - 1 + n
    y, mo = divmod(m, 12)
    mo += 1
    for day in (d.day, 30, 29, 28):
        try:
            return date(y, mo, day)
        except ValueError:
            continue


def test_free_replacement_rule_equals_its_definition(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        rows.append((
            2024,
            rnd.randint(1, 12),
            rnd.randint(100, 400),
            date(2022, 1, 1) + timedelta(days=rnd.randint(0, 900)),
            rnd.choice([None] + list(range(1, 15))),
            rnd.choice(["ok", "ok", "ok", "customer_paid", "repeat_free"]),
        ))
    rows += [rows[0], rows[1]]  # repeated rows
    rows += [(2024, 2, 500, date(2024, 3, 31), 900, "ok"), (2024, 2, 501, date(2023, 3, 31), 900, "ok"),
             (None, None, 502, date(2024, 2, 29), 901, "ok"), (2024, 2, 503, date(2023, 2, 28), 901, "ok"),
             (2024, 2, 600, date(2023, 2, 28), 902, "ok"), (2024, 2, 601, date(2024, 2, 29), 902, "ok"),
             (2024, 2, 700, date(2023, 2, 27), 903, "ok"), (2024, 2, 701, date(2024, 2, 29), 903, "ok")]
    schema = "ref_year int, ref_month int, order_no long, order_date date, root_id long, reason string"
    df = spark.createDataFrame(rows, schema)
    got = limit_free_replacements(df).collect()

    def verdict(r):
        no, d, root, reason = r[2], r[3], r[4], r[5]
        if reason != "ok" or root is None or no is None:
            return reason
        blocked = any(s[5] == "ok" and s[4] == root and s[2] is not None and s[2] < no
                      and s[3] >= _add_months(d, -12) for s in rows)
        return "repeat_free" if blocked else "ok"

    expected = sorted(((r[2], r[3], r[4], verdict(r)) for r in rows), key=str)
    assert sorted(((r.order_no, r.order_date, r.root_id, r.reason) for r in got), key=str) == expected
    prices = sorted(((r.order_no, r.sponsor_amount) for r in got), key=str)
    assert prices == sorted(((r[2], {"ok": 8, "repeat_free": 0}.get(verdict(r)) if r[5] == "ok" else None) for r in rows), key=str)
    amounts = {(r.order_no, r.root_id): r.reason for r in got}
    assert amounts[(500, 900)] == "ok"  # lowest number of its contract
    assert amounts[(501, 900)] == "repeat_free"  # a lower number dated later still blocks
    assert amounts[(503, 901)] == "repeat_free"
    assert amounts[(601, 902)] == "repeat_free"  # Feb 29 minus 12 months clamps to Feb 28, inclusive
    assert amounts[(701, 903)] == "ok"


def test_token_with_null_bin_blocks_stored_card(spark):
    orders = spark.createDataFrame(
        [(1, "123", date(2024, 6, 10)), (2, "456", date(2024, 6, 10)), (3, "789", date(2024, 6, 10))],
        "order_no long, document string, order_date date",
    )
    bridge = spark.createDataFrame([(11, "123"), (12, "456"), (13, "789"), (14, "456")], "customer_id long, document string")
    tokens = spark.createDataFrame(
        [(5, "00000000000123", None, "credit", "Approved", datetime(2024, 6, 1)),
         (6, "00000000000456", "999999", "credit", "Approved ", datetime(2024, 6, 1)),  # not exactly Approved
         (7, "00000000000456", "888888", "credit", "Approved", datetime(2024, 6, 11))],  # after the order
        "token_id long, document string, bin string, payment_method string, result string, created_ts timestamp_ntz",
    )
    cards = spark.createDataFrame(
        [(1, 11, "111111", datetime(2024, 1, 1)), (2, 14, "222222", datetime(2024, 2, 1)),
         (3, 12, "333333", datetime(2024, 1, 1)), (4, 13, "444444", datetime(2024, 6, 20))],
        "card_id long, customer_id long, bin string, created_ts timestamp_ntz",
    )
    got = {r.order_no: (r.bin, r.source) for r in card_at_order(orders, bridge, tokens, cards, date(2024, 7, 1)).collect()}
    assert got == {1: (None, "token"), 2: ("333333", "card")}
    loose = card_at_order(orders, bridge, tokens, cards, date(2024, 7, 1), cards_by_order_date=False)
    assert {r.order_no: r.bin for r in loose.collect()}[3] == "444444"


def test_one_tag_per_order_unactivated_tag_wins_and_null_codes_match(spark):
    rows = [(1, "aa", 5, 50), (1, "bb", None, None), (1, "BB", None, None), (2, None, 3, 30), (2, "cc", 1, 10),
            (3, "dd", 2, 20), (3, "ee", 4, 40)]
    df = spark.createDataFrame(rows, "order_no long, nfc string, replaced_real long, new_real long")
    got = sorted((r.order_no, r.nfc) for r in one_tag_per_order(df).collect())
    assert got == [(1, "BB"), (1, "bb"), (2, None), (3, "ee")]
    preferred = sorted((r.order_no, r.nfc) for r in one_tag_per_order(df, prefer_activated=True).collect())
    assert preferred == [(1, "aa"), (2, None), (3, "ee")]


def test_report_stamps_the_given_run_time(spark, data_root):
    from tagledger.plans.billing import BillingRun
    from tagledger.sources.tables import Tables
    run = BillingRun(Tables(spark, f"{data_root}/sf0.1"), run_ts=datetime(2024, 7, 1, 5, 30))
    stamps = {r.processed_at for r in run.report().select("processed_at").distinct().collect()}
    assert stamps == {datetime(2024, 7, 1, 5, 30)}
