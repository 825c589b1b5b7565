"""Operators on small hand-built rows, including NULL keys, ties and repeated rows."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from tagledger.operators.chains import resolve_chains
from tagledger.operators.dedup import earliest_per_key, latest_per_key, top_value_per_key
from tagledger.operators.sequence import global_sequence
from tagledger.operators.sets import replace_period, union_with_fallback
from tagledger.operators.temporal import asof_lookup, asof_lookups, month_bucket, prefix_extreme, range_bucket


def test_latest_per_key_null_order_wins_and_null_keys_group(spark):
    rows = [
        (1, date(2024, 1, 1), "a"),
        (1, None, "b"),
        (1, date(2024, 3, 1), "c"),
        (None, date(2024, 1, 1), "d"),
        (None, date(2024, 2, 1), "e"),
        (2, date(2024, 2, 1), "f"),
        (2, date(2024, 2, 1), "f"),
    ]
    df = spark.createDataFrame(rows, "k long, d date, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "d").collect()}
    assert got == {1: "b", None: "e", 2: "f"}
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "d", nulls_win=False).collect()}
    assert got[1] == "c"


def test_earliest_per_key_null_order_loses(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, date(2024, 5, 1), "b"), (2, None, "c")], "k long, d date, v string"
    )
    got = {r.k: r.v for r in earliest_per_key(df, ["k"], "d").collect()}
    assert got == {1: "b", 2: "c"}


def test_top_value_per_key_nulls_first_descending(spark):
    df = spark.createDataFrame(
        [(1, 5, "x"), (1, None, "y"), (2, 5, "x"), (2, 7, "z")], "k long, o long, v string"
    )
    got = {r.k: r.top_value for r in top_value_per_key(df, ["k"], F.col("o"), "v").collect()}
    assert got == {1: "y", 2: "z"}


def test_global_sequence_is_gap_free_for_any_partitioning(spark):
    keys = list(range(0, 3000, 3))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string")
    for parts in (1, 3, 8):
        out = global_sequence(df.repartition(5), ["k"], partitions=parts).collect()
        pairs = sorted((r.row_no, r.k) for r in out)
        assert [p[0] for p in pairs] == list(range(1, len(keys) + 1))
        assert [p[1] for p in pairs] == sorted(keys)


def _brute_asof(probes, events, descending, extreme):
    out = {}
    for pid, key, t in probes:
        cands = [
            v for k, et, v in events
            if key is not None and k == key and et is not None and t is not None
            and ((et >= t) if descending else (et <= t))
        ]
        out[pid] = (max(cands) if extreme == "max" else min(cands)) if cands else None
    return out


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(11)
    keys = ["a", "b", None, "hot"]
    def ts():
        return datetime(2024, rnd.randint(1, 6), rnd.randint(1, 28), rnd.choice([0, 12]))
    probes = [(i, rnd.choice(keys + ["hot"] * 3), ts() if rnd.random() > 0.1 else None) for i in range(120)]
    events = [(rnd.choice(keys + ["hot"] * 3), ts() if rnd.random() > 0.1 else None, rnd.randint(1, 50)) for _ in range(200)]
    pdf = spark.createDataFrame(probes, "pid int, k string, t timestamp_ntz")
    edf = spark.createDataFrame(events, "k string, et timestamp_ntz, v int")
    for descending, extreme in [(False, "max"), (True, "min"), (False, "min"), (True, "max")]:
        got = asof_lookup(pdf, edf, ["k"], "t", "et", F.col("v"), extreme=extreme,
                          descending=descending, bucket=month_bucket, out="m").collect()
        assert {r.pid: r.m for r in got} == _brute_asof(probes, events, descending, extreme)


def test_one_scan_answers_for_several_histories(spark):
    rnd = random.Random(12)
    ts = lambda: datetime(2024, rnd.randint(1, 6), rnd.randint(1, 28)) if rnd.random() > 0.1 else None
    key = lambda: rnd.choice(["a", "b", None, "hot", "hot"])
    probes = [(i, key(), ts()) for i in range(80)]
    events = {name: [(key(), ts(), rnd.randint(1, 50)) for _ in range(size)] for name, size in (("x", 90), ("y", 40), ("none", 0))}
    histories = {name: (spark.createDataFrame(rows, "k string, et timestamp_ntz, v int"), "et", F.col("v")) for name, rows in events.items()}
    pdf = spark.createDataFrame(probes, "pid int, k string, t timestamp_ntz")
    for prune in (True, False):
        got = asof_lookups(pdf, histories, ["k"], "t", extreme="max", descending=False, prune_events=prune)
        assert got.columns == ["pid", "k", "t", *events]
        got = got.collect()
        for name, rows in events.items():
            assert {r.pid: r[name] for r in got} == _brute_asof(probes, rows, False, "max")


def test_prefix_extreme_strict_excludes_equal_order(spark):
    rows = [("r", 1, 10, True), ("r", 1, 11, True), ("r", 2, 5, True), ("r", 3, 1, False), (None, 4, 9, True)]
    df = spark.createDataFrame(rows, "k string, seq long, v int, c boolean")
    got = prefix_extreme(df, ["k"], "seq", F.col("v"), F.col("c"), bucket=range_bucket(2),
                         strict=True, out="p").collect()
    by_seq = {(r.k, r.seq, r.v): r.p for r in got}
    assert by_seq[("r", 1, 10)] is None and by_seq[("r", 1, 11)] is None
    assert by_seq[("r", 2, 5)] == 11 and by_seq[("r", 3, 1)] == 11
    assert by_seq[(None, 4, 9)] is None


def test_resolve_chains_roots_depths_cycles_and_conflicts(spark):
    edges = [
        (1, None), (2, 1), (3, 2), (4, 3),          # chain 1-2-3-4
        (10, 99),                                    # parent not present: own chain
        (20, 21), (21, 20), (22, 21),                # cycle and a node below it
        (30, None), (31, 30), (31, 32), (32, None), (33, 31),  # conflicting parents
        (40, 40),                                    # self loop
        (2, 1),                                      # repeated row
    ]
    df = spark.createDataFrame(edges, "subscription_id long, parent_id long")
    got = {r.subscription_id: (r.resolved_root, r.depth) for r in resolve_chains(df).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[3] == (1, 2) and got[4] == (1, 3)
    assert got[10] == (10, 0)
    assert got[20] == (None, None) and got[21] == (None, None) and got[22] == (None, None)
    assert got[31] == (None, None) and got[33] == (None, None) and got[30] == (30, 0)
    assert got[40] == (None, None)


def test_resolve_chains_long_chain(spark):
    n = 300
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(n)], "subscription_id long, parent_id long")
    got = {r.subscription_id: (r.resolved_root, r.depth) for r in resolve_chains(df).collect()}
    assert all(got[i] == (0, i) for i in range(n))


def test_replace_period_keeps_null_periods_and_is_idempotent(spark):
    schema = "y int, m int, v string"
    hist = spark.createDataFrame([(2024, 6, "old"), (2024, 5, "keep"), (None, None, "nullp")], schema)
    fresh = spark.createDataFrame([(2024, 6, "new")], schema)
    match = (F.col("y") == 2024) & (F.col("m") == 6)
    once = replace_period(hist, fresh, match)
    twice = replace_period(once, fresh, match)
    assert sorted(r.v for r in once.collect()) == ["keep", "new", "nullp"]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_union_with_fallback(spark):
    p = spark.createDataFrame([(1, "t"), (2, None)], "k int, v string")
    s = spark.createDataFrame([(2, "c"), (3, "c")], "k int, v string")
    got = sorted(map(tuple, union_with_fallback(p, s, ["k"]).collect()), key=str)
    assert got == sorted([(1, "t"), (2, None), (3, "c")], key=str)


def test_partner_members_and_filter(spark):
    from tagledger.plans.partners import partner_members, restrict_to_members
    contracts = spark.createDataFrame(
        [(1, 1, "111"), (2, 1, "222"), (3, 2, "333"), (1, 1, "111")], "contract_id long, partner_id int, document string"
    )
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 30), (1, 10)], "contract_id long, subscription_id long")
    got = sorted(map(tuple, partner_members(contracts, links, 1).collect()))
    assert got == [("111", 10), ("111", 11), ("222", 10)]
    usage = spark.createDataFrame([(10, 1.0), (10, 2.0), (30, 3.0), (None, 4.0)], "subscription_id long, amount double")
    kept = restrict_to_members(usage, partner_members(contracts, links, 1))
    assert sorted(r.amount for r in kept.collect()) == [1.0, 2.0]


def test_catalog_runs_a_report_for_another_run_date(spark, data_root):
    from tagledger.catalog import REPORTS, run_report
    assert "replacement_billing" in REPORTS
    june = run_report(spark, "monthly_tag_snapshot", f"{data_root}/sf0.001", date(2024, 6, 1))
    assert {(r.ref_year, r.ref_month) for r in june.collect()} <= {(2024, 6)}
    rows = run_report(spark, "approved_orders", f"{data_root}/sf0.001", date(2024, 6, 1)).collect()
    assert all(r.order_date < date(2024, 6, 1) for r in rows)


def test_latest_per_key_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from([None, 1, 2, 3]), st.one_of(st.none(), st.integers(0, 5)),
                    st.integers(0, 3))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=30))
    def check(rows):
        df = spark.createDataFrame(rows, "k int, o int, v int")
        got = {(r.k, r.o, r.v) for r in latest_per_key(df, ["k"], "o").collect()}
        expected = set()
        for key in {r[0] for r in rows}:
            group = [r for r in rows if r[0] == key]
            nulls = [r for r in group if r[1] is None]
            pool = nulls or [r for r in group if r[1] == max(r[1] for r in group)]
            expected.add(max(pool, key=lambda r: r[2]))
        assert got == expected

    check()


def test_catalog_command_line_writes_the_report(spark, data_root, scratch):
    from tagledger.catalog import main
    main(["parking_month_coverage", f"{data_root}/sf0.01", f"{scratch}/coverage"])
    months = [r.month for r in spark.read.parquet(f"{scratch}/coverage").collect()]
    assert months and len(months) == len(set(months))
