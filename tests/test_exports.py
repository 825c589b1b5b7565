"""Export sinks: round trip, rejection, size cap, dated names, reruns and the export log."""

import glob
import os
from datetime import date, datetime

import pytest

from tagledger.plans import orders, snapshot
from tagledger.sinks.exports import (
    ExportRejected,
    append_export_log,
    dated_name,
    export_csv,
    export_delimited,
)
from tagledger.sinks.periods import replace_periods
from tagledger.sinks.publish import publish


def _files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def _lines(folder):
    out = []
    for path in _files(folder):
        with open(path, encoding="utf-8") as fh:
            out.append(fh.read().splitlines())
    return out


def test_dated_name_uses_previous_day():
    assert dated_name(date(2024, 7, 1), "_x") == "20240630_x"
    assert dated_name(date(2024, 1, 1)) == "20231231"


def test_delimited_round_trip_keeps_blanks_and_has_headers(spark, scratch):
    df = spark.createDataFrame([(1, "  lead", "trail  ", None), (2, "", "b", True)], "k int, a string, b string, c boolean")
    export_delimited(df, [f"{scratch}/one", f"{scratch}/two"], ",")
    for dest in ("one", "two"):
        files = _lines(f"{scratch}/{dest}")
        assert all(f[0] == "k,a,b,c" for f in files)
        body = sorted(line for f in files for line in f[1:])
        assert body == ["1,  lead,trail  ,", "2,,b,t"]


def test_delimited_rejects_separator_and_line_breaks(spark, scratch):
    for bad in ["a,b", "line\nbreak", "cr\rhere"]:
        df = spark.createDataFrame([(1, bad)], "k int, v string")
        with pytest.raises(ExportRejected):
            export_delimited(df, [f"{scratch}/bad"], ",")
        assert not os.path.exists(f"{scratch}/bad")


def test_size_cap_rolls_files(spark, scratch):
    df = spark.createDataFrame([(i, "x" * 50) for i in range(400)], "k int, v string").coalesce(1)
    stats = export_delimited(df, [f"{scratch}/cap"], ",", max_bytes=2000)
    files = _files(f"{scratch}/cap")
    assert len(files) > 1
    assert all(os.path.getsize(p) < 2000 for p in files)
    assert sum(len(f) - 1 for f in _lines(f"{scratch}/cap")) == 400
    assert stats.rows == 400


def test_csv_quotes_and_doubles_quotes(spark, scratch):
    df = spark.createDataFrame([(1, 'say "hi"; ok'), (2, None)], "k int, v string")
    export_csv(df, f"{scratch}/csv", ";")
    body = sorted(line for f in _lines(f"{scratch}/csv") for line in f[1:])
    assert body == ['"1";"say ""hi""; ok"', '"2";""']
    back = spark.read.option("header", True).option("sep", ";").option("escape", '"').csv(f"{scratch}/csv")
    assert sorted(r.v or "" for r in back.collect()) == ["", 'say "hi"; ok']


def test_snapshot_export_rerun_replaces_and_logs(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    log = f"{scratch}/log"
    first = snapshot.export_monthly_tag_snapshot(spark, source, f"{scratch}/out", log, exported_at=datetime(2024, 7, 1, 6))
    again = snapshot.export_monthly_tag_snapshot(spark, source, f"{scratch}/out", log, exported_at=datetime(2024, 7, 1, 7))
    assert first == again and first.endswith("/20240630_tags_active_inactive")
    rows = sum(len(f) - 1 for f in _lines(first))
    assert rows == snapshot.run_monthly_tag_snapshot(spark, source).count()
    logged = spark.read.parquet(log).collect()
    assert len(logged) == 2 and {r.path for r in logged} == {first}


def test_order_extract_exports_twice_and_logs_first(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    paths = orders.export_order_counter_extract(
        spark, source, [f"{scratch}/main", f"{scratch}/copy"], f"{scratch}/log",
        exported_at=datetime(2024, 7, 1, 6),
    )
    a, b = (sorted(l for f in _lines(p) for l in f[1:]) for p in paths)
    assert a == b and len(a) == orders.run_order_counter_extract(spark, source).count()
    logged = spark.read.parquet(f"{scratch}/log").collect()
    assert [r.path for r in logged] == [paths[0]]


def test_weekly_csv_overwrites_fixed_destination(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    dest = f"{scratch}/weekly"
    snapshot.export_weekly_tag_snapshot_csv(spark, source, dest)
    snapshot.export_weekly_tag_snapshot_csv(spark, source, dest)
    rows = sum(len(f) - 1 for f in _lines(dest))
    assert rows == snapshot.run_monthly_tag_snapshot(spark, source).count()


def test_backfill_table_replaces_one_month_only(spark, data_root, scratch):
    from pyspark.sql import functions as F
    source = f"{data_root}/sf0.001"
    rows = snapshot.run_snapshot_backfill(spark, source)
    path = f"{scratch}/backfill"
    snapshot.write_snapshot_backfill(rows, path)
    before = spark.read.parquet(path).count()
    one = rows.where((F.col("ref_year") == 2024) & (F.col("ref_month") == 7))
    snapshot.write_snapshot_backfill(one, path)
    assert spark.read.parquet(path).count() == before


def test_export_log_appends(spark, scratch):
    append_export_log(spark, f"{scratch}/log", "p1", "label", datetime(2024, 1, 1))
    append_export_log(spark, f"{scratch}/log", "p2", "label", datetime(2024, 1, 2))
    assert sorted(r.path for r in spark.read.parquet(f"{scratch}/log").collect()) == ["p1", "p2"]


def test_a_repeated_run_is_logged_once(spark, scratch):
    for run, hour in (("2024-07-01", 6), ("2024-07-01", 7), ("2024-07-02", 6)):
        append_export_log(spark, f"{scratch}/log", "p", "label", datetime(2024, 7, 1, hour), run)
    append_export_log(spark, f"{scratch}/log", "p", "other", datetime(2024, 7, 1, 8), "2024-07-01")
    assert sorted((r.label, r.exported_at.hour) for r in spark.read.parquet(f"{scratch}/log").collect()) == [
        ("label", 6), ("label", 6), ("other", 8)]


def test_an_export_appears_only_when_complete(spark, scratch):
    first, broken = (spark.range(3).selectExpr("id", f"{v} AS v") for v in ("'old'", "'new'"))
    export_csv(first, f"{scratch}/out")
    before = _lines(f"{scratch}/out")

    def fails_at_the_second(path):
        if not path.endswith("/out"):
            raise OSError("no space left")
        broken.write.csv(path)

    with pytest.raises(OSError):
        publish(spark, [f"{scratch}/out", f"{scratch}/copy"], fails_at_the_second)
    assert _lines(f"{scratch}/out") == before and not os.path.exists(f"{scratch}/copy")
    export_csv(broken, f"{scratch}/out")
    assert {line for f in _lines(f"{scratch}/out") for line in f[1:]} == {f'"{i}";"new"' for i in range(3)}
    kept = glob.glob(f"{scratch}/_replaced/*/out")
    assert [_lines(k) for k in kept] == [before]


def test_serial_export_is_one_ordered_sequence(spark, scratch):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(300, 0, -1)], "k int, v string").repartition(4)
    export_delimited(df, [f"{scratch}/serial"], ",", max_bytes=1000, order=["k"])
    files = _lines(f"{scratch}/serial")
    keys = [int(line.split(",")[0]) for f in files for line in f[1:]]
    assert keys == list(range(1, 301)) and len(files) > 1


def test_files_fill_up_whatever_the_width_of_rows(spark, scratch):
    """A few wide rows leave the other files well filled; ties in the order are spread over files."""
    rows = [(i // 500, "x" * (3500 if i % 700 == 0 else 20)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    for name, order in (("ordered", ["k"]), ("any", None)):
        stats = export_delimited(df, [f"{scratch}/{name}"], ",", max_bytes=5000, order=order)
        files = _files(f"{scratch}/{name}")
        assert max(map(os.path.getsize, files)) <= 5000 and len(files) < 2 * stats.total_bytes / 4500 + 2
        found = [tuple(line.split(",")) for f in _lines(f"{scratch}/{name}") for line in f[1:]]
        assert sorted(found) == sorted((str(k), v) for k, v in rows)
        assert order is None or [int(k) for k, _ in found] == sorted(k for k, _ in rows)


def test_a_period_without_rows_is_replaced_too(spark, scratch):
    table = spark.createDataFrame([(2024, m, i) for m in (5, 6) for i in range(3)], "ref_year int, ref_month int, v int")
    path = f"{scratch}/months"
    replace_periods(table, path)
    replace_periods(table.where("v > 5"), path, [(2024, 6)])
    replace_periods(table.where("v > 5"), path, [(2023, 1)])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("ref_month", "v").collect()) == [(5, 0), (5, 1), (5, 2)]
    with pytest.raises(ValueError):
        replace_periods(table, path, [(2024, 6)])


def test_history_save_replaces_only_the_run_month(spark, data_root, scratch):
    from tagledger.plans.billing import BillingRun, save_period_verdicts
    from tagledger.sources.tables import Tables
    source = f"{data_root}/sf0.1"
    path = f"{scratch}/history"
    t = Tables(spark, source)
    t.replacement_log.where("ref_year IS NOT NULL AND ref_month IS NOT NULL").write.partitionBy(
        "ref_year", "ref_month").parquet(path)
    before = {(r.ref_year, r.ref_month): r.n for r in
              spark.read.parquet(path).groupBy("ref_year", "ref_month").count().withColumnRenamed("count", "n").collect()}
    run = BillingRun(t)
    save_period_verdicts(run, path)
    save_period_verdicts(BillingRun(t), path)
    after = {(r.ref_year, r.ref_month): r.n for r in
             spark.read.parquet(path).groupBy("ref_year", "ref_month").count().withColumnRenamed("count", "n").collect()}
    assert {k: v for k, v in after.items() if k != (2024, 6)} == {k: v for k, v in before.items() if k != (2024, 6)}
    assert after[(2024, 6)] == run.report().select("order_no", "reason").distinct().count()


def test_keyed_table_merge_law(spark, scratch):
    """Merging batches in version order equals one pass, however the input is split; merging a
    batch twice changes nothing."""
    import random
    from decimal import Decimal
    from tagledger.plans.usage import current_versions
    from tagledger.schemas import TOLL_TXNS
    from tagledger.sinks.keyed import KeyedTable

    rnd = random.Random(5)
    base = datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        tid = rnd.randint(1, 120)
        posted = base.replace(hour=rnd.randint(0, 23), minute=rnd.choice([0, 30]))
        rows.append((tid, rnd.choice([1, 2, None]), 30, "toll", base, base.date(), None, posted,
                     Decimal(rnd.randint(1, 9)), None, "g"))
    rows += rows[:20]  # verbatim replays
    df = spark.createDataFrame(rows, TOLL_TXNS)
    expected = sorted(map(tuple, current_versions(df).collect()), key=str)
    ordered = sorted(rows, key=lambda r: r[7])
    for cuts in ([], [100], [50, 51, 300]):
        table = KeyedTable(f"{scratch}/t{len(cuts)}", ["txn_id"], "posted_ts", buckets=4)
        bounds = [0, *cuts, len(ordered)]
        for a, b in zip(bounds, bounds[1:]):
            batch = spark.createDataFrame(ordered[a:b], TOLL_TXNS)
            table.merge(batch)
            if a == 0:
                table.merge(batch)  # a rerun of the same batch
        got = sorted(map(tuple, table.read(spark).select(*TOLL_TXNS.fieldNames()).collect()), key=str)
        assert got == expected


def test_quarantine_split_keeps_every_row_once(spark, data_root, scratch):
    from collections import Counter
    from tagledger.plans.usage import split_bad_txns
    source = f"{data_root}/odd"
    split_bad_txns(spark, source, f"{scratch}/clean", f"{scratch}/bad")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.where("reason IS NULL").count() == 0
    together = Counter(map(tuple, clean.collect())) + Counter(map(tuple, bad.drop("reason").collect()))
    assert together == Counter(map(tuple, spark.read.parquet(f"{source}/toll_txns.parquet").collect()))
