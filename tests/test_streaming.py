"""Streaming jobs over small made-up arrival files: restarts, first versions and the feed."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagledger.config import ParkingConfig, StreamConfig
from tagledger.plans.parking import parking_activity_feed
from tagledger.schemas import AUTHORIZATIONS, TOLL_TXNS
from tagledger.streaming import jobs
from tests.oracle import assert_same_bag

T0 = datetime(2024, 3, 1, 8)


def txn(txn_id, posted_h, amount, *, sub=7, merchant=30, kind="parking", txn_h=0):
    ts = T0 + timedelta(hours=txn_h)
    return (txn_id, sub, merchant, kind, ts, ts.date(), ts, T0 + timedelta(hours=posted_h),
            Decimal(amount), Decimal("0.50"), f"ref-{txn_id}")


def write_file(spark, folder, rows, schema, index):
    """Write one arrival file with a modification time that follows its index."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow() if rows else pa.Table.from_pylist([], schema=None)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))


def test_ingest_survives_restart_without_loss_or_duplicates(spark, scratch):
    files = [
        [txn(1, 1, "5.00"), txn(1, 1, "5.00")],        # a verbatim replay inside one file
        [txn(2, 2, "6.00")],
        [txn(1, 30, "5.50"), txn(3, 31, "7.00")],       # a correction and a new transaction
        [txn(3, 31, "7.00")],                           # a replay in a later file
    ]
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    cfg = StreamConfig(max_files_per_trigger=1)
    for i in (0, 1):
        write_file(spark, src, files[i], TOLL_TXNS, i)
    jobs.ingest_txn_files(spark, src, out, ck, cfg)
    for i in (2, 3):
        write_file(spark, src, files[i], TOLL_TXNS, i)
    jobs.ingest_txn_files(spark, src, out, ck, cfg)
    jobs.ingest_txn_files(spark, src, out, ck, cfg)  # a rerun with nothing new adds nothing
    got = [tuple(r) for r in jobs.read_sink(spark, out, TOLL_TXNS).collect()]
    assert_same_bag(got, [r for f in files for r in f])


def test_first_seen_keeps_smallest_posted_version_across_batches_and_restarts(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    cfg = StreamConfig(max_files_per_trigger=1)
    # Two versions of txn 1 inside the first file: the earlier posted one must win.
    write_file(spark, src, [txn(1, 5, "9.00"), txn(1, 2, "5.00"), txn(1, 2, "5.00")], TOLL_TXNS, 0)
    jobs.stream_txn_first_seen(spark, src, out, ck, cfg)
    write_file(spark, src, [txn(1, 40, "5.50"), txn(2, 41, "6.00")], TOLL_TXNS, 1)
    write_file(spark, src, [txn(2, 42, "6.10"), txn(4, 43, "1.00", txn_h=40)], TOLL_TXNS, 2)
    jobs.stream_txn_first_seen(spark, src, out, ck, cfg)
    got = {r.txn_id: r.amount for r in jobs.read_first_seen(spark, out).collect()}
    assert got == {1: Decimal("5.00"), 2: Decimal("6.00"), 4: Decimal("1.00")}
    # Rerunning with nothing new changes nothing.
    jobs.stream_txn_first_seen(spark, src, out, ck, cfg)
    assert jobs.read_first_seen(spark, out).count() == 3
    jobs.stream_daily_totals(spark, src, f"{scratch}/totals", f"{scratch}/progress", cfg)
    totals = jobs.read_daily_totals(spark, f"{scratch}/totals").collect()
    assert sum(r.txn_count for r in totals) == 3
    assert sum(r.gross for r in totals) == Decimal("12.00")


def test_totals_count_the_first_version_that_is_on_time(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    cfg = StreamConfig(max_files_per_trigger=1)
    late, day = 24 * 50, 24 * 49
    write_file(spark, src, [txn(1, late, "5.00")], TOLL_TXNS, 0)
    jobs.stream_daily_totals(spark, src, out, ck, cfg)
    assert jobs.read_daily_totals(spark, out).count() == 0
    write_file(spark, src, [txn(1, late + 1, "6.00", txn_h=day), txn(2, late + 2, "1.00", txn_h=day)], TOLL_TXNS, 1)
    write_file(spark, src, [txn(1, late + 3, "7.00", txn_h=day), txn(3, late + 3, "9.00")], TOLL_TXNS, 2)
    jobs.stream_daily_totals(spark, src, out, ck, cfg)
    assert [(r.txn_count, r.gross) for r in jobs.read_daily_totals(spark, out).collect()] == [(2, Decimal("7.00"))]


def test_parking_feed_stream_equals_batch_feed(spark, scratch):
    merchants = spark.createDataFrame(
        [(30, 30, "G", "T", "parking", True), (31, 5, "H", "U", "parking", False)],
        "merchant_id long, group_id int, group_name string, trade_name string, category string, is_affiliate boolean",
    )
    activations = spark.createDataFrame([(7,), (7,)], "subscription_id long")
    t_rows = [txn(1, 1, "5.00"), txn(1, 1, "5.00"), txn(2, 2, "6.00", sub=8), txn(3, 3, "7.00", merchant=31),
              txn(5, 30, "4.00")]
    a_rows = [(1, 7, 30, T0, Decimal("5.00"), "approved"), (1, 7, 30, T0, Decimal("5.00"), "APPROVED"),
              (9, None, 30, T0 + timedelta(days=1), None, "pending"), (10, 7, 31, T0, Decimal("1.00"), "declined")]
    for i, chunk in enumerate([t_rows[:2], t_rows[2:]]):
        write_file(spark, f"{scratch}/t", chunk, TOLL_TXNS, i)
    for i, chunk in enumerate([a_rows[:2], a_rows[2:]]):
        write_file(spark, f"{scratch}/a", chunk, AUTHORIZATIONS, i)
    cfg = ParkingConfig(start=T0.date())
    out = jobs.stream_parking_activity_feed(
        spark, f"{scratch}/t", f"{scratch}/a", merchants, activations, f"{scratch}/out", f"{scratch}/ck",
        cfg, StreamConfig(max_files_per_trigger=1),
    )
    got = jobs.read_sink(spark, out).select("day", "txn_id", "amount", "subscription_id", "source")
    batch = parking_activity_feed(
        spark.createDataFrame(t_rows, TOLL_TXNS), spark.createDataFrame(a_rows, AUTHORIZATIONS),
        merchants, activations.withColumn("x", F.lit(1)), cfg,
    )
    assert_same_bag([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_first_seen_dedups_versions_with_different_transaction_times(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    cfg = StreamConfig(max_files_per_trigger=1)
    write_file(spark, src, [txn(1, 2, "5.00")], TOLL_TXNS, 0)
    # Much later files move the latest transaction time months ahead.
    write_file(spark, src, [txn(2, 24 * 120, "6.00", txn_h=24 * 120 - 5)], TOLL_TXNS, 1)
    # A correction of transaction 1 re-sent with a new transaction time, on time for that time.
    write_file(spark, src, [txn(1, 24 * 121, "5.50", txn_h=24 * 121 - 1)], TOLL_TXNS, 2)
    jobs.stream_txn_first_seen(spark, src, out, ck, cfg)
    got = {r.txn_id: r.amount for r in jobs.read_first_seen(spark, out).collect()}
    assert got == {1: Decimal("5.00"), 2: Decimal("6.00")}


def test_feed_keeps_a_new_row_arriving_long_after_its_day(spark, scratch):
    merchants = spark.createDataFrame(
        [(30, 30, "G", "T", "parking", True)],
        "merchant_id long, group_id int, group_name string, trade_name string, category string, is_affiliate boolean",
    )
    activations = spark.createDataFrame([(7,)], "subscription_id long")
    early = txn(1, 1, "5.00")
    later = txn(2, 24 * 90, "6.00", txn_h=24 * 90 - 1)
    very_late = txn(3, 24 * 91, "7.00", txn_h=0)  # entry on the first day, arriving 91 days later
    for i, row in enumerate([early, later, very_late]):
        write_file(spark, f"{scratch}/t", [row], TOLL_TXNS, i)
    write_file(spark, f"{scratch}/a", [(9, 7, 30, T0, Decimal("1.00"), "approved")], AUTHORIZATIONS, 0)
    out = jobs.stream_parking_activity_feed(
        spark, f"{scratch}/t", f"{scratch}/a", merchants, activations, f"{scratch}/out", f"{scratch}/ck",
        ParkingConfig(start=T0.date()), StreamConfig(max_files_per_trigger=1),
    )
    ids = sorted(r.txn_id for r in jobs.read_sink(spark, out).where("source = 'transactions'").collect())
    assert ids == [1, 2, 3]
