"""Structured Streaming jobs over arriving transaction and authorization files.

All jobs read a folder of Parquet files as a file stream with the declared schema, keep their
progress in a checkpoint folder and write to a Parquet file sink. The file sink commits each
micro-batch once in its metadata log, and on restart the query resumes after the last committed
batch, so stops and restarts neither lose nor duplicate rows. Every job runs with the
``availableNow`` trigger: it processes what has arrived, in bounded micro-batches, and stops.

Keeping the first-arriving version of a transaction needs the smallest ``posted_ts`` among the
versions seen so far, including several versions inside one micro-batch, which the built-in
streaming de-duplication does not guarantee (it keeps whichever row it meets first). That job
writes through ``foreachBatch`` into a first-seen table that serves as its state (see
``FirstSeenTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagledger.config import ParkingConfig, StreamConfig
from tagledger.functions.columns import day_of, lit_ts
from tagledger.schemas import AUTHORIZATIONS, TOLL_TXNS
from tagledger.session import checkpoint_dir
from tagledger.plans.usage import TXN_COLUMNS, first_versions
from tagledger.sources.tables import read_if_present


TOTALS = "day date, merchant_id bigint, txn_count bigint, gross decimal(22,2), batch_id bigint"


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, cfg: StreamConfig) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", cfg.max_files_per_trigger)
        .parquet(folder)
    )


def _run_to_sink(stream: DataFrame, target: str, checkpoint: str) -> str:
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return target


def ingest_txn_files(
    spark: SparkSession, folder: str, target: str, checkpoint: str, cfg: StreamConfig = StreamConfig()
) -> str:
    """Append every arriving transaction row, verbatim, to the target table exactly once."""
    return _run_to_sink(_file_stream(spark, folder, TOLL_TXNS, cfg), target, checkpoint)


class FirstSeenTable:
    """The first-arriving version of every transaction id, maintained batch by batch.

    A micro-batch may hold several versions of one id, so the batch is first reduced to the
    earliest posted version per id (an aggregation). Ids already in the table are then removed
    with an anti-join against the table's ids, so each id is written once, however late it comes.
    The table is the state: it is partitioned by ``batch_id``.

    With ``lateness``, transactions that arrive later than that after their own time are left out first:
    a later version that is on time still counts. Each batch then also writes the daily totals of the
    transactions it saw first (a small delta per day and merchant), so running totals are the sum of the
    deltas, maintained as the stream advances. Each batch overwrites exactly its own ``batch_id`` partitions, so a
    batch replayed after a failure rewrites the same rows and deltas instead of adding them again.
    """

    def __init__(self, path: str, lateness: str | None = None):
        self.path = path.rstrip("/")
        self.lateness = lateness

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def totals_path(self) -> str:
        return f"{self.path}/daily_totals"

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        schema = T.StructType([*TOLL_TXNS.fields, T.StructField("batch_id", T.LongType())])
        return read_if_present(spark, self.rows_path, schema)

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.lateness:
            batch = batch.where(F.col("posted_ts") <= F.col("txn_ts") + F.expr(f"INTERVAL {self.lateness}"))
        fresh = first_versions(batch)
        seen = self._rows(spark)
        if seen is not None:
            ids = seen.where(F.col("batch_id") < batch_id).select("txn_id")
            fresh = fresh.join(ids, "txn_id", "left_anti")
        self._write(fresh, batch_id, self.rows_path)
        if self.lateness:
            written = self._rows(spark).where(F.col("batch_id") == batch_id)
            self._write(daily_totals_from_first_seen(written), batch_id, self.totals_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark).select(*TXN_COLUMNS)


def _run_to_table(spark: SparkSession, folder: str, table: FirstSeenTable, checkpoint: str, cfg: StreamConfig) -> str:
    query = (
        _file_stream(spark, folder, TOLL_TXNS, cfg)
        .writeStream.foreachBatch(table.merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.path


def stream_txn_first_seen(
    spark: SparkSession, folder: str, target: str, checkpoint: str, cfg: StreamConfig = StreamConfig()
) -> str:
    """Keep each transaction id once, in its first-arriving version, in the table at ``target``."""
    return _run_to_table(spark, folder, FirstSeenTable(target), checkpoint, cfg)


def read_first_seen(spark: SparkSession, target: str) -> DataFrame:
    return FirstSeenTable(target).read(spark)


def stream_daily_totals(
    spark: SparkSession, folder: str, target: str, checkpoint: str, cfg: StreamConfig = StreamConfig()
) -> str:
    """Keep daily totals per merchant at ``target``, each transaction counted in its first version on time."""
    return _run_to_table(spark, folder, FirstSeenTable(target, cfg.lateness), checkpoint, cfg)


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """Running daily totals per merchant: the sum of the per-batch deltas written by the job."""
    deltas = spark.read.schema(TOTALS).parquet(FirstSeenTable(target).totals_path)
    return deltas.groupBy("day", "merchant_id").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"), F.sum("gross").cast("decimal(22,2)").alias("gross")
    )


def daily_totals_from_first_seen(first_seen: DataFrame) -> DataFrame:
    """Per transaction day and merchant: counted transactions and their gross amount."""
    return first_seen.groupBy(day_of("txn_ts").alias("day"), "merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("gross")
    )


def parking_feed_stream(
    txns: DataFrame,
    auths: DataFrame,
    merchants: DataFrame,
    activations: DataFrame,
    cfg: ParkingConfig = ParkingConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """The parking activity feed from two streams joined to static dimensions.

    Each branch keeps a row the first time its (day, id, amount, subscription) is seen. Without
    ``lateness`` the de-duplication state holds every distinct feed row, which is exact however
    late a row arrives; with it the day is also the event time, state is dropped once the watermark
    passes the day, and rows arriving later than that are dropped.
    """
    group = merchants.where(F.col("group_id") == cfg.group_id).select("merchant_id")
    known = activations.select("subscription_id")
    since = lit_ts(cfg.start)
    cols = [day_of("entry_ts").alias("day"), "txn_id", "amount", "subscription_id"]
    t = (
        txns.where((F.col("kind") == "parking") & (F.col("entry_ts") >= since))
        .join(group, "merchant_id", "left_semi")
        .join(known, "subscription_id", "left_semi")
        .select(*cols)
        .withColumn("source", F.lit("transactions"))
    )
    a = (
        auths.where(F.col("entry_ts") >= since)
        .join(group, "merchant_id", "left_semi")
        .select(*cols)
        .withColumn("source", F.lit("authorizations"))
    )
    stacked = t.unionByName(a)
    if lateness is None:
        return stacked.dropDuplicates(["source", "day", "txn_id", "amount", "subscription_id"])
    keyed = stacked.withColumn("_day_ts", F.col("day").cast(T.TimestampType()))
    return (
        keyed.withWatermark("_day_ts", lateness)
        .dropDuplicates(["source", "_day_ts", "txn_id", "amount", "subscription_id"])
        .drop("_day_ts")
    )


def stream_parking_activity_feed(
    spark: SparkSession,
    txn_folder: str,
    auth_folder: str,
    merchants: DataFrame,
    activations: DataFrame,
    target: str,
    checkpoint: str,
    cfg: ParkingConfig = ParkingConfig(),
    stream_cfg: StreamConfig = StreamConfig(),
) -> str:
    txns = _file_stream(spark, txn_folder, TOLL_TXNS, stream_cfg)
    auths = _file_stream(spark, auth_folder, AUTHORIZATIONS, stream_cfg)
    # Static sides are re-evaluated in every micro-batch; the distinct subscription list is
    # computed once and read from the shared checkpoint folder instead.
    checkpoint_dir(spark)
    known = activations.select("subscription_id").distinct().checkpoint(eager=True)
    feed = parking_feed_stream(txns, auths, merchants, known, cfg, stream_cfg.feed_lateness)
    return _run_to_sink(feed, target, checkpoint)


def read_sink(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The committed rows of a file sink (its metadata log hides uncommitted files)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)
