"""A table holding one current row per key, merged batch by batch.

The table is partitioned by a hash bucket of the key. Merging a batch reads only the buckets the
batch touches, keeps the newest version per key among the stored rows and the batch, and replaces
exactly those buckets (dynamic partition overwrite). The merged rows are checkpointed in the
session's shared folder before the write, so the job never reads the files it overwrites.

Merging is idempotent (a batch merged twice changes nothing) and, for batches merged in version
order, the result does not depend on how the input was split into batches.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.operators.dedup import latest_per_key
from tagledger.session import checkpoint_dir
from tagledger.sources.tables import read_if_present

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, path: str, key: Sequence[str], version: str, buckets: int = 64):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.version = version
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch``: per key, the row with the greatest version wins (ties broken by the
        other columns, so the outcome is deterministic)."""
        spark = batch.sparkSession
        checkpoint_dir(spark)
        columns = batch.columns
        incoming = batch.withColumn(BUCKET, self._bucket())
        stored = read_if_present(spark, self.path)
        if stored is not None:
            touched = incoming.select(BUCKET).distinct()
            current = stored.join(touched, BUCKET, "left_semi").select(*columns, BUCKET)
            incoming = incoming.unionByName(current)
        merged = latest_per_key(incoming, [*self.key, BUCKET], self.version, nulls_win=False)
        merged = merged.checkpoint(eager=True)
        (
            merged.repartition(BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(BUCKET)
