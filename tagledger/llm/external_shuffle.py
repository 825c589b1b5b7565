"""A random order for a table that fits no memory, written as shards of a training set.

First pass: a seeded hash scatters the records over buckets small enough for one task's memory.
Second pass: each bucket is shuffled in memory (Spark's ``shuffle`` is a Fisher-Yates shuffle) and
written. The records of a key that alone would overfill a bucket are numbered, and spread over the
buckets of their shard by that number. Buckets belong to shards, and a record's shard follows from its key and the number of
shards alone: adding a shard takes records from the others and moves none between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagledger.llm.common import cut, packed, small_side

BUCKET_BYTES = 16 << 20
ROW_BYTES = 8  # counted for a record beside its text


def shard_of(key: Column, shards: int) -> Column:
    """The shard that draws the largest hash for this key (rendezvous hashing)."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.struct(F.xxhash64(key, i).alias("draw"), i.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def text_size(text: Column) -> Column:
    """Bytes that a record counts for: its text in UTF-8 (NULL: none) and ``ROW_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shards(
    records: DataFrame,
    folder: str,
    shards: int,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    seed: int = 17,
) -> StructType:
    """Write ``records`` in random order as Parquet below ``folder``, one folder per shard.

    The files hold the whole record as ``row``, its ``bucket`` and its ``place`` in the bucket; the order of
    a shard is that of bucket and place. Returns the schema to read them with. Records without a key are
    placed by their text.
    Equal records may meet in one bucket; all are kept. An empty table writes an empty folder. Records
    are numbered as they are read, so ``records`` should come in the same order when read again, as
    from files.
    """
    rows = packed(records).withColumn("number", F.monotonically_increasing_id())
    text = F.col(f"row.`{text_col}`")
    key = F.coalesce(F.col(f"row.`{key_col}`").cast("string"), F.xxhash64(text).cast("string"))
    rows = rows.withColumn("key", key)
    keys = cut(rows.groupBy("key").agg(F.sum(text_size(text)).alias("bytes"), F.count("*").alias("records")))
    held = dict(keys.groupBy(shard_of(F.col("key"), shards)).agg(F.sum("bytes")).collect())
    buckets = [max(1, math.ceil(held.get(shard, 0) / bucket_bytes)) for shard in range(shards)]
    large = keys.where((F.col("bytes") > bucket_bytes) & (F.col("records") > 1)).select("key", F.lit(True).alias("large"))
    draw = F.when(F.col("large"), F.xxhash64(F.lit(seed), "key", "number")).otherwise(F.xxhash64(F.lit(seed), "key"))
    scattered = (
        rows.join(small_side(large, F.lit(32)), "key", "left")
        .withColumn("shard", shard_of(F.col("key"), shards))
        .withColumn("bucket", F.pmod(draw, F.get(F.lit(buckets), F.col("shard"))).cast("int"))
        .repartition(sum(buckets), "shard", "bucket")
        .sortWithinPartitions("shard", "bucket", F.xxhash64("key", text), "key")
    )
    shuffled = (
        scattered.groupBy("shard", "bucket")
        .agg(F.collect_list("row").alias("rows"))
        .select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    )
    shuffled.write.partitionBy("shard").parquet(folder)
    return shuffled.schema


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What ``write_shards`` wrote: row, shard, and slot, the place in the shard counted from 0.

    ``schema`` is what ``write_shards`` returned; a folder without records has no file to tell it.
    """
    files = spark.read.schema(schema).parquet(folder)
    order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, so a shard's rows in this window stay few.
    starts = files.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("start"))
    return files.join(starts, ["shard", "bucket"]).select(
        "row", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("place")).alias("slot"))
