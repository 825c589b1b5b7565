"""Gap-free numbering 1..N over a whole table without moving it to one partition.

A global ``row_number()`` window has no partition key, so Spark sends every row to one task. Here
the table is range-partitioned on the ordering columns and sorted inside each range; each row's
position inside its range comes from ``monotonically_increasing_id``, and each range's offset from a
cumulative count over the (few) ranges. The ranged table is checkpointed first, so a recomputation
after a lost executor sees the same ranges and the same positions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagledger.session import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_sequence(
    df: DataFrame,
    order: Sequence[str],
    *,
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` ascending (NULLs first), as ``bigint``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a window without a key is fine on a table of partition counts.
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _ID_BITS)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast("bigint")
    )
    return numbered.select(name, *df.columns)
