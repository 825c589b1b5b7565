"""Cut a sequence of events per key into sessions wherever a pause is longer than a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sessions(df: DataFrame, key: str, time: str, tie: str, pause: str) -> DataFrame:
    """Add ``session``, which events of one ``key`` share when no longer ``pause`` lies between neighbours.

    Events are ordered by ``time``, then ``tie``. Each day of a key is scanned by itself, and a session that
    goes on over midnight is found from one row per key and day; so a key with very many events
    spreads over many tasks.
    """
    long = lambda earlier, later: F.col(later) > F.col(earlier) + F.expr(f"INTERVAL {pause}")
    in_day = Window.partitionBy(key, "_day").orderBy(time, tie)
    scanned = (
        df.withColumn("_day", F.to_date(time))
        .withColumn("_before", F.lag(time).over(in_day))
        .withColumn("_no", F.count(F.when(long("_before", time), 1)).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    )
    days = scanned.groupBy(key, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_no").alias("_most"))
    by_day = Window.partitionBy(key).orderBy("_day")
    opens = F.coalesce(long("_before", "_first"), F.lit(True))
    # The last session that began on an earlier day, for the events that continue it.
    began = F.when(F.col("_opens") | (F.col("_most") > 0), F.struct("_day", F.col("_most").alias("_no")))
    days = days.withColumn("_before", F.lag("_last").over(by_day)).withColumn("_opens", opens).select(
        key, "_day", "_opens", F.last(began, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    own = F.struct("_day", "_no")
    session = F.when(F.col("_opens") | (F.col("_no") > 0), own).otherwise(F.col("_open"))
    return scanned.join(days, [key, "_day"]).select(*df.columns, session.alias("session"))
