"""How many vehicles a parking merchant holds at the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger.plans.usage import current_versions
from tagledger.sources.tables import Tables


def parking_peak_occupancy(current: DataFrame) -> DataFrame:
    """Per merchant and day: arrivals, the most stays under way at once, and the first such moment.

    A stay lasts from its entry up to, but not including, its exit. It is cut into days, so that each day
    of a merchant is scanned by itself: vehicles from the day before arrive at 00:00, and those that stay
    overnight do not leave. Arrivals and departures at one moment are added up before the scan.
    """
    stays = current.where((F.col("kind") == "parking") & F.col("merchant_id").isNotNull() & (F.col("entry_ts") < F.col("txn_ts")))
    last_moment = F.col("txn_ts") - F.expr("INTERVAL 1 MICROSECOND")
    days = stays.select(
        "merchant_id", "entry_ts", "txn_ts", F.explode(F.sequence(F.to_date("entry_ts"), F.to_date(last_moment))).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    arrives = F.struct(F.greatest("entry_ts", midnight).alias("at"), F.lit(1).alias("change"), (F.to_date("entry_ts") == F.col("day")).cast("int").alias("new"))
    leaves = F.struct(F.col("txn_ts").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    stays_on = F.to_date("txn_ts") > F.col("day")
    moments = days.select("merchant_id", "day", F.inline(F.when(stays_on, F.array(arrives)).otherwise(F.array(arrives, leaves)))).groupBy(
        "merchant_id", "day", "at").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("merchant_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("parked", F.sum("change").over(so_far)).groupBy("merchant_id", "day").agg(
        F.sum("new").alias("arrivals"), F.max("parked").alias("peak"), F.min_by("at", F.struct(-F.col("parked"), "at")).alias("peak_ts"))


def run_parking_peak_occupancy(spark: SparkSession, source: str) -> DataFrame:
    columns = ["txn_id", "merchant_id", "kind", "txn_ts", "entry_ts"]
    return parking_peak_occupancy(current_versions(Tables(spark, source).toll_txns, columns))
