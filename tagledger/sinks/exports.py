"""File exports: delimited text and CSV with a size cap, dated names and an append-only log.

Writes always run on the executors in parallel. Where rows are of similar length, ``maxRecordsPerFile``
follows from the widest encoded row, so that no file can exceed the cap. Ordered exports, and rows of
very different length, are dealt into files by running totals of their bytes: files come close to the cap,
and their names follow the order of the rows. An export appears at its destination once it is complete. A
same-day rerun has the same dated name, so it replaces the earlier export instead of adding to it.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagledger.session import checkpoint_dir
from tagledger.sinks.publish import append_once, publish

MAX_FILE_BYTES = 80 * 1024 * 1024

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)


class ExportRejected(ValueError):
    """The rows cannot be written safely in the requested format."""


@dataclass(frozen=True)
class ExportStats:
    rows: int
    widest_row_bytes: int
    total_bytes: int


def dated_name(as_of: date, suffix: str = "") -> str:
    """``yyyyMMdd`` of D (the day before the run date) followed by the suffix."""
    return (as_of - timedelta(days=1)).strftime("%Y%m%d") + suffix


def _with_flags(df: DataFrame) -> DataFrame:
    """``df`` with booleans written as ``t`` and ``f``."""
    flag = lambda c: F.when(c, "t").when(~c, "f")
    return df.select(*[
        flag(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def _as_text(df: DataFrame) -> list:
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, DATE_FORMAT)
        out.append(F.coalesce(c.cast("string"), F.lit("")))
    return out


def _row_bytes(df: DataFrame, sep: str, *, quoted: bool) -> Column:
    """Bytes of a row as it is written, with its line break."""
    cells = _as_text(df)
    if quoted:
        cells = [F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"')) for t in cells]
    return (F.octet_length(F.concat_ws(sep, *cells)) + 1).cast("long")


def _scan(df: DataFrame, sep: str, *, reject_unsafe: bool, quoted: bool) -> tuple[ExportStats, int]:
    """Size of the encoded rows, and how many rows hold the separator or a line break."""
    unsafe = F.lit(False)
    if reject_unsafe:
        for t in _as_text(df):
            unsafe = unsafe | t.contains(sep) | t.contains("\n") | t.contains("\r")
    size = _row_bytes(df, sep, quoted=quoted)
    rows, widest, total, bad = df.agg(
        F.count(F.lit(1)), F.coalesce(F.max(size), F.lit(0)), F.coalesce(F.sum(size), F.lit(0)), F.count(F.when(unsafe, 1))
    ).first()
    return ExportStats(rows, widest, total), bad


def _room(df: DataFrame, sep: str, widest: int, max_bytes: int) -> int:
    """Bytes that a file has for rows below its header."""
    room = max_bytes - len(sep.join(f'"{c}"' for c in df.columns).encode()) - 1
    if widest > room:
        raise ExportRejected(f"a single row of {widest} bytes does not fit a {max_bytes}-byte file")
    return room


def _dealt_into_files(df: DataFrame, order: list[str], size: Column, total: int, room: int) -> DataFrame:
    """``df`` with one partition per file, in ``order`` within and across the files.

    The bytes before each row are a running total over sorted ranges, whose own totals are few. A file
    takes the rows that start in its stretch of bytes, which leaves room for a last row that reaches
    beyond; a row too wide for that has a file of its own.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = df.select(F.struct("*").alias("row"), size.alias("size"))
    # The hash spreads rows that are equal in all order columns.
    keys = [*(F.col(f"row.`{c}`") for c in order), F.xxhash64("row")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")).checkpoint(eager=True)
    held = dict(sorted_rows.groupBy("range").agg(F.sum("size")).collect())
    before = [sum(held.get(k, 0) for k in range(i)) for i in range(ranges)]
    own = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.get(F.lit(before), F.col("range")) + F.coalesce(F.sum("size").over(own), F.lit(0))

    overhang = room // 10
    stretch = room - overhang
    slot = F.floor(F.col("start") / stretch)
    alone = (F.col("size") > overhang) & (F.col("start") + F.col("size") > (slot + 1) * stretch)
    placed = sorted_rows.withColumn("start", start).withColumn("file", (2 * slot + alone.cast("long")).cast("int"))
    return placed.repartitionById(2 * (total // stretch + 1), "file").sortWithinPartitions("place").select("row.*")


def _writer(df: DataFrame, sep: str, records: int, *, quoted: bool):
    w = (
        df.write
        .option("header", True)
        .option("sep", sep)
        .option("maxRecordsPerFile", records)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
    )
    if quoted:
        w = w.option("quote", '"').option("escape", '"').option("quoteAll", True)
    else:
        w = w.option("quote", "").option("escapeQuotes", False)
    return w


def _export(
    df: DataFrame, destinations: list[str], sep: str, max_bytes: int, order: list[str] | None, *, quoted: bool
) -> ExportStats:
    cached = _with_flags(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats, unsafe = _scan(cached, sep, reject_unsafe=not quoted, quoted=quoted)
        if unsafe:
            raise ExportRejected(f"{unsafe} rows hold the separator {sep!r} or a line break")
        room, rows, records = _room(cached, sep, stats.widest_row_bytes, max_bytes), cached, 0
        if order or stats.widest_row_bytes * stats.rows > 4 * max(room, stats.total_bytes):
            rows = _dealt_into_files(cached, order or [], _row_bytes(cached, sep, quoted=quoted), stats.total_bytes, room)
        else:
            records = max(1, room // max(1, stats.widest_row_bytes))
        publish(df.sparkSession, destinations, _writer(rows, sep, records, quoted=quoted).csv)
        return stats
    finally:
        cached.unpersist()


def export_delimited(
    df: DataFrame,
    destinations: list[str],
    sep: str = ",",
    max_bytes: int = MAX_FILE_BYTES,
    *,
    order: list[str] | None = None,
) -> ExportStats:
    """Delimited text with a header and no quoting, written to every destination folder.

    Values holding the separator or a line break would corrupt unquoted text, so the export is
    rejected before anything is written. The rows are computed once and reused for every destination.
    With ``order`` the files, in order of their names, are one sequence sorted by these columns.
    """
    return _export(df, destinations, sep, max_bytes, order, quoted=False)


def export_csv(
    df: DataFrame, destination: str, sep: str = ";", max_bytes: int = MAX_FILE_BYTES, *, order: list[str] | None = None
) -> ExportStats:
    """CSV with a header, every value quoted and embedded quotes doubled; overwrites."""
    return _export(df, [destination], sep, max_bytes, order, quoted=True)


def append_export_log(
    spark: SparkSession, log_path: str, path: str, label: str, exported_at: datetime, run_id: str | None = None
) -> None:
    """Append one (path, label, time) row to the export log.

    A run that is repeated after a failure gives the same ``run_id`` again, and is logged once.
    """
    row = spark.createDataFrame([(path, label, exported_at)], LOG_SCHEMA)
    name = uuid.uuid4().hex if run_id is None else hashlib.sha256(f"{run_id}\n{label}".encode()).hexdigest()
    append_once(row, log_path, f"export-{name}")
