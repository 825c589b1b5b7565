"""What the corpus operators share: words, ASCII case folding, row keys and shared folders."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.session import checkpoint_dir

ROWS_TOGETHER = 512  # rows that a task works on at a time
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Digits, a-z and everything beyond ASCII make words, once A-Z are lower-cased.
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")

# Characters beyond ASCII that lower() may change; it knows letters that patterns do not know yet.
_CASED_BEYOND_ASCII = r"[\x{80}-\x{10FFFF}&&[\p{IsUppercase}\p{Lt}\p{Cn}]]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed.

    ``lower`` is many times faster than ``translate`` and gives the same result for texts without
    upper-case letters beyond ASCII.
    """
    exact = F.translate(text, _UPPER, _UPPER.lower())
    return F.when(text.rlike(_CASED_BEYOND_ASCII), exact).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The lower-cased words of a text as an array; a NULL text has none.

    Letters beyond ASCII lose their case too, which changes no word boundary.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def word_bytes(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8, for code inside tasks; only A-Z are lower-cased."""
    return _WORD_BYTES.findall(text.encode().lower()) if text else []


def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The rows of a task, few at a time, so that it never holds what it derives from many."""
    for rows in batches:
        for at in range(0, len(rows), ROWS_TOGETHER):
            yield rows.iloc[at:at + ROWS_TOGETHER]


def packed(rows: DataFrame) -> DataFrame:
    """Every row as one struct column ``row``, so that no column added later can clash with its own."""
    return rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"))


def without(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``rows`` other than ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in rows.columns if c.lower() not in taken]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the session's shared checkpoint folder; nothing is created there yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps start from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, what a step has shuffled is freed when the step ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder as Parquet and read from there.

    Long chains of steps should be cut this way: a checkpoint passes on what Spark has inferred about all
    expressions before it, which adds up on the driver.
    """
    path = shared_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: Column, most: int = 64 << 20) -> DataFrame:
    """``df`` to be joined: broadcast when its rows add up to ``most`` bytes at the most.

    Its size is counted first. A larger table is joined by shuffling.
    """
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= most else df
