"""Stacking, fallbacks and period replacement."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], column: str = "source") -> DataFrame:
    """``UNION ALL`` of frames aligned by name, each labelled with its key."""
    tagged = [df.withColumn(column, F.lit(label)) for label, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def union_with_fallback(primary: DataFrame, secondary: DataFrame, key: Sequence[str]) -> DataFrame:
    """All primary rows, plus the secondary rows of keys the primary lacks."""
    missing = secondary.join(primary.select(*key).distinct(), list(key), "left_anti")
    return primary.unionByName(missing)


def replace_period(history: DataFrame, fresh: DataFrame, match: Column) -> DataFrame:
    """History without the rows of one period, plus that period's fresh rows.

    ``match`` selects the period's rows; rows where it is NULL (a NULL period) are kept.
    """
    return history.where(~match.eqNullSafe(True)).unionByName(fresh)
