"""Keep one row per key: the newest or oldest by an ordering, with explicit NULL placement.

The choice is an aggregation, ``max_by``/``min_by`` over a struct sort key, not a ``row_number``
window. Aggregation combines map-side before the shuffle, so a key holding a large share of the rows
(all NULL keys form one group, for example) is reduced in every task instead of being sorted in a
single one. Rows still tied on the sort key are broken by the remaining columns, which makes the
choice independent of partitioning and input order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    tiebreak: Sequence[str] | None,
    *,
    newest: bool,
    nulls_win: bool,
) -> DataFrame:
    order_col = F.col(order) if isinstance(order, str) else order
    payload = [c for c in df.columns if c not in keys]
    ties = list(tiebreak) if tiebreak is not None else []
    rest = [c for c in payload if c not in ties]
    # The NULL flag comes first: with max it makes NULL win when set, with min when cleared.
    null_flag = order_col.isNull() if nulls_win == newest else order_col.isNotNull()
    # One struct holds the sort key and the row, so the aggregation buffer keeps a single copy;
    # the payload fields after the key break remaining ties deterministically.
    ranked = F.struct(
        null_flag.alias("_n"),
        order_col.alias("_o"),
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)],
        *[F.col(c) for c in rest],
    )
    pick = F.max if newest else F.min
    picked = df.groupBy(*keys).agg(pick(ranked).alias("_row"))
    fields = {c: F.col("_row")[c] for c in rest}
    fields.update({c: F.col("_row")[f"_t{i}"] for i, c in enumerate(ties)})
    return picked.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in df.columns])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    tiebreak: Sequence[str] | None = None,
    *,
    nulls_win: bool = True,
) -> DataFrame:
    """The row with the greatest ``order`` per key; by default a NULL order ranks above all."""
    return _pick(df, keys, order, tiebreak, newest=True, nulls_win=nulls_win)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    tiebreak: Sequence[str] | None = None,
    *,
    nulls_win: bool = False,
) -> DataFrame:
    """The row with the smallest ``order`` per key; by default a NULL order ranks below all."""
    return _pick(df, keys, order, tiebreak, newest=False, nulls_win=nulls_win)


def top_value_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    value: str,
    *,
    descending: bool = True,
    nulls_first: bool = True,
    out: str = "top_value",
) -> DataFrame:
    """The ``value`` of the first row per key in the given order, as a small key table."""
    null_flag = order.isNull() if nulls_first == descending else order.isNotNull()
    ties = F.col(value).isNull() if descending else F.col(value).isNotNull()
    sort_key = F.struct(null_flag, order, ties, F.col(value))
    pick = F.max_by if descending else F.min_by
    return df.groupBy(*keys).agg(pick(F.col(value), sort_key).alias(out))
