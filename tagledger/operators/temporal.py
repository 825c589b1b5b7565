"""As-of lookups and look-back tests over time- or sequence-ordered rows of the same key.

The reports ask questions such as "the highest token id registered on or before the order date" or
"the lowest activation on or after it". Written as correlated ``TOP 1`` subqueries they compare
every pair of rows within a key. Here they are prefix scans: both sides are stacked, and a running
max (or min) over the key's rows in order answers every probe at once.

The scan runs in two levels so that a key holding a large share of the rows does not become one
task: rows are cut into (key, bucket) blocks, where the bucket is a coarse, order-preserving slice
of the ordering (a month of time, a range of sequence numbers). Inside a block, a window gives the
running value; across blocks, a per-key window over one summary row per block gives the value of
all earlier blocks. The result is the better of the two.

NULL keys never match: a window would put them together, whereas ``=`` in a join does not.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_long(c: Column, dtype: T.DataType) -> Column:
    """A number that orders like the column; for timestamps without zone it is exact microseconds,
    independent of the session time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        return F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def month_bucket(c: Column) -> Column:
    """Order-preserving month slice of a date or timestamp (months since 1970)."""
    return (F.year(c) - 1970) * 12 + F.month(c) - 1


def range_bucket(width: int):
    def bucket(c: Column) -> Column:
        return F.floor(c / F.lit(width)).cast("long")

    return bucket


def prefix_extremes(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    *,
    bucket,
    extreme: str = "max",
    descending: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add a column for each of ``values``: its max (or min) over the rows of the same ``by`` key at or
    before this row in ``order`` (strictly before with ``strict``; later rows first with
    ``descending``). NULL values do not take part. Rows with a NULL key or order get NULL.

    ``bucket`` maps the order column to a coarse, non-decreasing slice number. All values are found in one
    scan, so the rows are shuffled once however many there are.
    """
    agg = F.max if extreme == "max" else F.min
    best = F.greatest if extreme == "max" else F.least
    dtype = rows.schema[order].dataType
    sign = -1 if descending else 1
    o = _as_long(F.col(order), dtype) * sign
    b = bucket(F.col(order)) * sign
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    keyed = keyed & F.col(order).isNotNull()
    # Rows without a key can neither give nor get a value, and would all meet in one window.
    unkeyed = rows.where(~keyed)
    own = {f"_v{i}": value for i, value in enumerate(values.values())}
    staged = rows.where(keyed).withColumns({"_o": o, "_b": b, **own})
    # Level 2: running value inside each (key, bucket) block; peers (equal order) count unless
    # strict. This is the only step that shuffles the rows themselves.
    frame_end = -1 if strict else Window.currentRow
    inside = Window.partitionBy(*by, "_b").orderBy("_o").rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    scanned = staged.withColumns({f"_in{v}": agg(v).over(inside) for v in own})
    # Level 1: one summary row per block, aggregated where the blocks already are (no shuffle),
    # then the value of all earlier blocks of the key from a window over the small summaries.
    blocks = scanned.groupBy(*by, "_b").agg(*[agg(v).alias(f"_block{v}") for v in own])
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*by, "_b", *[agg(f"_block{v}").over(earlier).alias(f"_prior{v}") for v in own])
    joined = scanned.join(prior, [*by, "_b"], "left")
    found = joined.withColumns(
        {out: best(F.col(f"_prior{v}"), F.col(f"_in{v}")) for out, v in zip(values, own, strict=True)}
    ).drop("_o", "_b", *[f"{part}{v}" for v in own for part in ("", "_in", "_prior")])
    nothing = {out: F.lit(None).cast(found.schema[out].dataType) for out in values}
    return found.unionByName(unkeyed.withColumns(nothing))


def prefix_extreme(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    value: Column,
    contributes: Column,
    *,
    out: str = "prefix_value",
    **options,
) -> DataFrame:
    """``prefix_extremes`` of one value, which only the rows that meet ``contributes`` give."""
    return prefix_extremes(rows, by, order, {out: F.when(contributes, value)}, **options)


def asof_lookups(
    probes: DataFrame,
    histories: Mapping[str, tuple[DataFrame, str, Column]],
    by: Sequence[str],
    probe_time: str,
    *,
    extreme: str,
    descending: bool,
    bucket=month_bucket,
    prune_events: bool = True,
) -> DataFrame:
    """For each probe and each of ``histories``, the extreme value among events of its key at or before
    its time (``descending=False``) or at or after it (``descending=True``); NULL when none.

    A history is (events, name of their time column, value). The result has the probe columns plus one
    column per history, under its name. Probes and the events of all histories are scanned together. With
    ``prune_events`` the events are first semi-joined to the probes' keys, so a small probe set (one
    month's orders) scans only the events of its own keys.
    """
    keys = None
    if prune_events:
        keyed = F.lit(True)
        for k in by:
            keyed = keyed & F.col(k).isNotNull()
        keys = probes.select(*by).where(keyed).distinct()
    stacked = probes.withColumns({"_t": F.col(probe_time), "_probe": F.lit(True)})
    for i, (events, event_time, value) in enumerate(histories.values()):
        ev = events.select(*by, F.col(event_time).alias("_t"), value.alias(f"_val{i}"))
        if keys is not None:
            ev = ev.join(keys, list(by), "left_semi")
        stacked = stacked.unionByName(ev.withColumn("_probe", F.lit(False)), allowMissingColumns=True)
    scanned = prefix_extremes(
        stacked, by, "_t", {out: F.col(f"_val{i}") for i, out in enumerate(histories)},
        bucket=bucket, extreme=extreme, descending=descending,
    )
    return scanned.where("_probe").select(*probes.columns, *histories)


def asof_lookup(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    probe_time: str,
    event_time: str,
    value: Column,
    *,
    out: str = "match",
    **options,
) -> DataFrame:
    """``asof_lookups`` in one history, with its values in ``out``."""
    return asof_lookups(probes, {out: (events, event_time, value)}, by, probe_time, **options)
