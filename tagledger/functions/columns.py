"""Column rules shared by the reports: labels, clamps, keys, money and calendar arithmetic.

Every function returns a native ``Column`` expression, so it runs inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: str | Column, pattern: str, *, ignore_case: bool) -> Column:
    """SQL pattern match; NULL input gives NULL, which a filter drops."""
    c = col(c)
    return c.ilike(pattern) if ignore_case else c.like(pattern)


def not_matches(c: str | Column, pattern: str, *, ignore_case: bool) -> Column:
    """Negated pattern match that also drops NULL (``NOT ILIKE`` semantics)."""
    return ~matches(c, pattern, ignore_case=ignore_case)


def label_by_pattern(
    c: str | Column, patterns: Iterable[str], fallback: str, *, ignore_case: bool
) -> Column:
    """Keep the value when it matches any pattern, else the fallback (NULL included)."""
    c = col(c)
    rule = None
    for pattern in patterns:
        hit = matches(c, pattern, ignore_case=ignore_case)
        rule = hit if rule is None else (rule | hit)
    return F.when(rule, c).otherwise(F.lit(fallback))


def first_match(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Ordered ``CASE``: the first rule whose condition is true; a NULL condition falls through."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def null_when(c: str | Column, cond: Column) -> Column:
    """Blank a value when the condition holds."""
    return F.when(cond, F.lit(None)).otherwise(col(c))


def clamp_floor(c: str | Column, floor: date | str | Column) -> Column:
    """Raise a value to a floor; NULL stays NULL, and a NULL floor leaves the value as it is."""
    c = col(c)
    floor = floor if isinstance(floor, Column) else F.lit(floor)
    return F.when(c < floor, floor).otherwise(c)


def strip_leading_zeros(c: str | Column) -> Column:
    return F.ltrim(col(c), F.lit("0"))


def normalize_document(primary: str | Column, fallback: str | Column) -> Column:
    """Tax id without leading zeros; when the primary is NULL, the fallback without '.', '-'."""
    cleaned = F.translate(col(fallback), ".-", "")
    return F.coalesce(strip_leading_zeros(primary), strip_leading_zeros(cleaned))


def day_of(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def month_boundaries(a: str | Column, b: str | Column) -> Column:
    """Calendar month boundaries crossed from a to b (Jan 31 to Feb 1 is 1)."""
    a, b = col(a), col(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def padded_label(n: Column, prefix: str, width: int, default: str) -> Column:
    """``prefix`` plus n left-padded with zeros and cut to ``width``; NULL n gives the default."""
    return F.coalesce(F.concat(F.lit(prefix), F.lpad(n.cast("string"), width, "0")), F.lit(default))


def cents_to_money(c: str | Column) -> Column:
    """Exact decimal amount from integer cents."""
    return (col(c).cast(T.DecimalType(20, 0)) / F.lit(100).cast(T.DecimalType(3, 0))).cast(
        T.DecimalType(22, 2)
    )


def payment_label(method_id: str | Column) -> Column:
    """Payment method label of the order extract (credit 4, debit 7, anything else, NULL too)."""
    m = col(method_id)
    return first_match([(m == 4, "Crédito"), (m == 7, "Débito")], "Outros")


def midnight(d: str | Column) -> Column:
    """A date as a timestamp at 00:00, without zone."""
    return F.to_date(col(d)).cast(T.TimestampNTZType())


def lit_date(d: date) -> Column:
    return F.lit(d).cast(T.DateType())


def lit_ts(d: date) -> Column:
    """Midnight of a day as a timestamp without zone."""
    return F.lit(d.isoformat()).cast(T.TimestampNTZType())
