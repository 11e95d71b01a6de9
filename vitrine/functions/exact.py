"""Exact ratios and rounding.

Money is decimal and durations are integer microseconds, so a mean or a percentage is a ratio of two exact numbers.
Rounding such a ratio through a double, or through Spark's decimal division (which keeps six fractional digits), can
land on the wrong side of a half. Ratios that are reported rounded are therefore computed with integer arithmetic:

    round(a / b, n) = sign(a·b) · ((2·|a|·10ⁿ + |b|) div (2·|b|)) / 10ⁿ

which rounds halves away from zero, like rounding in SQL numerics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
_WIDE = T.DecimalType(38, 0)


def _as_integer(col: Column, scale: int) -> Column:
    """10**scale · col as decimal(38,0); exact when col has at most `scale` fractional digits."""
    if scale:
        col = col * F.lit(10**scale)
    return col.cast(_WIDE)


def round_ratio(
    num: Column,
    den: Column,
    digits: int,
    out_type: T.DecimalType,
    scale: int = 0,
    factor: int = 1,
) -> Column:
    """round(factor · num / den, digits), halves away from zero, computed exactly.

    `scale` is the largest number of fractional digits of num and den (2 for money), so both become integers before
    the division. NULL when den is 0 or either side is NULL.
    """
    a = _as_integer(num, scale) * F.lit(factor * 10**digits)
    b = _as_integer(den, scale)
    a, b = a.cast(_WIDE), b.cast(_WIDE)
    quotient = F.call_function("div", (F.abs(a) * 2 + F.abs(b)).cast(_WIDE), (F.abs(b) * 2).cast(_WIDE))
    signed = quotient * F.signum(a).cast("long") * F.signum(b).cast("long")
    value = signed.cast(T.DecimalType(38, digits)) / F.lit(10**digits)
    return F.when(b != 0, value.cast(out_type)).cast(out_type)


def ratio_pct(num: Column, den: Column) -> Column:
    """100 · num / den as an unrounded double; NULL when den is 0 or NULL."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def to_micros_days(micros: Column) -> Column:
    """Integer microseconds as fractional days (a double), the unit durations are reported in."""
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from `start` to `end`, two wall-clock timestamps; no time zone is involved."""
    return F.timestamp_diff("MICROSECOND", start, end)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of `totals`, a global aggregate of exactly one row, to every row of `df`.

    A one-row side is the smallest possible broadcast, so this costs one pass over `df` and no shuffle.
    """
    return df.crossJoin(F.broadcast(totals))


def mean_of(total: Column, count: Column) -> Column:
    """total / count as an unrounded double; NULL when count is 0 or either side is NULL."""
    return F.when(count != 0, total.cast("double") / count.cast("double"))


def mean_days(micros_total: Column, count: Column) -> Column:
    """Mean duration in days from a sum of integer microseconds and a count; NULL when count is 0."""
    return F.when(count != 0, micros_total.cast("double") / (count.cast("double") * float(MICROS_PER_DAY)))
