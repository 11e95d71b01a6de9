"""Calendar periods of wall-clock timestamps.

Timestamps in the feeds carry no zone. Spark's `date_trunc` returns a zoned timestamp and shifts on daylight-saving
days, so periods are taken on dates and cast back to TIMESTAMP_NTZ, which never involves the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day 00:00 of the month of `ts`, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week of `ts`, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """`ts` truncated to the hour, as TIMESTAMP_NTZ."""
    day = F.to_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(ts), day)


def months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of `start` to the month of `end` (an int)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def add_months_ntz(month: Column, k: Column) -> Column:
    """`month` (a month start) moved by `k` calendar months, as TIMESTAMP_NTZ."""
    return F.add_months(F.to_date(month), k).cast("timestamp_ntz")
