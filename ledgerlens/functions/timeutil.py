"""Calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def end_of_utc_day(d: Column) -> Column:
    """Last microsecond of a date, 23:59:59.999999 UTC."""
    return F.timestamp_micros((F.unix_date(d).cast("long") + 1) * F.lit(MICROS_PER_DAY) - 1)


def month_end(d: Column) -> Column:
    return F.last_day(d)
