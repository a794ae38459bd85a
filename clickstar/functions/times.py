"""Time helpers that do not depend on the session time zone.

Event times are UTC epoch microseconds. Spark's ``to_date(timestamp)`` follows the
session time zone, so UTC days are computed from the microsecond count instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def micros_to_ts(micros: Column) -> Column:
    """Epoch microseconds to a timestamp instant."""
    return F.timestamp_micros(micros)


def parse_event_date(s: Column) -> Column:
    """The exported ``YYYYMMDD`` text as a date."""
    return F.to_date(s, "yyyyMMdd")


def utc_day_from_micros(micros: Column) -> Column:
    """UTC calendar day of an epoch-microsecond instant."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    whole = F.floor(F.abs(diff) / F.lit(MICROS_PER_SECOND))
    return F.when(diff < 0, -whole).otherwise(whole).cast("long")


def sunday_week_of_year(d: Column) -> Column:
    """Week number where weeks start on Sunday and days before the year's first
    Sunday are week 0 (0 to 53); not the ISO week."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def week_start_sunday(d: Column) -> Column:
    """The Sunday starting the week that contains ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)
