"""Calendar expressions: day keys, Sunday-first week numbers and whole-hour differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer; NULL for a NULL day."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.to_date(k.cast("string"), "yyyyMMdd")


def sunday_week(d: Column) -> Column:
    """Week of the year where the week holding 1 January is week 1 and weeks start on Sunday."""
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + first_weekday - 2).cast("int") / F.lit(7)).cast("int") + 1


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero; negative when end is first."""
    return F.timestamp_diff("HOUR", start, end).cast("int")
