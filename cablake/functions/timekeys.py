"""Calendar keys and durations of zone-less trip times.

Trip times are ``timestamp_ntz`` wall-clock values, so dates and hours never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    """Wall-clock date of a timestamp."""
    return F.to_date(_col(ts))


def clock_hour(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def month_label(ts: str | Column, sep: str = "-") -> Column:
    """``yyyy-MM`` (or ``yyyy_MM`` with sep='_') of a date or timestamp."""
    return F.date_format(_col(ts), f"yyyy{sep}MM")


def month_of_file(name: str | Column) -> Column:
    """The ``YYYY-MM`` named in a monthly source file name, NULL if none."""
    return F.nullif(F.regexp_extract(_col(name), r"(\d{4}-\d{2})", 1), F.lit(""))


def month_start(month: str | Column) -> Column:
    """First instant of a ``YYYY-MM`` month as a timestamp_ntz."""
    return F.to_timestamp_ntz(F.concat(_col(month), F.lit("-01 00:00:00")))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, exact to the microsecond; negative when end
    precedes start; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
