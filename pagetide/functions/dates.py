"""Date parsing and UTC conversions. Invalid dates become null instead of raising or rolling over."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, returning null if it is invalid or outside the years 1 to 9999."""
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, is_leap_year.cast("int") + 28)
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month)
    )
    return F.when(is_valid, F.make_date(year, month, day))


def date_from_number(yyyymmdd: Column) -> Column:
    """Convert a YYYYMMDD integer to a date, or null if it is invalid."""
    return date_from_parts(
        (yyyymmdd / 10000).cast("int"),
        (yyyymmdd / 100).cast("int") % 100,
        yyyymmdd % 100,
    )


def leading_date(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any time of day. Return null if it is missing or invalid."""
    return F.when(
        text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` columns of a date, for use with ``withColumns``."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def utc_time(date: Column, hours: Column | int) -> Column:
    """Return the timestamp ``hours`` after midnight UTC on ``date``, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.unix_date(date).cast("long") * SECONDS_PER_DAY + hours * SECONDS_PER_HOUR
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def to_epoch_hour(instant: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, for hourly arithmetic and range frames."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of ``to_epoch_hour``."""
    return F.timestamp_seconds(epoch_hour.cast("long") * SECONDS_PER_HOUR)
