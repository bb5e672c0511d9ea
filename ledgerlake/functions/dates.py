"""Calendar arithmetic in UTC that does not depend on the session's time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: date | datetime) -> Column:
    """Build a timestamp literal, treating a date as midnight and a naive datetime as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(to_micros(dt - EPOCH)))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the number of ``width`` intervals since the epoch, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    # Integer division truncates toward zero, so add an offset that makes even the earliest timestamp positive.
    bucket_offset = (
        EPOCH - datetime.min.replace(tzinfo=timezone.utc) + DAY
    ) // width + 1
    return (
        F.call_function(
            "div",
            epoch_micros + bucket_offset * to_micros(width),
            F.lit(to_micros(width)),
        )
        - bucket_offset
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def days_since(timestamp: Column, as_of: date | datetime) -> Column:
    """Count calendar days from ``timestamp`` to ``as_of``, ignoring the time of day. The result may be negative."""
    return F.datediff(utc_day(instant(as_of)), utc_day(timestamp))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(F.lit(0), calendar_months_between(start, end)),
        lambda offset: F.add_months(start, offset),
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
