"""Date and time helpers. Timestamps are stored as naive UTC; runs are scheduled in the business time zone."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheduling time zone and the local times of the two daily loads.
BUSINESS_ZONE = "Asia/Kolkata"
PRIMARY_TIME = time(12, 30)
FALLBACK_TIME = time(16, 0)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return to_utc(datetime.now(UTC))


def scheduled_run_time(day: date, local_time: time) -> datetime:
    """Return the UTC timestamp of a run scheduled for the given business date and local time."""
    return to_utc(datetime.combine(day, local_time, ZoneInfo(BUSINESS_ZONE)))


def business_day(timestamp: datetime) -> date:
    """Convert a datetime to a date in the business time zone."""
    return (
        to_utc(timestamp).replace(tzinfo=UTC).astimezone(ZoneInfo(BUSINESS_ZONE)).date()
    )


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return F.lit(to_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def business_date(timestamp: Column) -> Column:
    """Convert a UTC timestamp column to a date in the business time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE), timestamp).cast(
        "date"
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each timestamp to whole seconds first."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return (end - epoch).cast("bigint") - (start - epoch).cast("bigint")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")
