"""Epoch day and hour helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24

TimeBound = date | datetime | str


def to_epoch_day(col_name: str) -> Column:
    """Convert a date or timestamp column to days since 1970-01-01."""
    return F.unix_date(F.col(col_name).cast("date"))


def epoch_day_to_date(epoch_day: int) -> date | None:
    """Convert an epoch day to a date, or return None if it is out of range (e.g. an open-ended bound)."""
    ordinal = date(1970, 1, 1).toordinal() + epoch_day
    return (
        date.fromordinal(ordinal)
        if date.min.toordinal() < ordinal < date.max.toordinal()
        else None
    )


def epoch_hours_to_timestamp(hours: Column) -> Column:
    """Convert hours since 1970-01-01 00:00 to a timestamp."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + hours * F.expr(
        "interval 1 hour"
    )


def within_period(
    timestamp: Column, start: TimeBound | None, end: TimeBound | None
) -> Column:
    """Return whether ``timestamp`` is within the optional, inclusive bounds. An end date includes that whole day."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= timestamp >= _timestamp_literal(_parse_time_bound(start))
    if end is not None:
        end = _parse_time_bound(end)
        in_range &= (
            timestamp <= _timestamp_literal(end)
            if isinstance(end, datetime)
            else timestamp < _timestamp_literal(end + timedelta(days=1))
        )
    return in_range


def _parse_time_bound(bound: TimeBound) -> date | datetime:
    if not isinstance(bound, str):
        return bound
    try:
        return date.fromisoformat(bound)
    except ValueError:
        return datetime.fromisoformat(bound)


def _timestamp_literal(value: date | datetime) -> Column:
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")
