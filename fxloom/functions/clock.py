"""UTC time bucketing on epoch microseconds.

Spark's ``date_trunc`` and ``to_date`` follow the session time zone. Hours and
days in this library are UTC clock hours and UTC days, so they are computed on
epoch values instead: the result is the same under any session zone and stays
inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, unit_us: int) -> Column:
    """Start of the fixed-length UTC bucket (hour, day, minute) holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return floor_time(ts, HOUR_US)


def minute_start(ts: Column | str) -> Column:
    """Start of the minute holding ``ts``."""
    return floor_time(ts, 60_000_000)


def day_start(ts: Column | str) -> Column:
    """UTC midnight of the day holding ``ts``, as a timestamp."""
    return floor_time(ts, DAY_US)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding ``ts``."""
    return F.trunc(utc_date(ts), "month")


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    """``ts`` shifted by a whole number of hours (exact, zone-free)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * F.lit(HOUR_US))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both hour-aligned)."""
    return ((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(HOUR_US)).cast("long")


# Python-side helpers for parameters: they turn into literals that Catalyst can
# fold and push down into the scans.

def as_utc(value: datetime | date | str) -> datetime:
    """Parse a parameter into an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def from_micros(value: int) -> datetime:
    """Aware UTC datetime of collected epoch microseconds, whatever the machine's time zone."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=value)


def minus_one_month(value: datetime) -> datetime:
    """Same time one calendar month earlier; the day is clamped to the month's end."""
    year, month = (value.year, value.month - 1) if value.month > 1 else (value.year - 1, 12)
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def floor_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def floor_day(value: datetime) -> datetime:
    return value.replace(hour=0, minute=0, second=0, microsecond=0)


def next_hour(value: datetime) -> datetime:
    """Start of the clock hour after the one holding ``value``."""
    return floor_hour(value) + timedelta(hours=1)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = (as_utc(value) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
