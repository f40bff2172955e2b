"""UTC calendar parts of timestamps, computed from epoch microseconds so that the
session time zone never moves an hour, day or month boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_seconds(c: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the timestamp."""
    micros = F.unix_micros(_col(c))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(F.floor(micros / step) * step)


def utc_minute(c: Column | str) -> Column:
    return floor_to_seconds(c, 60)


def utc_hour(c: Column | str) -> Column:
    return floor_to_seconds(c, 3600)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of the timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_hour_of_day(c: Column | str) -> Column:
    secs = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_SECOND))
    return F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))

