"""Time arithmetic on epoch microseconds, independent of the session time zone.

Windows and batches are aligned to multiples of their length since the Unix
epoch, and calendar fields are read in UTC, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


_UNIT_MICROS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3600 * MICROS_PER_SECOND, "hour": 3600 * MICROS_PER_SECOND,
    "hours": 3600 * MICROS_PER_SECOND,
    "d": 86400 * MICROS_PER_SECOND, "day": 86400 * MICROS_PER_SECOND,
    "days": 86400 * MICROS_PER_SECOND,
}


def parse_duration_micros(duration: str | int | float) -> int:
    """Microseconds in a duration such as ``"2 seconds"``, ``"20 s"`` or ``"1 minute"``.

    A bare number is taken as seconds.
    """
    if isinstance(duration, (int, float)):
        return int(round(duration * MICROS_PER_SECOND))
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower() or "s"
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return int(round(float(amount) * _UNIT_MICROS[unit]))


def bucket_end(ts: Column, length_micros: int) -> Column:
    """End T of the interval ``[T - length, T)`` holding ``ts``; T is a multiple of length."""
    us = F.unix_micros(ts)
    length = F.lit(length_micros).cast("bigint")
    # integer arithmetic: exact for any instant, before the epoch included
    return F.timestamp_micros(us - F.pmod(us, length) + length)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")
