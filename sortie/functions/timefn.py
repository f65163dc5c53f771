"""Time helpers on columns: epoch-aligned floors, seconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_time(col, seconds: float) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (0.1 s, 10 s, a day)."""
    step = int(round(seconds * MICROS_PER_SECOND))
    us = micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def add_seconds(col, seconds) -> Column:
    """``col + seconds`` rounded to the microsecond (``seconds`` may be fractional)."""
    secs = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(micros(col) + F.round(secs * MICROS_PER_SECOND).cast("long"))


def timestamp_from_seconds(day, seconds) -> Column:
    """Midnight ``day`` plus fractional ``seconds`` since midnight, rounded to the microsecond.

    Rounding rather than truncating keeps ``1.001 s`` at 1,001,000 microseconds.
    """
    return add_seconds(day, seconds)


def seconds_since_midnight(col) -> Column:
    """Seconds since 00:00 UTC of the timestamp's own day."""
    return F.pmod(micros(col), F.lit(MICROS_PER_DAY)) / float(MICROS_PER_SECOND)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (micros(later) - micros(earlier)) / float(MICROS_PER_SECOND)


def day_start(col) -> Column:
    """00:00 UTC of the timestamp's day."""
    return floor_time(col, 86_400)
