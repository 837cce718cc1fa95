"""Time helpers that do not depend on the session time zone.

Audit timestamps are instants. Reports group by UTC dates and hours, and
marks are carried as integer microseconds since the epoch, so results are
the same whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The floor a mark falls back to when the archive holds no cursor value.
FLOOR = datetime(1900, 1, 1, tzinfo=timezone.utc)


def to_micros(ts: datetime) -> int:
    """Microseconds since the epoch of an aware (or UTC-naive) datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def from_micros(micros: int) -> datetime:
    from datetime import timedelta

    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


FLOOR_MICROS = to_micros(FLOOR)


def utc(text: str) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` as a UTC instant."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ts_lit(micros: int) -> Column:
    """A timestamp literal from epoch microseconds; folds to a constant."""
    return F.timestamp_micros(F.lit(int(micros)))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(col: Column | str, unit_micros: int) -> Column:
    """Truncate an instant to a UTC-aligned bucket of ``unit_micros``."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.unix_micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_hour(col: Column | str) -> Column:
    return utc_floor(col, MICROS_PER_HOUR)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    secs = F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        F.ceil(diff / F.lit(MICROS_PER_SECOND))
    )
    return secs.cast("bigint")
