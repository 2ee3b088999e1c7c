"""Time expressions.  Event times are wall-clock ``TIMESTAMP_NTZ``; load times are UTC
instants.  Range frames are ordered by microseconds since the epoch so that every span
is a plain numeric bound, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(name: str) -> Column:
    """Microseconds since 1970-01-01 of the wall-clock time in column ``name``
    (no zone conversion)."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{name}`)")


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a UTC instant (``TIMESTAMP``)."""
    return F.unix_micros(ts)


def utc_wall_clock(name: str) -> Column:
    """The UTC instant in column ``name`` as its UTC wall-clock ``TIMESTAMP_NTZ``,
    whatever the session zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{name}`), {_EPOCH_NTZ})")


def utc_date(name: str) -> Column:
    """Calendar date in UTC of the instant in column ``name``."""
    return F.to_date(utc_wall_clock(name))
