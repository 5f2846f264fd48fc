"""Calendar helpers that do not depend on the session time zone.

Transaction timestamps are wall-clock times without zone (timestamp_ntz);
broker timestamps are instants (timestamp). Processing dates and lags are
defined in UTC, so they are computed from epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def calendar_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a broker timestamp (the processing date)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(instant: Column) -> Column:
    """A broker timestamp truncated to its UTC hour."""
    hour_us = F.floor(F.unix_micros(instant) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(hour_us)


def wall_clock_micros(wall: Column) -> Column:
    """Epoch microseconds of a wall-clock timestamp read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)


def lag_seconds(ingest_ts: Column, wall: Column) -> Column:
    """Seconds, with microseconds, from a wall-clock time read as UTC to a broker time."""
    return (F.unix_micros(ingest_ts) - wall_clock_micros(wall)) / F.lit(1_000_000.0)


def year_of(d: Column) -> Column:
    return F.year(d).cast("int")


def month_of(d: Column) -> Column:
    return F.month(d).cast("int")
