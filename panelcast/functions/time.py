"""Column expressions for time: parsing instants, local wall clock, buckets.

All wall-clock values are ``timestamp_ntz``. Conversions from instants go
through epoch microseconds so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or ``Z`` (``T`` or space, optional fraction)
    as an instant; empty or unparsable text gives null."""
    return text.try_cast("timestamp")


def instant_to_local(instant: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, as ``timestamp_ntz``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def iso_to_local(text: Column, zone: str) -> Column:
    """ISO-8601 instant text to local wall-clock time; bad text gives null."""
    return instant_to_local(parse_instant(text), zone)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes."""
    return micros_between(start, end).cast("double") / MICROS_PER_MINUTE


def add_micros(ts: Column, micros) -> Column:
    return F.timestamp_add("MICROSECOND", micros if isinstance(micros, Column) else F.lit(micros), ts)


def day_start(ts: Column) -> Column:
    """Midnight of a wall-clock timestamp's date, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """Start of the hour containing ``ts``, as ``timestamp_ntz``."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def hour_ceil(ts: Column) -> Column:
    """The first hour start at or after ``ts``."""
    floor = hour_floor(ts)
    return F.when(floor == ts, floor).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))


def monday_weekday(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def ntz_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    return F.lit(value).cast("timestamp_ntz")
