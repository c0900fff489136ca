"""Microsecond arithmetic on ``timestamp_ntz`` values in UTC.

Casting between ``timestamp_ntz`` and ``timestamp`` depends on the session time zone. These functions
avoid that cast, so results are the same in every time zone and across daylight-saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MILLI = 1_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def add_micros(timestamp: Column, micros: Column) -> Column:
    """Add an integer number of microseconds to ``timestamp``."""
    return timestamp + F.expr(_MICROSECOND) * micros


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``."""
    return add_micros(F.expr(_EPOCH), micros)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, rounding down to the microsecond."""
    return from_epoch_micros(floor_div(nanos, 1_000))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of ``to_instant``."""
    return from_epoch_micros(F.unix_micros(instant))


def aligned_window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``. Spark drops rows where it is null."""
    return F.window(timestamp, f"{window_seconds} seconds")["start"]
