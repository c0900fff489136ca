"""Row-level column expressions for transactions and events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_SECOND, micros_between


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_valid_amount(amount: Column) -> Column:
    """Check that an amount is finite and non-negative, propagating nulls."""
    return is_finite(amount) & (amount >= 0)


def log_amount(amount: Column | str) -> Column:
    """Compute ln(1 + amount) to reduce right skew. Returns null for amounts of -1 or less."""
    return F.log1p(amount)


def amount_for_event_type(
    target_type: str, event_type: str = "event_type", amount: str = "amount"
) -> Column:
    """Return the amount if the event type exactly matches ``target_type``, otherwise null.

    Using null instead of zero lets a sum distinguish "no matching events" from a total of zero.
    """
    return F.when(F.col(event_type) == target_type, F.col(amount))


def purchase_amount(event_type: str = "event_type", amount: str = "amount") -> Column:
    """Return the amount for purchase events, otherwise null."""
    return amount_for_event_type("purchase", event_type, amount)


def latency_micros(
    event_time: str = "event_time", arrival_time: str = "arrival_time"
) -> Column:
    """Return the arrival latency in microseconds. It can be negative if the producer's clock is ahead."""
    return micros_between(F.col(event_time), F.col(arrival_time))


def arrived_within(limit_seconds: int) -> Column:
    """Check that event time and arrival time differ by at most ``limit_seconds``. False if either is null."""
    return F.coalesce(
        F.abs(latency_micros()) <= limit_seconds * MICROS_PER_SECOND, F.lit(False)
    )
