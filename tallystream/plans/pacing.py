"""Compute a producer's send schedule from its target rate and bursts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_SECOND, micros_between
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.operators.running import SUM, RunningAggregate, with_running_aggregates

# Default producer rate in messages per second, and the rate multiplier during a burst.
DEFAULT_RATE = 100
BURST_FACTOR = 5


def with_planned_offset(
    events: DataFrame, order_by: Sequence[str], in_burst: Column, rate: Column
) -> DataFrame:
    """Add ``planned_offset_s``, the sum of the send intervals following the connection's earlier events.

    The interval is 1 / ``rate`` seconds, divided by ``BURST_FACTOR`` during a burst, or zero if the rate
    is not positive. ``order_by`` must be unique within a connection. The sum is accumulated as an integer
    number of burst intervals, so it stays exact regardless of stream length.
    """
    interval_units = F.when(in_burst, 1).otherwise(BURST_FACTOR)
    running_totals = with_running_aggregates(
        events,
        ["connection_id"],
        order_by,
        {"_gaps": RunningAggregate(SUM, interval_units)},
    )
    offset = F.when(
        rate > 0, (F.col("_gaps") - interval_units) / (rate * float(BURST_FACTOR))
    ).otherwise(0.0)
    return running_totals.withColumn("planned_offset_s", offset).drop("_gaps")


def build_burst_schedule(sent: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each logged send's planned and actual offset, in seconds from its connection's first event."""
    per_connection = (
        sent.groupBy("connection_id")
        .agg(F.min("event_time").alias("first_time"))
        .join(targets, "connection_id", "left")
        .select(
            "connection_id",
            "first_time",
            F.coalesce("target_rate", F.lit(DEFAULT_RATE)).alias("target_rate"),
        )
    )
    send_log = sent.select("send_id", "connection_id", "event_time", "in_burst")
    sends = materialize(
        lookup_join(
            send_log, materialize(per_connection, "first-sends"), ["connection_id"]
        )
        .withColumn(
            "actual_us", micros_between(F.col("first_time"), F.col("event_time"))
        )
        .drop("first_time", "event_time")
        .distinct(),
        "sends",
    )
    return with_planned_offset(
        sends, ["actual_us", "send_id"], F.col("in_burst"), F.col("target_rate")
    ).select(
        "send_id",
        "connection_id",
        "target_rate",
        "planned_offset_s",
        (F.col("actual_us") / MICROS_PER_SECOND).alias("actual_offset_s"),
    )
