"""Producer-to-consumer delivery analyses: event loss, replays, backlog and lateness.

IDs are reused, so an event is identified by the composite key (``event_id``, ``event_time``). Null IDs
compare as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.clock import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    aligned_window_start,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    micros_between,
)
from tallystream.functions.values import purchase_amount
from tallystream.operators.event_windows import assign_event_closed_windows
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.operators.running import (
    COUNT,
    MAX,
    MIN,
    SUM,
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)
from tallystream.operators.skew import null_safe_join
from tallystream.plans.connections import window_origins
from tallystream.plans.metrics import (
    WINDOW_SECONDS,
    select_event_closed_inputs,
    measure,
)

EVENT_KEY = ("event_id", "event_time")
STREAM_ORDER = ("arrival_time", "receipt_id")
CANDIDATE_DELAYS = (0, 1, 5, 10, 30, 60, 600)


def reconcile(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return events whose sent and received counts differ, labeled ``lost``, ``duplicated`` or ``unlogged``."""
    sends = sent.select("send_id", *EVENT_KEY).distinct()
    receipts = measure(received).select("arrival_time", *EVENT_KEY)
    sent_count = F.count("send_id")
    received_count = F.count("arrival_time")
    outcome = (
        F.when(sent_count == 0, "unlogged")
        .when(received_count < sent_count, "lost")
        .otherwise("duplicated")
    )
    return (
        sends.unionByName(receipts, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            sent_count.alias("sent_count"),
            received_count.alias("received_count"),
            outcome.alias("outcome"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .filter("sent_count != received_count")
    )


def compute_crash_loss(
    connections: DataFrame, sent: DataFrame, received: DataFrame
) -> DataFrame:
    """Summarize open-window and undelivered events for each crashed connection that had traffic."""
    crashed = connections.filter(F.col("close_reason") == "crash")

    def filter_to_crashed(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, crashed.select("connection_id"), ["connection_id"], "inner"
        )

    consumed = filter_to_crashed(
        select_event_closed_inputs(measure(received), "receipt_id")
    )
    open_windows = (
        assign_event_closed_windows(
            consumed, window_origins(crashed), "receipt_id", WINDOW_SECONDS
        )
        .groupBy("connection_id", "start_us")
        .agg(
            F.count("*").alias("open_events"),
            F.sum("purchase").alias("open_volume"),
            F.max("closes").alias("closed"),
        )
        .filter("NOT closed")
    )
    sent_events = (
        filter_to_crashed(
            sent.select(
                "send_id",
                "connection_id",
                *EVENT_KEY,
                purchase_amount().alias("purchase"),
            )
        )
        .distinct()
        .groupBy("connection_id", *EVENT_KEY)
        .agg(F.count("*").alias("sends"), F.sum("purchase").alias("purchase"))
    )
    undelivered = (
        null_safe_join(
            sent_events, received.select(*EVENT_KEY).distinct(), EVENT_KEY, "anti"
        )
        .groupBy("connection_id")
        .agg(
            F.sum("sends").alias("undelivered_events"),
            F.sum("purchase").alias("undelivered_volume"),
        )
    )
    connections_with_traffic = (
        sent.select("connection_id").union(received.select("connection_id")).distinct()
    )
    return (
        crashed.join(connections_with_traffic, "connection_id", "semi")
        .join(open_windows, "connection_id", "left")
        .join(undelivered, "connection_id", "left")
        .fillna(0, ["open_events", "undelivered_events"])
        .select(
            "connection_id",
            "open_events",
            "open_volume",
            "undelivered_events",
            "undelivered_volume",
        )
    )


def compute_replay_inflation(received: DataFrame) -> DataFrame:
    """Compute the event count and purchase volume attributable to replays, per arrival minute."""
    receipts = measure(received).select(*EVENT_KEY, *STREAM_ORDER, "purchase")
    numbered = with_running_aggregates(
        receipts,
        EVENT_KEY,
        STREAM_ORDER,
        {"copy_no": RunningAggregate(COUNT, F.lit(1))},
    )
    is_replay = F.col("copy_no") > 1
    purchase = F.col("purchase")
    return numbered.groupBy(
        aligned_window_start("arrival_time", 60).alias("minute_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_replay).alias("replay_count"),
        F.sum(purchase).alias("reported_volume"),
        F.sum(F.when(~is_replay, purchase)).alias("original_volume"),
        F.sum(F.when(is_replay, purchase)).alias("replay_volume"),
    )


def compute_id_collision_rate(received: DataFrame) -> DataFrame:
    """Compute the fraction of distinct events that deduplicating by ID alone would drop, per event-time hour."""
    events_per_id = F.col("count")
    return (
        received.select(*EVENT_KEY)
        .dropna()
        .distinct()
        .groupBy(
            aligned_window_start("event_time", 3_600).alias("hour_start"), "event_id"
        )
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum(events_per_id).alias("event_count"),
            F.count("*").alias("id_count"),
            F.count_if(events_per_id > 1).alias("reused_ids"),
            F.max(events_per_id).alias("most_events_per_id"),
            (F.sum(events_per_id - 1) / F.sum(events_per_id)).alias("lost_share"),
        )
    )


def compute_backlog_depth(
    received: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events produced but not yet received at window end, per connection and window with arrivals.

    An event in flight across a window boundary contributes +1 to its arrival window and -1 to its
    event-time window. A window's backlog is then the sum over all later windows, which avoids
    exploding each event into every window it spans.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    events = measure(received).select(
        "connection_id",
        epoch_micros(F.col("event_time")).alias("made_us"),
        floor_div(epoch_micros(F.col("arrival_time")), window_us).alias("window_no"),
    )
    event_window_no = floor_div(F.col("made_us"), window_us)
    crosses_window = event_window_no < F.col("window_no")
    increments = events.withColumn("waiting", crosses_window.cast("int"))
    decrements = events.filter(crosses_window).select(
        "connection_id", event_window_no.alias("window_no"), F.lit(-1).alias("waiting")
    )
    windows = (
        increments.unionByName(decrements, allowMissingColumns=True)
        .groupBy("connection_id", "window_no")
        .agg(
            F.count("made_us").alias("event_count"),
            F.sum("waiting").alias("waiting"),
            F.min("made_us").alias("made_us"),
        )
    )
    aggregates = {
        "backlog": RunningAggregate(SUM, F.col("waiting"), WindowFrame.AFTER),
        "oldest_us": RunningAggregate(MIN, F.col("made_us"), WindowFrame.AFTER),
    }
    end_us = (F.col("window_no") + 1) * window_us
    return (
        with_running_aggregates(
            materialize(windows, "backlog"),
            ["connection_id"],
            ["window_no"],
            aggregates,
        )
        .filter("event_count > 0")
        .select(
            "connection_id",
            from_epoch_micros(end_us - window_us).alias("window_start"),
            from_epoch_micros(end_us).alias("window_end"),
            "event_count",
            F.zeroifnull("backlog").alias("backlog"),
            F.when(
                F.col("backlog") > 0, (end_us - F.col("oldest_us")) / MICROS_PER_MILLI
            ).alias("oldest_wait_ms"),
        )
    )


def lateness_profile(
    received: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Summarize the late events a consumer would drop at each watermark delay, given in seconds.

    A connection's progress is its maximum event time so far. Each event time is capped at its arrival
    time so that one fast producer clock can't make all subsequent events appear late.
    """
    progress = RunningAggregate(MAX, F.least("event_time", "arrival_time"))
    events = measure(received).select(
        "connection_id", *STREAM_ORDER, "event_time", "purchase"
    )
    event_lags = with_running_aggregates(
        events, ["connection_id"], STREAM_ORDER, {"progress": progress}
    ).select(
        micros_between(F.col("event_time"), F.col("progress")).alias("lag_us"),
        "purchase",
    )

    def summarize_late_events(delay: int) -> Column:
        is_late = F.col("lag_us") > delay * MICROS_PER_SECOND
        return F.struct(
            F.lit(delay).alias("delay_s"),
            F.count_if(is_late).alias("late_events"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            F.sum(F.when(is_late, F.col("purchase"))).alias("late_purchase_volume"),
        )

    if min(delays) < 0:
        raise ValueError(f"delays must not be negative, got {list(delays)}")
    return event_lags.agg(
        F.array(*map(summarize_late_events, delays)).alias("delays")
    ).select(F.inline("delays"))
