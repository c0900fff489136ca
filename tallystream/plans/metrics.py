"""Windowed consumer metrics: event count, throughput, exact latency percentiles and purchase volume.

These functions expect *measured* events, which have ``latency_us`` and ``purchase`` (see ``measure``).
Throughput is based on the nominal window duration, and refunds are not subtracted from the volume.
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
    seconds,
)
from tallystream.functions.values import latency_micros, purchase_amount
from tallystream.operators.percentiles import aggregate_with_percentiles
from tallystream.operators.reuse import materialize
from tallystream.operators.running import (
    COUNT,
    RunningAggregate,
    with_running_aggregates,
)

WINDOW_SECONDS = 5
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
METRICS = ("event_count", "throughput", *PERCENTILES, "total_purchase_volume")
GRAINS = {60: "minute", 3_600: "hour", 86_400: "day"}


def measure(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time``, then add ``latency_us`` and ``purchase`` (the amount, for purchases)."""
    valid_events = events.filter(F.col("event_time").isNotNull())
    return valid_events.withColumns(
        {"latency_us": latency_micros(), "purchase": purchase_amount()}
    )


def latency_histogram(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count events and sum ``purchase`` per key and distinct latency.

    This pre-aggregation preserves everything the metrics need and distributes even a single key across all tasks.
    """
    return events.groupBy(*keys, "latency_us").agg(
        F.count("*").alias("events"), F.sum("purchase").alias("purchase")
    )


def latency_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] = (),
    *,
    weight: str | None = None,
    as_type: str = "double",
) -> DataFrame:
    """Compute ``aggregates`` and ``PERCENTILES`` by ``keys``, casting the exact decimal percentiles to ``as_type``."""
    percentiles_us = aggregate_with_percentiles(
        df, keys, "latency_us", PERCENTILES, aggregates, weight=weight
    )
    return percentiles_us.withColumns(
        {name: (F.col(name) / MICROS_PER_MILLI).cast(as_type) for name in PERCENTILES}
    )


def window_metrics(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int | Column,
    aggregates: Sequence[Column] = (),
    *,
    weight: str | None = None,
    as_type: str = "double",
) -> DataFrame:
    """Compute ``METRICS`` and any additional ``aggregates`` for each window identified by ``keys``.

    If the input is a ``latency_histogram``, pass its ``events`` column as ``weight``.
    """
    event_count = F.sum(weight) if weight else F.count("*")
    base_aggregates = [
        event_count.alias("event_count"),
        (event_count / window_seconds).alias("throughput"),
        F.sum("purchase").alias("total_purchase_volume"),
    ]
    return latency_percentiles(
        df, keys, [*base_aggregates, *aggregates], weight=weight, as_type=as_type
    )


def tumbling_metrics(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = (),
    *,
    event_time: str = "event_time",
    arrival_time: str = "arrival_time",
    event_type: str = "event_type",
    amount: str = "amount",
) -> DataFrame:
    """Compute ``METRICS`` for a stored event table over clock-aligned tumbling windows of arrival time.

    Input column names are configurable.
    """
    measured_events = events.filter(F.col(event_time).isNotNull()).select(
        *keys,
        aligned_window_start(arrival_time, window_seconds).alias("window_start"),
        latency_micros(event_time, arrival_time).alias("latency_us"),
        purchase_amount(event_type, amount).alias("purchase"),
    )
    window_keys = [*keys, "window_start"]
    histogram = materialize(
        latency_histogram(measured_events, *window_keys), "latencies"
    )
    window_end = (F.col("window_start") + seconds(window_seconds)).alias("window_end")
    return window_metrics(
        histogram, window_keys, window_seconds, weight="events"
    ).select(*window_keys, window_end, *METRICS)


def select_event_closed_inputs(events: DataFrame, tie_breaker: str) -> DataFrame:
    """Select only the columns required by ``assign_event_closed_windows`` and the downstream metrics."""
    arrival_us = epoch_micros(F.col("arrival_time")).alias("arrival_us")
    return events.select(
        "connection_id", arrival_us, tie_breaker, "latency_us", "purchase"
    )


def event_closed_metrics(
    windowed_events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute ``METRICS`` per window from ``assign_event_closed_windows``. Open windows have a null ``window_end``."""
    end_us = F.max(F.when(F.col("closes"), F.col("arrival_us"))).alias("end_us")
    return window_metrics(
        windowed_events, ["connection_id", "start_us"], window_seconds, [end_us]
    ).select(
        "connection_id",
        from_epoch_micros(F.col("start_us")).alias("window_start"),
        from_epoch_micros(F.col("end_us")).alias("window_end"),
        *METRICS,
    )


def number_windows(windows: DataFrame) -> DataFrame:
    """Number each connection's event-closed windows and add throughput based on their actual duration.

    Idle gaps extend these windows, so the nominal throughput overstates the actual rate.
    """
    numbered = with_running_aggregates(
        windows,
        ["connection_id"],
        ["window_start"],
        {"window_no": RunningAggregate(COUNT, F.lit(1))},
    )
    duration_seconds = (
        epoch_micros(F.col("window_end")) - epoch_micros(F.col("window_start"))
    ) / MICROS_PER_SECOND
    return numbered.select(
        "connection_id",
        "window_no",
        "window_start",
        "window_end",
        "event_count",
        "throughput",
        (F.col("event_count") / duration_seconds).alias("true_throughput"),
        *PERCENTILES,
        "total_purchase_volume",
    )


def metrics_rollup(events: DataFrame) -> DataFrame:
    """Compute ``METRICS`` across all connections by minute, hour and day, each from the underlying events."""
    period_keys = ["grain_seconds", "period_second"]
    arrival_second = floor_div(epoch_micros(F.col("arrival_time")), MICROS_PER_SECOND)

    def bucket_by_arrival(bucket_seconds: int) -> DataFrame:
        return events.withColumn("second", arrival_second).withColumn(
            "second", F.expr(f"second - pmod(second, {bucket_seconds})")
        )

    latencies = materialize(
        latency_histogram(bucket_by_arrival(min(GRAINS)), "second"), "latencies"
    )
    metrics = window_metrics(
        _explode_by_grain(latencies),
        period_keys,
        F.col("grain_seconds"),
        weight="events",
    )
    activity = materialize(
        bucket_by_arrival(WINDOW_SECONDS).groupBy("second", "connection_id").count(),
        "activity",
    )
    connection_counts = (
        _explode_by_grain(activity)
        .groupBy(*period_keys)
        .agg(F.count_distinct("connection_id").alias("active"))
    )
    window_counts = activity.groupBy("second").agg(F.sum("count").alias("count"))
    peak_counts = (
        _explode_by_grain(window_counts)
        .groupBy(*period_keys)
        .agg(F.max("count").alias("peak"))
    )

    grain = F.coalesce(
        *(
            F.when(F.col("grain_seconds") == duration, name)
            for duration, name in GRAINS.items()
        )
    )
    return (
        metrics.join(connection_counts, period_keys)
        .join(peak_counts, period_keys)
        .select(
            grain.alias("grain"),
            from_epoch_micros(F.col("period_second") * MICROS_PER_SECOND).alias(
                "period_start"
            ),
            "event_count",
            F.col("active").alias("connection_count"),
            "throughput",
            (F.col("peak") / WINDOW_SECONDS).alias("peak_throughput"),
            *PERCENTILES,
            "total_purchase_volume",
        )
    )


def _explode_by_grain(df: DataFrame) -> DataFrame:
    """Emit each row once per grain, adding ``period_second``: its epoch ``second`` truncated to that grain."""
    exploded = df.withColumn("grain_seconds", F.explode(F.lit(list(GRAINS))))
    return exploded.withColumn(
        "period_second", F.expr("second - pmod(second, grain_seconds)")
    )
