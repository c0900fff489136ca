"""Latency under load: load-test profiles, latency budget breaches and clock skew.

These functions expect measured events (see ``metrics.measure``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_MILLI, aligned_window_start, seconds
from tallystream.operators.reuse import materialize
from tallystream.operators.running import (
    COUNT,
    RunningAggregate,
    with_running_aggregates,
)
from tallystream.operators.skew import null_safe_join
from tallystream.plans.connections import with_load_level
from tallystream.plans.metrics import PERCENTILES, WINDOW_SECONDS, latency_percentiles


def count_latencies_by_level(events: DataFrame, connections: DataFrame) -> DataFrame:
    """Return a materialized table of event counts per load level and distinct ``latency_us``."""
    latencies = with_load_level(
        events.select("connection_id", "latency_us"), connections
    )
    return materialize(
        latencies.groupBy("load_level", "latency_us").agg(F.count("*").alias("events")),
        "latencies",
    )


def build_load_profile(
    events: DataFrame, connections: DataFrame, load_levels: DataFrame
) -> DataFrame:
    """Compute per-connection throughput and exact latency percentiles for each load level.

    Windows in which a connection received no events are excluded, so idle time doesn't lower throughput.
    """
    per_connection = (
        events.groupBy(
            "connection_id", aligned_window_start("arrival_time", WINDOW_SECONDS)
        )
        .count()
        .groupBy("connection_id")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("windows"),
            F.max("count").alias("peak"),
        )
    )
    throughput = (
        per_connection.join(connections, "connection_id", "left")
        .groupBy("load_level")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("windows").alias("window_count"),
            (F.sum("events") / (F.sum("windows") * WINDOW_SECONDS)).alias("throughput"),
            (F.max("peak") / WINDOW_SECONDS).alias("peak_throughput"),
        )
    )
    percentiles = latency_percentiles(
        count_latencies_by_level(events, connections), ["load_level"], weight="events"
    )
    return (
        null_safe_join(throughput, percentiles, ["load_level"])
        .join(load_levels, "load_level", "left")
        .select("load_level", "target_rate", *throughput.columns[1:], *PERCENTILES)
    )


def find_breach_episodes(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge consecutive windows in which a connection's p99 latency exceeded its budget into episodes."""
    windows = latency_percentiles(
        events.withColumn(
            "window_start", aligned_window_start("arrival_time", WINDOW_SECONDS)
        ),
        ["connection_id", "window_start"],
        [F.count("*").alias("events")],
    )
    over_budget = windows.join(targets, "connection_id").filter(
        F.col("p99_ms") > F.col("p99_budget_ms")
    )
    breaches = materialize(
        over_budget.select("connection_id", "window_start", "events", "p99_ms"),
        "breaches",
    )
    # Gaps and islands: shifting a connection's n-th breach back by n windows gives consecutive breaches the same key.
    return (
        with_running_aggregates(
            breaches,
            ["connection_id"],
            ["window_start"],
            {"place": RunningAggregate(COUNT, F.lit(1))},
        )
        .withColumn(
            "run", F.col("window_start") - seconds(WINDOW_SECONDS) * F.col("place")
        )
        .groupBy("connection_id", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + seconds(WINDOW_SECONDS)).alias("episode_end"),
            F.count("*").alias("window_count"),
            F.sum("events").alias("event_count"),
            F.max("p99_ms").alias("worst_p99_ms"),
        )
        .drop("run")
    )


def audit_clock_skew(events: DataFrame) -> DataFrame:
    """Return connections with negative latencies, which indicate that the producer's clock is ahead.

    A negative median indicates a persistent clock offset rather than a few bad timestamps.
    """
    negative_count = F.count_if(F.col("latency_us") < 0)
    aggregates = {
        "event_count": F.count("*"),
        "negative_count": negative_count,
        "negative_share": negative_count / F.count("*"),
        "min_latency_ms": F.min("latency_us") / MICROS_PER_MILLI,
    }
    latency_stats = latency_percentiles(
        events,
        ["connection_id"],
        [expr.alias(name) for name, expr in aggregates.items()],
    )
    return latency_stats.filter("negative_count > 0").select(
        "connection_id", *aggregates, "p50_ms"
    )
