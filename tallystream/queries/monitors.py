"""Streaming queries that monitor the typed event feed, each run over a replay of the consumer log."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.queries.shared_sql import (
    MEASURED_EVENTS_CTE,
    PERCENTILES_SQL,
    build_window_metrics_sql,
    window_start,
)
from tallystream.queries.tables import replay_table_as_feed, get_table_path
from tallystream.sources.feeds import ROWS_PER_SMALL_FILE
from tallystream.sources.folders import make_scratch_path
from tallystream.streaming import activity, windows
from tallystream.streaming.job import RunUntil

_IS_WINDOW_CLOSED_SQL = (
    "window_start + INTERVAL 5 SECOND <= (SELECT max(arrival_time) FROM measured)"
)

# DuckDB's built-in quantiles interpolate in floating point, so exact halfway values can round incorrectly.
WINDOW_REPORT_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, closed AS (
    SELECT connection_id, {window_start("arrival_time")} AS window_start, count(*) AS events,
        list_sort(list(epoch_us(arrival_time)::HUGEINT - epoch_us(event_time))) AS micros,
        sum(purchase) AS total_purchase_volume
    FROM measured GROUP BY 1, 2 HAVING {_IS_WINDOW_CLOSED_SQL}
), interpolated AS (
    SELECT *, [
        (micros[place // 100 + 1] * (100 - place % 100) + micros[(place + 99) // 100 + 1] * (place % 100))
            ::DECIMAL(30, 0) * 0.00001
        FOR place IN [50 * (events - 1), 95 * (events - 1), 99 * (events - 1)]
    ] AS latency
    FROM closed
)
SELECT connection_id, window_start, 'Throughput: ' || (events * 0.20) || ' msg/s' AS throughput_line,
    'Latencies - p50: ' || round(latency[1], 2) || 'ms | p95: ' || round(latency[2], 2)
        || 'ms | p99: ' || round(latency[3], 2) || 'ms' AS latency_line,
    total_purchase_volume
FROM interpolated
"""


def window_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one human-readable report entry per connection and closed window."""
    feed = replay_table_as_feed(
        spark, sf_dir, "received_events", file_rows=ROWS_PER_SMALL_FILE
    )
    return windows.window_report(spark, feed, make_scratch_path(spark, "report"))


SLIDING_METRICS_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, slid AS (SELECT *, unnest(range(0, 30, 5)) AS seconds_back FROM measured)
SELECT {window_start("arrival_time")} - to_seconds(seconds_back) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end, count(*) AS event_count, count(*) / 30 AS throughput,
    {PERCENTILES_SQL}, sum(purchase) AS total_purchase_volume
FROM slid GROUP BY window_start HAVING window_end <= (SELECT max(arrival_time) FROM measured)
"""


def sliding_window_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics across all connections over a 30-second window that slides every 5 seconds."""
    feed = replay_table_as_feed(
        spark, sf_dir, "received_events", file_rows=ROWS_PER_SMALL_FILE
    )
    return windows.sliding_metrics(spark, feed, make_scratch_path(spark, "sliding"))


EVENT_TIME_METRICS_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, on_time AS (SELECT * FROM measured WHERE abs(latency_ms) <= 10000)
{build_window_metrics_sql("on_time", "event_time")}
"""


def late_event_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute event-time window metrics, excluding events that arrive more than 10 seconds late or early."""
    feed = replay_table_as_feed(
        spark, sf_dir, "received_events", file_rows=ROWS_PER_SMALL_FILE
    )
    return windows.event_time_metrics(
        spark, feed, make_scratch_path(spark, "event-time"), until=RunUntil.END
    )


ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, arrival_time > lag(arrival_time) OVER arrivals + INTERVAL 5 SECOND AS after_gap
    FROM received_events WINDOW arrivals AS (PARTITION BY connection_id ORDER BY arrival_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY connection_id ORDER BY arrival_time) AS session_no
    FROM gaps
)
SELECT connection_id, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
    count(*) AS event_count, sum(amount) FILTER (event_type = 'purchase') AS total_purchase_volume
FROM numbered GROUP BY connection_id, session_no
"""


def activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each connection's events, starting a new session after a gap of more than 5 seconds."""
    feed = replay_table_as_feed(spark, sf_dir, "received_events")
    output_path = make_scratch_path(spark, "sessions")
    return activity.activity_sessions(spark, feed, output_path, until=RunUntil.END)


CORRECTED_TOTALS_SQL = f"""
WITH {MEASURED_EVENTS_CTE}
SELECT {window_start("event_time")} AS window_start, event_type, count(*) AS event_count,
    sum(amount) AS total_amount, count(*) FILTER (latency_ms > 10000) AS late_count,
    max(arrival_time) AS last_arrival
FROM measured GROUP BY ALL
"""


def corrected_window_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals per event-time window and event type, upserted to include every late event."""
    feed = replay_table_as_feed(spark, sf_dir, "received_events", min_batches=3)
    return activity.corrected_totals(spark, feed, make_scratch_path(spark, "corrected"))


RUNNING_VOLUMES_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, volumes AS (
    SELECT connection_id, {window_start("arrival_time")} AS window_start, sum(purchase) AS purchase_volume,
        sum(amount) FILTER (event_type = 'refund') AS refund_volume
    FROM measured GROUP BY ALL
)
SELECT *, sum(coalesce(purchase_volume, 0)) OVER so_far AS running_purchases,
    sum(coalesce(refund_volume, 0)) OVER so_far AS running_refunds
FROM volumes WINDOW so_far AS (PARTITION BY connection_id ORDER BY window_start)
"""


def running_purchase_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each connection's running purchase and refund totals across windows."""
    feed = replay_table_as_feed(spark, sf_dir, "received_events")
    output_path = make_scratch_path(spark, "volumes")
    return activity.running_volumes(spark, feed, output_path, until=RunUntil.END)


THROUGHPUT_AGAINST_TARGET_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, per_second AS (
    SELECT connection_id, date_trunc('second', arrival_time) AS moment, count(*) AS events FROM measured GROUP BY ALL
)
SELECT connection_id, {window_start("moment")} AS window_start, sum(events) / 5 AS throughput,
    max(events) AS peak_second_count, target_rate,
    CASE WHEN target_rate > 0 THEN throughput / target_rate END AS attainment
FROM per_second LEFT JOIN stream_connections USING (connection_id) LEFT JOIN load_levels USING (load_level)
GROUP BY connection_id, window_start, target_rate HAVING {_IS_WINDOW_CLOSED_SQL}
"""


def throughput_against_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each connection's throughput with its target rate and report its peak events per second."""
    feed = replay_table_as_feed(spark, sf_dir, "received_events")
    output_path = make_scratch_path(spark, "throughput")
    connections_path = get_table_path(sf_dir, "stream_connections")
    load_levels_path = get_table_path(sf_dir, "load_levels")
    return activity.throughput_against_target(
        spark, feed, connections_path, load_levels_path, output_path
    )


def approx_window_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-minute latency percentiles with a sketch instead of retaining every value."""
    feed = replay_table_as_feed(spark, sf_dir, "received_events")
    return activity.estimated_percentiles(
        spark, feed, make_scratch_path(spark, "estimated")
    )
