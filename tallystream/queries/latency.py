"""Latency and throughput queries over stored event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import strict_json
from tallystream.functions.clock import MICROS_PER_MILLI, add_micros
from tallystream.jobs import events
from tallystream.operators.reuse import expand_struct_once
from tallystream.plans import latency, metrics
from tallystream.plans.connections import connection_targets
from tallystream.plans.steady_state import compute_steady_state_latency
from tallystream.queries.shared_sql import (
    MEASURED_EVENTS_CTE,
    PERCENTILES_SQL,
    build_event_closed_windows_cte,
    build_window_metrics_sql,
    window_start,
)
from tallystream.queries.tables import load, get_table_path
from tallystream.sources.folders import make_scratch_path

_MAX_SITE_DELAY_MS = 86_400_000


def _load_measured_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.measure(load(spark, sf_dir, "received_events"))


EVENT_CLOSED_BACKFILL_SQL = f"""
WITH RECURSIVE {MEASURED_EVENTS_CTE}, {build_event_closed_windows_cte("measured", "receipt_id")}
SELECT connection_id, window_no, window_start, window_end, count(*) AS event_count, count(*) / 5 AS throughput,
    count(*) * 1e6 / (epoch_us(window_end) - epoch_us(window_start)) AS true_throughput,
    {PERCENTILES_SQL}, sum(purchase) AS total_purchase_volume
FROM windowed GROUP BY connection_id, window_no, window_start, window_end
"""


def event_closed_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill event-closed windows from the consumer log, including throughput over their actual duration."""
    log_path = get_table_path(sf_dir, "received_events")
    connections_path = get_table_path(sf_dir, "stream_connections")
    return events.backfill_windows(
        spark, log_path, connections_path, make_scratch_path(spark, "backfill")
    )


CONNECTION_WINDOW_METRICS_SQL = f"""
WITH {MEASURED_EVENTS_CTE}
SELECT connection_id, {window_start("arrival_time")} AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS event_count, count(*) / 5 AS throughput, {PERCENTILES_SQL}, sum(purchase) AS total_purchase_volume
FROM measured GROUP BY connection_id, window_start
"""


def connection_window_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics per connection and 5-second tumbling window from the consumer log."""
    return metrics.tumbling_metrics(
        load(spark, sf_dir, "received_events"), keys=["connection_id"]
    )


LOAD_PROFILE_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, sized AS (
    SELECT *, {window_start("arrival_time")} AS window_start,
        count(*) OVER (PARTITION BY connection_id, window_start) AS window_size
    FROM measured
)
SELECT load_level, target_rate, count(*) AS event_count,
    count(DISTINCT (connection_id, window_start)) AS window_count, event_count / (5 * window_count) AS throughput,
    max(window_size) / 5 AS peak_throughput, {PERCENTILES_SQL}
FROM sized LEFT JOIN stream_connections USING (connection_id) LEFT JOIN load_levels USING (load_level)
GROUP BY load_level, target_rate
"""


def load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load test's achieved throughput and latency percentiles per load level."""
    connections_df = load(spark, sf_dir, "stream_connections")
    load_levels_df = load(spark, sf_dir, "load_levels")
    return latency.build_load_profile(
        _load_measured_events(spark, sf_dir), connections_df, load_levels_df
    )


METRICS_ROLLUP_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY {window_start("arrival_time")}) AS window_size FROM measured
), grained AS (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS span FROM sized)
SELECT grain, date_trunc(grain, arrival_time) AS period_start, count(*) AS event_count,
    count(DISTINCT connection_id) AS connection_count, count(*) / span AS throughput,
    max(window_size) / 5 AS peak_throughput, {PERCENTILES_SQL}, sum(purchase) AS total_purchase_volume
FROM grained GROUP BY grain, span, period_start
"""


def metrics_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up consumer metrics across all connections by minute, hour and day."""
    return metrics.metrics_rollup(_load_measured_events(spark, sf_dir))


SITE_EVENT_METRICS_SQL = f"""
WITH delayed AS (
    SELECT *, CASE WHEN event_type = 'purchase' THEN value END AS purchase,
        CASE WHEN json_valid(props) THEN props END AS doc,
        CASE WHEN json_type(doc, 'k') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(doc ->> 'k' AS BIGINT) END AS k
    FROM events WHERE ts IS NOT NULL
), arrived AS (
    SELECT *, k::DOUBLE AS latency_ms, ts + to_milliseconds(k) AS arrival_time
    FROM delayed WHERE k BETWEEN 0 AND {_MAX_SITE_DELAY_MS}
)
{build_window_metrics_sql("arrived", "arrival_time", 3600)}
"""


def site_event_window_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly metrics for site events, reading the delay in milliseconds from field ``k`` of ``props``."""
    delay_struct = F.struct(
        strict_json.integer_field(F.col("props"), "k").alias("delay_ms")
    )
    site_events_df = (
        expand_struct_once(
            spark.read.parquet(get_table_path(sf_dir, "events")), delay_struct
        )
        .filter(F.col("delay_ms").between(0, _MAX_SITE_DELAY_MS))
        .withColumn(
            "arrival_time",
            add_micros(F.col("ts"), F.col("delay_ms") * MICROS_PER_MILLI),
        )
    )
    return metrics.tumbling_metrics(
        site_events_df, 3_600, event_time="ts", amount="value"
    )


BREACH_EPISODES_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, breaches AS (
    SELECT connection_id, {window_start("arrival_time")} AS window_start, count(*) AS events,
        quantile_cont(latency_ms, 0.99) AS p99_ms
    FROM measured JOIN stream_connections USING (connection_id) JOIN load_levels USING (load_level)
    GROUP BY connection_id, window_start, p99_budget_ms HAVING round(p99_ms, 6) > p99_budget_ms
), gaps AS (
    SELECT *, window_start > lag(window_start) OVER in_time + INTERVAL 5 SECOND AS after_gap
    FROM breaches WINDOW in_time AS (PARTITION BY connection_id ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY connection_id ORDER BY window_start) AS episode
    FROM gaps
)
SELECT connection_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 5 SECOND AS episode_end,
    count(*) AS window_count, sum(events)::BIGINT AS event_count, max(p99_ms) AS worst_p99_ms
FROM numbered GROUP BY connection_id, episode
"""


def latency_breach_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive windows in which a connection's p99 latency exceeded its load level's budget."""
    targets_df = connection_targets(
        load(spark, sf_dir, "stream_connections"), load(spark, sf_dir, "load_levels")
    )
    return latency.find_breach_episodes(
        _load_measured_events(spark, sf_dir), targets_df
    )


CLOCK_SKEW_AUDIT_SQL = f"""
WITH {MEASURED_EVENTS_CTE}
SELECT connection_id, count(*) AS event_count, count(*) FILTER (latency_ms < 0) AS negative_count,
    negative_count / event_count AS negative_share, min(latency_ms) AS min_latency_ms, median(latency_ms) AS p50_ms
FROM measured GROUP BY connection_id HAVING negative_count > 0
"""


def clock_skew_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connections with negative latencies, which indicate that the producer's clock is ahead."""
    return latency.audit_clock_skew(_load_measured_events(spark, sf_dir))


STEADY_LATENCY_SQL = f"""
WITH RECURSIVE {MEASURED_EVENTS_CTE}, kept (load_level, latency_ms, trims) AS (
    SELECT load_level, latency_ms, 0 FROM measured LEFT JOIN stream_connections USING (connection_id)
    UNION ALL
    SELECT load_level, latency_ms, trims + 1 FROM kept WHERE trims < 30
    WINDOW peers AS (PARTITION BY load_level)
    QUALIFY min(latency_ms) OVER peers = max(latency_ms) OVER peers
        OR abs(latency_ms - avg(latency_ms) OVER peers) <= 3 * stddev_samp(latency_ms) OVER peers
), described AS (
    SELECT load_level, trims, count(*) AS size, avg(latency_ms) AS mean_ms, stddev_samp(latency_ms) AS stddev_ms
    FROM kept GROUP BY ALL
)
SELECT load_level, max(size) AS event_count, (count(DISTINCT size) - 1)::INTEGER AS trim_rounds,
    min(size) AS kept_count, last(mean_ms ORDER BY trims) AS mean_ms, last(stddev_ms ORDER BY trims) AS stddev_ms
FROM described GROUP BY load_level
"""


def steady_latency_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute steady-state latency per load level, trimming outliers from stalls, late events and clock skew."""
    connections_df = load(spark, sf_dir, "stream_connections")
    return compute_steady_state_latency(
        latency.count_latencies_by_level(
            _load_measured_events(spark, sf_dir), connections_df
        )
    )


def approx_latency_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per load level from stored per-minute summaries."""
    log_path = get_table_path(sf_dir, "received_events")
    connections_path = get_table_path(sf_dir, "stream_connections")
    return events.hourly_latency(
        events.summarise_latency(
            spark, log_path, connections_path, make_scratch_path(spark, "summaries")
        )
    )
