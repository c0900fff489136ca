"""Queries on producer-to-consumer delivery: pacing, data loss, replays, backlog, lateness and reconnects."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.plans import connections, delivery, pacing
from tallystream.queries.shared_sql import (
    MEASURED_EVENTS_CTE,
    build_event_closed_windows_cte,
    window_start,
)
from tallystream.queries.tables import replay_table_as_feed, load
from tallystream.sources.feeds import ROWS_PER_SMALL_FILE
from tallystream.sources.folders import make_scratch_path
from tallystream.streaming import replays
from tallystream.streaming.job import RunUntil

_SENDS_CTE = "sends AS (SELECT DISTINCT * FROM sent_events)"
_EVENT_JOIN_CONDITION = (
    "r.event_id IS NOT DISTINCT FROM sends.event_id AND r.event_time = sends.event_time"
)
_DEDUP_ROW_NUMBER = "row_number() OVER (PARTITION BY event_id, event_time ORDER BY arrival_time, receipt_id)"

BURST_SCHEDULE_SQL = f"""
WITH {_SENDS_CTE}, paced AS (
    SELECT sends.*, coalesce(target_rate, 100) AS rate,
        CASE WHEN rate <= 0 THEN 0 WHEN in_burst THEN 0.2 / rate ELSE 1 / rate END AS gap
    FROM sends LEFT JOIN stream_connections USING (connection_id) LEFT JOIN load_levels USING (load_level)
)
SELECT send_id, connection_id, rate AS target_rate,
    coalesce(sum(gap) OVER (feed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS planned_offset_s,
    (epoch_us(event_time) - min(epoch_us(event_time)) OVER feed) / 1e6 AS actual_offset_s
FROM paced WINDOW feed AS (PARTITION BY connection_id ORDER BY event_time, send_id)
"""


def burst_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each event's scheduled time, given its producer's rate and bursts, with its actual event time."""
    connections_df = load(spark, sf_dir, "stream_connections")
    load_levels = load(spark, sf_dir, "load_levels")
    targets = connections.connection_targets(connections_df, load_levels)
    return pacing.build_burst_schedule(load(spark, sf_dir, "sent_events"), targets)


DEDUP_REPLAYS_SQL = f"""
WITH {MEASURED_EVENTS_CTE}
SELECT * EXCLUDE (latency_ms, purchase) FROM measured WHERE abs(latency_ms) <= 600000 QUALIFY {_DEDUP_ROW_NUMBER} = 1
"""


def dedup_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed, keeping the first occurrence of each event."""
    feed = replay_table_as_feed(
        spark, sf_dir, "received_events", file_rows=ROWS_PER_SMALL_FILE
    )
    return replays.drop_replays(spark, feed, make_scratch_path(spark, "first-copies"))


UNDELIVERED_ALERTS_SQL = f"""
WITH {_SENDS_CTE}
SELECT * EXCLUDE (in_burst), event_time + INTERVAL 60 SECOND AS deadline FROM sends
WHERE NOT EXISTS (
    FROM received_events r
    WHERE {_EVENT_JOIN_CONDITION} AND abs(epoch_us(r.arrival_time) - epoch_us(r.event_time)) <= 60000000
)
"""


def undelivered_event_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each event that was not delivered within a minute."""
    sent = replay_table_as_feed(
        spark, sf_dir, "sent_events", file_rows=ROWS_PER_SMALL_FILE
    )
    received = replay_table_as_feed(
        spark, sf_dir, "received_events", file_rows=ROWS_PER_SMALL_FILE
    )
    return replays.undelivered_alerts(
        spark, sent, received, make_scratch_path(spark, "alerts"), until=RunUntil.END
    )


RECONCILIATION_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, sent AS (
    SELECT event_id, event_time, count(DISTINCT send_id) AS copies FROM sent_events GROUP BY ALL
), received AS (
    SELECT event_id, event_time, count(*) AS copies, min(arrival_time) AS first_arrival,
        max(arrival_time) AS last_arrival
    FROM measured GROUP BY ALL
)
SELECT coalesce(s.event_id, r.event_id) AS event_id, coalesce(s.event_time, r.event_time) AS event_time,
    coalesce(s.copies, 0) AS sent_count, coalesce(r.copies, 0) AS received_count,
    CASE WHEN sent_count = 0 THEN 'unlogged' WHEN received_count < sent_count THEN 'lost' ELSE 'duplicated' END
        AS outcome,
    first_arrival, last_arrival
FROM sent s FULL JOIN received r ON s.event_id IS NOT DISTINCT FROM r.event_id AND s.event_time = r.event_time
WHERE sent_count != received_count
"""


def delivery_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile sent and received events, returning those that were lost, duplicated or never logged as sent."""
    return delivery.reconcile(
        load(spark, sf_dir, "sent_events"), load(spark, sf_dir, "received_events")
    )


CRASH_LOSS_SQL = f"""
WITH RECURSIVE {MEASURED_EVENTS_CTE}, {_SENDS_CTE}, {build_event_closed_windows_cte("measured", "receipt_id")}, held AS (
    SELECT connection_id, count(*) AS events, sum(purchase) AS volume
    FROM windowed WHERE window_end IS NULL GROUP BY connection_id
), lost AS (
    SELECT connection_id, count(*) AS events, sum(amount) FILTER (event_type = 'purchase') AS volume
    FROM sends WHERE NOT EXISTS (FROM received_events r WHERE {_EVENT_JOIN_CONDITION}) GROUP BY connection_id
)
SELECT connection_id, coalesce(held.events, 0) AS open_events, held.volume AS open_volume,
    coalesce(lost.events, 0) AS undelivered_events, lost.volume AS undelivered_volume
FROM stream_connections LEFT JOIN held USING (connection_id) LEFT JOIN lost USING (connection_id)
WHERE close_reason = 'crash'
    AND connection_id IN (SELECT connection_id FROM sends UNION SELECT connection_id FROM received_events)
"""


def crash_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the data loss per consumer crash: events buffered in the open window and undelivered events."""
    sent = load(spark, sf_dir, "sent_events")
    received = load(spark, sf_dir, "received_events")
    return delivery.compute_crash_loss(
        load(spark, sf_dir, "stream_connections"), sent, received
    )


REPLAY_INFLATION_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, copies AS (SELECT *, {_DEDUP_ROW_NUMBER} > 1 AS is_replay FROM measured)
SELECT date_trunc('minute', arrival_time) AS minute_start, count(*) AS event_count,
    count(*) FILTER (is_replay) AS replay_count, sum(purchase) AS reported_volume,
    sum(purchase) FILTER (NOT is_replay) AS original_volume, sum(purchase) FILTER (is_replay) AS replay_volume
FROM copies GROUP BY ALL
"""


def replay_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much replayed events inflate the event count and purchase volume per minute."""
    return delivery.compute_replay_inflation(load(spark, sf_dir, "received_events"))


ID_COLLISIONS_SQL = """
WITH ids AS (
    SELECT date_trunc('hour', event_time) AS hour_start, event_id, count(DISTINCT event_time) AS events
    FROM received_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT hour_start, sum(events)::BIGINT AS event_count, count(*) AS id_count,
    count(*) FILTER (events > 1) AS reused_ids, max(events) AS most_events_per_id,
    (event_count - id_count) / event_count AS lost_share
FROM ids GROUP BY hour_start
"""


def event_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many distinct events would be lost by deduplicating on ``event_id`` alone."""
    return delivery.compute_id_collision_rate(load(spark, sf_dir, "received_events"))


BACKLOG_DEPTH_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, active AS (
    SELECT connection_id, {window_start("arrival_time")} AS window_start,
        window_start + INTERVAL 5 SECOND AS window_end, count(*) AS event_count
    FROM measured GROUP BY connection_id, window_start
)
SELECT active.*, count(m.receipt_id) AS backlog,
    (epoch_us(window_end) - epoch_us(min(m.event_time))) / 1000 AS oldest_wait_ms
FROM active LEFT JOIN measured m
    ON m.connection_id = active.connection_id AND m.event_time < window_end AND m.arrival_time >= window_end
GROUP BY active.connection_id, window_start, window_end, event_count
"""


def backlog_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the events produced but not yet received at the end of each window."""
    return delivery.compute_backlog_depth(load(spark, sf_dir, "received_events"))


LATENESS_PROFILE_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, lagged AS (
    SELECT *, epoch_us(max(least(event_time, arrival_time)) OVER earlier) - epoch_us(event_time) AS lag_us
    FROM measured
    WINDOW earlier AS (
        PARTITION BY connection_id ORDER BY arrival_time, receipt_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), delays AS (SELECT unnest([0, 1, 5, 10, 30, 60, 600]) AS delay_s)
SELECT delay_s, count(lag_us) AS late_events,
    count(lag_us) / (SELECT nullif(count(*), 0) FROM measured) AS late_share, sum(purchase) AS late_purchase_volume
FROM delays LEFT JOIN lagged ON lag_us > delay_s * 1000000 GROUP BY delay_s
"""


def lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much late data each candidate watermark delay would drop."""
    return delivery.lateness_profile(load(spark, sf_dir, "received_events"))


RECONNECT_CHAINS_SQL = """
WITH RECURSIVE traced (connection_id, first_connection_id, reconnects, close_reason) AS (
    SELECT connection_id, connection_id, 0::BIGINT, close_reason FROM stream_connections c
    WHERE NOT EXISTS (FROM stream_connections p WHERE p.connection_id = c.previous_connection_id)
    UNION ALL
    SELECT c.connection_id, first_connection_id, reconnects + 1, c.close_reason
    FROM traced JOIN stream_connections c ON c.previous_connection_id = traced.connection_id
), chains AS (
    SELECT first_connection_id, count(*) AS chain_size, count(*) FILTER (close_reason = 'crash') AS chain_crashes
    FROM traced GROUP BY ALL
)
SELECT connection_id, first_connection_id, reconnects, chain_size, chain_crashes
FROM stream_connections LEFT JOIN traced USING (connection_id) LEFT JOIN chains USING (first_connection_id)
"""


def reconnect_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each connection back through its reconnects to the root connection."""
    return connections.reconnect_chains(load(spark, sf_dir, "stream_connections"))
