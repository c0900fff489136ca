"""SQL fragments shared by multiple queries."""

LOG_AMOUNT_SQL = "CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END"
PERCENTILES_SQL = """quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
    quantile_cont(latency_ms, 0.99) AS p99_ms"""

ALL_TRANSACTIONS_CTE = """all_transactions AS (
    SELECT *, NULL::INTEGER AS batch_no FROM user_transactions UNION ALL BY NAME SELECT * FROM new_transactions
)"""

MEASURED_EVENTS_CTE = """measured AS (
    SELECT *, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000 AS latency_ms,
        CASE WHEN event_type = 'purchase' THEN amount END AS purchase
    FROM received_events WHERE event_time IS NOT NULL
)"""

DECODED_LINES_CTE = r"""objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
    FROM event_lines
), fields AS (
    SELECT *,
        CASE WHEN json_type(doc, 'timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'timestamp' AS DOUBLE) END AS stamp,
        CASE WHEN json_type(doc, 'event_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(doc ->> 'event_id' AS BIGINT) END AS event_id,
        CASE WHEN json_type(doc, 'amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        CASE WHEN json_type(doc, 'type') = 'VARCHAR' THEN doc ->> 'type' END AS event_type
    FROM objects
), classified AS (
    SELECT *, CASE
        WHEN raw_line IS NULL OR regexp_full_match(raw_line, '[\t-\r\x{85}\pZ]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN stamp IS NULL OR stamp NOT BETWEEN 0 AND 1e10 THEN 'bad_timestamp'
        WHEN NOT list_contains(json_keys(doc), 'type') THEN 'missing_type'
        WHEN event_type = 'purchase' AND amount IS NULL THEN 'bad_amount'
        ELSE 'event' END AS verdict,
        CASE WHEN event_type = 'purchase' THEN amount END AS purchase
    FROM fields
), decoded AS (
    SELECT *, make_timestamp(round(stamp * 1e6)::BIGINT) AS event_time,
        (epoch_us(arrival_time) - round(stamp * 1e6)::BIGINT) / 1000 AS latency_ms
    FROM classified WHERE verdict = 'event'
)"""


def window_start(time_col: str, seconds: int = 5) -> str:
    """Return a SQL expression for the start of the epoch-aligned window containing ``time_col``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {time_col}, TIMESTAMP '1970-01-01')"


def build_features_sql(table: str) -> str:
    """Build a query that adds the three derived features to a transactions table."""
    return f"""SELECT *, {LOG_AMOUNT_SQL} AS log_transaction,
    avg(transaction_amount) OVER so_far AS rolling_avg_amount,
    transaction_amount - avg(transaction_amount) OVER so_far AS amount_diff_from_avg
FROM {table} WINDOW so_far AS (PARTITION BY user_id ORDER BY event_timestamp NULLS FIRST)"""


def build_window_metrics_sql(events_table: str, time_col: str, seconds: int = 5) -> str:
    """Build a query that computes tumbling window metrics across all connections."""
    return f"""SELECT {window_start(time_col, seconds)} AS window_start,
    window_start + INTERVAL {seconds} SECOND AS window_end, count(*) AS event_count,
    count(*) / {seconds} AS throughput, {PERCENTILES_SQL}, sum(purchase) AS total_purchase_volume
FROM {events_table} GROUP BY window_start"""


def build_event_closed_windows_cte(events_table: str, tie_breaker: str) -> str:
    """Build recursive CTEs ending in ``windowed``, which assigns each event to its event-closed window."""
    return f"""placed AS (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY arrival_time, {tie_breaker}) AS place
    FROM {events_table}
), starts (connection_id, window_no, window_start, after_place) AS (
    SELECT connection_id, 1::BIGINT, coalesce(min(connected_at), min(arrival_time)), 0::BIGINT
    FROM placed LEFT JOIN stream_connections USING (connection_id) GROUP BY connection_id
    UNION ALL
    SELECT connection_id, window_no + 1, min(arrival_time), min(place)
    FROM starts JOIN placed USING (connection_id)
    WHERE arrival_time >= window_start + INTERVAL 5 SECOND GROUP BY connection_id, window_no
), bounds AS (
    SELECT *, lead(window_start) OVER (PARTITION BY connection_id ORDER BY window_no) AS window_end FROM starts
), windowed AS (
    SELECT placed.*, window_no, window_start, window_end
    FROM placed ASOF JOIN bounds ON placed.connection_id = bounds.connection_id AND place > after_place
)"""
