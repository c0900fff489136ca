"""Helpers for reading and replaying the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas
from tallystream.sources.feeds import ROWS_PER_FILE, Feed, replay
from tallystream.sources.folders import make_scratch_path

SCHEMAS = {
    "user_transactions": schemas.TRANSACTIONS_SCHEMA,
    "new_transactions": schemas.DELIVERIES_SCHEMA,
    "transaction_reviews": schemas.REVIEWS_SCHEMA,
    "stream_connections": schemas.CONNECTIONS_SCHEMA,
    "load_levels": schemas.LOAD_LEVELS_SCHEMA,
    "event_lines": schemas.EVENT_LINES_SCHEMA,
    "sent_events": schemas.SENT_EVENTS_SCHEMA,
    "received_events": schemas.RECEIVED_EVENTS_SCHEMA,
}
STREAM_SORT_KEYS = {
    "user_transactions": (),
    "event_lines": ("arrival_time", "line_id"),
    "sent_events": ("event_time", "send_id"),
    "received_events": ("arrival_time", "receipt_id"),
}


def get_table_path(sf_dir: str, table: str) -> str:
    """Return the table's Parquet path under ``sf_dir``."""
    return f"{sf_dir}/{table}.parquet"


def load(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(sf_dir, table))


def replay_table_as_feed(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    min_batches: int = 2,
    file_rows: int = ROWS_PER_FILE,
) -> Feed:
    """Replay an entire table as a streaming feed in its original arrival order."""
    return replay(
        load(spark, sf_dir, table),
        make_scratch_path(spark, "feed"),
        STREAM_SORT_KEYS[table],
        min_batches,
        file_rows,
    )
