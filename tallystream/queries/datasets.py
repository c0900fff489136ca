"""Queries that generate, convert and export datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.jobs import events, transactions
from tallystream.queries.tables import load, get_table_path
from tallystream.sources.folders import make_scratch_path


def generate_transactions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate synthetic transactions with the source table's row count and write them in size-limited files."""
    row_count = load(spark, sf_dir, "user_transactions").count()
    return transactions.generate_transactions(
        spark, make_scratch_path(spark, "generated-transactions"), row_count
    )


def generate_events_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a synthetic JSON Lines feed per connection, with the same event count as its real feed."""
    event_counts = (
        load(spark, sf_dir, "event_lines")
        .groupBy("connection_id")
        .agg(F.count("*").alias("event_count"))
    )
    return events.write_feeds(
        event_counts, make_scratch_path(spark, "generated-events")
    )


def export_events_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the producer log as JSON Lines and return the events parsed back from the output."""
    exported = events.export_events(
        spark,
        get_table_path(sf_dir, "sent_events"),
        make_scratch_path(spark, "exported-events"),
    )
    return exported.withColumnRenamed("raw_line", "json_line")


MICROSECOND_TRANSACTIONS_SQL = """
SELECT user_id, transaction_amount,
    make_timestamp((event_nanos - (event_nanos % 1000 + 1000) % 1000) // 1000) AS event_timestamp, category_code
FROM nano_transactions
"""


def convert_nano_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the export with nanosecond timestamps to the transaction schema."""
    return transactions.convert_nanos(
        spark,
        get_table_path(sf_dir, "nano_transactions"),
        make_scratch_path(spark, "converted"),
    )


def rechunk_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the history and its incremental batches into one directory of size-limited files."""
    source_paths = [
        get_table_path(sf_dir, "user_transactions"),
        get_table_path(sf_dir, "new_transactions"),
    ]
    return transactions.rechunk(
        spark, source_paths, make_scratch_path(spark, "rechunked")
    )
