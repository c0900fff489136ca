"""Tests that micro-batch shuffle and write volumes scale with the keys in the batch, not with stored idle keys."""

import pyarrow.parquet as pq
import pytest

from tallystream.sources.feeds import Feed
from tallystream.streaming import activity
from tests.support import timestamp_at, make_event_line

IDLE, ACTIVE = 100_000, 100


def make_single_row_windows(spark, num_connections, day, folder):
    """Append one row per connection, each in its own window, and return a feed usable as event lines or receipts."""
    time_expr = f"TIMESTAMP_NTZ '2024-01-{day}' + make_dt_interval(0, 0, 0, 5 * id)"
    id_exprs = (
        f"id AS {name}"
        for name in ("line_id", "receipt_id", "connection_id", "event_id")
    )
    value_exprs = (
        f"'{make_event_line(1, timestamp_at(0.5))}' AS raw_line",
        "5D AS amount",
        "'purchase' AS event_type",
    )
    df = spark.range(num_connections).selectExpr(
        *id_exprs,
        f"{time_expr} AS arrival_time",
        f"{time_expr} AS event_time",
        *value_exprs,
    )
    df.write.mode("append").parquet(str(folder))
    return Feed(str(folder))


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize(
    "job",
    [activity.running_volumes, activity.corrected_totals],
)
def test_idle_connections_are_neither_shuffled_nor_rewritten(spark, tmp_path, job):
    output_dir = tmp_path / "out"
    initial_bytes = get_shuffle_write_bytes(spark)
    job(
        spark,
        make_single_row_windows(spark, IDLE, 10, tmp_path / "in"),
        str(output_dir),
    )
    existing_files = set(output_dir.rglob("*.parquet"))
    bytes_after_idle = get_shuffle_write_bytes(spark)
    job(
        spark,
        make_single_row_windows(spark, ACTIVE, 20, tmp_path / "in"),
        str(output_dir),
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(output_dir.rglob("*.parquet")) - existing_files
    )
    assert ACTIVE <= rows_written <= 3 * ACTIVE
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_idle
        < (bytes_after_idle - initial_bytes) / 20
    )
