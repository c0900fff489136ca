"""Tests that check analyses on a small dataset against hand-computed results, independent of any SQL."""

from math import log

import pyarrow.parquet as pq
import pytest

from tallystream.queries import models
from tallystream.queries.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_event_line,
)

# Connection 1 crashes with event 13 in its open window and event 14 lost. Connection 2 resumes it, replays
# event 13, and delivers event 15 with an arrival time earlier than its event time.
TABLES = {
    "load_levels": [("low", 10, 1_500.0)],
    "stream_connections": [
        (1, None, "low", timestamp_at(0), "crash"),
        (2, 1, None, timestamp_at(19), "end_of_stream"),
    ],
    "sent_events": [
        (1, 1, 11, timestamp_at(0), 10.0, "purchase", False),
        (2, 1, 12, timestamp_at(2), 20.0, "view", True),
        (2, 1, 12, timestamp_at(2), 20.0, "view", True),
        (3, 1, 13, timestamp_at(4), 30.0, "purchase", None),
        (4, 1, 14, timestamp_at(8), 40.0, "purchase", False),
        (5, 2, 15, timestamp_at(22), 50.0, "purchase", False),
    ],
    "received_events": [
        (1, 1, timestamp_at(1), 11, timestamp_at(0), 10.0, "purchase"),
        (2, 1, timestamp_at(6), 12, timestamp_at(2), 20.0, "view"),
        (3, 1, timestamp_at(7), 13, timestamp_at(4), 30.0, "purchase"),
        (4, 2, timestamp_at(20), 15, timestamp_at(22), 50.0, "purchase"),
        (5, 2, timestamp_at(21), 13, timestamp_at(4), 31.0, "purchase"),
        (6, 2, timestamp_at(22), 16, None, 60.0, "purchase"),
    ],
    # Includes synthetic blank and corrupt lines.
    "event_lines": [
        (1, 1, timestamp_at(1), make_event_line(1, timestamp_at(0))),
        (2, 1, timestamp_at(2), ""),
        (3, 1, timestamp_at(3), "{"),
        (4, 1, timestamp_at(4), "{}"),
    ],
    "user_transactions": [
        (1, 10.0, timestamp_at(0), "A"),
        (1, 20.0, timestamp_at(10), "A"),
        (1, 60.0, timestamp_at(10), "B"),
        (2, 30.0, timestamp_at(0), "B"),
    ],
    "new_transactions": [
        (1, 30.0, timestamp_at(20), "A", 1),
        (3, None, timestamp_at(20), "C", 1),
        (1, 110.0, timestamp_at(5), "B", 2),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def test_latency_load_model_fits_mean_log_latency_at_each_load(spark, tables):
    # Two windows have a single event (one at 17,000 ms, one with negative latency), and one window has three.
    single_event_mean = log(17_001) / 2
    slopes = {
        percentile: (log(1 + ms) - single_event_mean) / log(3)
        for percentile, ms in ((50, 3_000), (95, 3_900), (99, 3_980))
    }
    expected = [
        (percentile, 3, slope, single_event_mean - slope * log(0.2))
        for percentile, slope in slopes.items()
    ]
    assert_same_rows(
        models.latency_load_model(spark, tables).drop("r_squared"), expected
    )
