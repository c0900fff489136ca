"""Tests that sliding windows bucket similar latencies into one state row while keeping percentiles exact."""

import numpy as np

from tallystream.schemas import RECEIVED_EVENTS_SCHEMA
from tallystream.streaming import windows
from tests.support import assert_same_rows, timestamp_at
from tests.test_streaming import make_feed, make_received_event, count_state_rows


def test_similar_latencies_are_bucketed_into_few_state_rows(spark, tmp_path):
    def run_job(events):
        return windows.sliding_metrics(
            spark,
            make_feed(tmp_path / "in", [events], RECEIVED_EVENTS_SCHEMA),
            f"{tmp_path}/out",
        )

    latencies_us = [*range(10_000, 11_000), *[10_990] * 50, -7, 0]
    events = [
        make_received_event(i, 1, 1 - latency / 1e6)
        for i, latency in enumerate(latencies_us)
    ]
    run_job(events[:1_000])
    assert count_state_rows(spark, f"{tmp_path}/out", "metrics") == 3 + 5
    metrics = (
        len(latencies_us),
        len(latencies_us) / 30,
        *np.percentile(latencies_us, [50, 95, 99]) / 1_000,
        10.0 * len(latencies_us),
    )
    expected = [
        (timestamp_at(end - 30), timestamp_at(end), *metrics) for end in range(5, 35, 5)
    ]
    assert_same_rows(
        run_job([*events[1_000:], make_received_event(9_999, 99, 99)]), expected
    )
