"""Tests that pending sends and receipts share state store rows."""

from tallystream.schemas import RECEIVED_EVENTS_SCHEMA, SENT_EVENTS_SCHEMA
from tallystream.streaming import replays
from tallystream.streaming.job import RunUntil
from tests.support import timestamp_at, collect_rows
from tests.test_streaming import make_feed, make_received_event, count_state_rows


def test_one_second_burst_uses_one_state_row_per_task_and_deduplicates_alerts(
    spark, tmp_path
):
    def run_job(sends, receipts, until):
        feeds = make_feed(tmp_path / "s", [sends], SENT_EVENTS_SCHEMA), make_feed(
            tmp_path / "r", [receipts], RECEIVED_EVENTS_SCHEMA
        )
        return collect_rows(
            replays.undelivered_alerts(spark, *feeds, f"{tmp_path}/out", until=until)
        )

    sends = [
        (i, 1, i or None, timestamp_at(i / 1_000), 5.0, "view", False)
        for i in range(500)
    ]
    receipts = [
        make_received_event(i, 1, i / 1_000, event_id=i or None) for i in range(499)
    ]
    assert run_job(sends, receipts[:250], RunUntil.CAUGHT_UP) == []
    assert count_state_rows(spark, f"{tmp_path}/out", "alerts") == 2
    assert run_job(sends[-2:], receipts[250:], RunUntil.END) == [
        (*sends[-1][:-1], timestamp_at(60.499))
    ]
