"""Tests that streams lose no rows given old file mtimes, pre-epoch timestamps, late files or input after end of stream."""

import os
from datetime import timedelta

import pytest

from tallystream.schemas import (
    EVENT_LINES_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
    SENT_EVENTS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from tallystream.sources.commits import BatchTable
from tallystream.sources.feeds import Feed
from tallystream.streaming import activity, replays, transactions, windows
from tallystream.streaming.job import InputAfterEndError, StreamJob, RunUntil
from tests.support import (
    EPOCH,
    START,
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    collect_rows,
)
from tests.test_streaming import make_feed, make_received_event

EPOCH_OFFSET_SECONDS = (EPOCH - START).total_seconds()


def total(df, count_expr):
    return df.selectExpr(f"sum({count_expr})").first()[0]


def late_rows(spark, output_dir, table_name="late_rows"):
    return BatchTable(spark, f"{output_dir}/{table_name}").read()


@pytest.mark.parametrize(
    ("job", "row", "schema", "counted"),
    [
        (
            transactions.live_category_summary,
            (1, 5.0, timestamp_at(0), "A"),
            TRANSACTIONS_SCHEMA,
            "total_transactions",
        ),
    ],
)
def test_new_file_with_old_mtime_is_read_after_restart(
    spark, tmp_path, job, row, schema, counted
):
    job(
        spark,
        Feed(append_parquet_file(tmp_path / "in", [row], schema)),
        f"{tmp_path}/out",
    )
    feed = Feed(append_parquet_file(tmp_path / "in", [row], schema))
    old_file = tmp_path / "in/file-001.parquet"
    os.utime(
        old_file, (old_file.stat().st_mtime - timedelta(days=30).total_seconds(),) * 2
    )
    assert total(job(spark, feed, f"{tmp_path}/out"), counted) == 2


@pytest.mark.parametrize(
    ("job", "counted"),
    [
        (replays.drop_replays, "1"),
        (activity.activity_sessions, "event_count"),
        (windows.event_time_metrics, "event_count"),
        (activity.running_volumes, "purchase_volume / 10"),
    ],
)
def test_processed_and_late_rows_reconcile_with_input(spark, tmp_path, job, counted):
    times_by_file = [
        [EPOCH_OFFSET_SECONDS - 60, EPOCH_OFFSET_SECONDS, 9_000],
        [9_001],
        [1, 1, 2, 9_002],
    ]
    receipt_ids = iter(range(99))
    rows_by_file = [
        [make_received_event(next(receipt_ids), time, time) for time in times]
        for times in times_by_file
    ]
    result_df = job(
        spark,
        make_feed(tmp_path / "a b", rows_by_file, RECEIVED_EVENTS_SCHEMA),
        f"{tmp_path}/out",
        until=RunUntil.END,
    )
    assert total(result_df, counted) == 5
    assert_same_rows(late_rows(spark, tmp_path / "out"), rows_by_file[2][:3])


def test_only_rows_in_closed_windows_are_quarantined_after_crash(
    spark, tmp_path, monkeypatch, caplog
):
    late_event = make_received_event(3, 899.999999, 899)
    on_time_event = make_received_event(4, 900, 900)
    rows_by_file = [
        [make_received_event(1, 900, 900)],
        [make_received_event(2, 901, 901)],
        [late_event, on_time_event, make_received_event(5, 999, 999)],
    ]
    feed = make_feed(tmp_path / "in", rows_by_file, RECEIVED_EVENTS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "_set_aside_late_rows", lambda *_: None)
        activity.estimated_percentiles(spark, feed, f"{tmp_path}/out")
    assert (
        total(
            activity.estimated_percentiles(spark, feed, f"{tmp_path}/out"),
            "event_count",
        )
        == 3
    )
    assert collect_rows(late_rows(spark, tmp_path / "out")) == [late_event]
    assert "set aside 1 rows" in caplog.text


def test_late_rows_are_stored_separately_per_feed(spark, tmp_path):
    sends = [
        [(time, 1, 1, timestamp_at(time), 5.0, "view", False)] for time in (900, 901, 1)
    ]
    receipts = [[make_received_event(time, time, time)] for time in (900, 901, 2)]
    sent_feed = make_feed(tmp_path / "s", sends, SENT_EVENTS_SCHEMA)
    received_feed = make_feed(tmp_path / "r", receipts, RECEIVED_EVENTS_SCHEMA)
    replays.undelivered_alerts(spark, sent_feed, received_feed, f"{tmp_path}/out")
    assert collect_rows(late_rows(spark, tmp_path / "out", "late_sends")) == sends[2]
    assert collect_rows(late_rows(spark, tmp_path / "out")) == receipts[2]


def test_input_after_end_of_stream_raises_and_is_quarantined(spark, tmp_path):
    def run_job(row):
        feed = Feed(append_parquet_file(tmp_path / "in", [row], RECEIVED_EVENTS_SCHEMA))
        activity.activity_sessions(spark, feed, f"{tmp_path}/out", until=RunUntil.END)

    run_job(make_received_event(1, 0, 0))
    with pytest.raises(InputAfterEndError):
        run_job(make_received_event(2, 99, 99))
    assert collect_rows(late_rows(spark, tmp_path / "out")) == [
        make_received_event(2, 99, 99)
    ]
