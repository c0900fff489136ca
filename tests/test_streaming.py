"""Tests for streaming jobs against hand-computed results: window boundaries, side outputs, thresholds and state."""

import json
import time
from pathlib import Path

import pytest
from tallystream.schemas import (
    CONNECTIONS_SCHEMA,
    EVENT_LINES_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
    SENT_EVENTS_SCHEMA,
)
from tallystream.sources.feeds import Feed, replay
from tallystream.sources.folders import Folder
from tallystream.streaming import activity, plain_text, replays, windows
from tallystream.streaming.job import RunUntil
from tallystream.streaming.producer import produce_events
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event_line,
    read_parquet_files,
    append_parquet_file,
    collect_rows,
)

# Arrival time in seconds, latency in milliseconds, amount and event type.
EVENTS = [
    (1, 10, 100.0, "purchase"),
    (2, 20, 50.0, "view"),
    (4, 30, 25.0, "refund"),
    (6, 40, 200.0, "purchase"),
    (9, 50, 10.0, "view"),
    (11, 60, 20.0, "refund"),
    (30, 70, 300.0, "purchase"),
    (31, 80, 400.0, "purchase"),
]
LINES = [
    (
        seq_no,
        1,
        timestamp_at(arrival_time),
        make_event_line(
            seq_no, timestamp_at(arrival_time - latency_ms / 1_000), amount, event_type
        ),
    )
    for seq_no, (arrival_time, latency_ms, amount, event_type) in enumerate(EVENTS)
]
# Synthetic bad input: one blank line and one malformed line.
LINES += [(8, 1, timestamp_at(50), " "), (9, 1, timestamp_at(60), "{oops")]


def make_received_event(seq_no, arrival_time, event_time, event_id=1, amount=10.0):
    return (
        seq_no,
        1,
        timestamp_at(arrival_time),
        event_id,
        None if event_time is None else timestamp_at(event_time),
        amount,
        "purchase",
    )


def make_feed(folder, batches, schema):
    for rows in batches:
        append_parquet_file(folder, rows, schema)
    return Feed(str(folder), files_per_batch=1)


def count_state_rows(spark, output_path, query_name):
    return (
        spark.read.format("statestore")
        .load(f"{output_path}/checkpoints/{query_name}")
        .count()
    )


def test_tumbling_windows_emit_and_evict_only_closed_windows(spark, tmp_path):
    feed = make_feed(tmp_path / "in", [LINES[:2], LINES[2:]], EVENT_LINES_SCHEMA)
    result = windows.tumbling_metrics(spark, feed, f"{tmp_path}/out")
    expected = [
        (timestamp_at(0), timestamp_at(5), 3, 0.6, 20.0, 29.0, 29.8, 100.0),
        (timestamp_at(5), timestamp_at(10), 2, 0.4, 45.0, 49.5, 49.9, 200.0),
        (timestamp_at(10), timestamp_at(15), 1, 0.2, 60.0, 60.0, 60.0, None),
    ]
    assert_same_rows(result, expected)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/rejects")) == [
        (*LINES[-1], "not_object")
    ]
    assert count_state_rows(spark, f"{tmp_path}/out", "metrics") == 2


def test_sliding_windows_store_each_latency_once_and_close_in_later_runs(
    spark, tmp_path
):
    def run_job(events):
        feed = make_feed(tmp_path / "in", [events], RECEIVED_EVENTS_SCHEMA)
        result = windows.sliding_metrics(spark, feed, f"{tmp_path}/out")
        return sorted(
            collect_rows(result.select("window_end", "event_count", "p50_ms"))
        )

    assert run_job([make_received_event(i, 1, 1 - i / 1_000) for i in range(21)]) == []
    assert count_state_rows(spark, f"{tmp_path}/out", "metrics") == 21 + 5
    assert run_job([make_received_event(30, 10, 9)]) == [
        (timestamp_at(5), 21, 10.0),
        (timestamp_at(10), 21, 10.0),
    ]
    later_windows = [
        *((timestamp_at(end), 22, 10.5) for end in (15, 20, 25, 30)),
        (timestamp_at(35), 1, 1_000.0),
        (timestamp_at(40), 1, 1_000.0),
    ]
    assert run_job([make_received_event(31, 500, 500)])[2:] == later_windows


def test_window_report_rounds_half_away_from_zero(spark, tmp_path):
    events = [
        make_received_event(1, 1, 0.998995),
        make_received_event(2, 6, 6.000004, amount=None),
        make_received_event(3, 11, 11.002675),
    ]
    events.append(make_received_event(4, 15, 15))
    windows.window_report(
        spark,
        make_feed(tmp_path / "in", [events], RECEIVED_EVENTS_SCHEMA),
        f"{tmp_path}/out",
    )
    entries = "".join(
        file.read_text() for file in Path(f"{tmp_path}/out/text").rglob("part-*")
    ).split("\n\n")
    assert sorted(filter(None, entries)) == [
        f"--- Window Closed (5.0s) --- connection 1, from 2024-01-01 00:00:{second}\nThroughput: 0.20 msg/s\n"
        f"Latencies - p50: {latency}ms | p95: {latency}ms | p99: {latency}ms\nPurchase volume: {volume}"
        for second, latency, volume in (
            ("00", "1.01", "10.0"),
            ("05", "0.00", "none"),
            ("10", "-2.68", "10.0"),
        )
    ]


def test_future_event_does_not_drop_event_within_allowed_lateness(spark, tmp_path):
    future_event = make_received_event(1, 24, 34)
    late_event = make_received_event(2, 24, 14)
    quarantined_events = [
        make_received_event(3, 24, 13.999999),
        make_received_event(4, 24, None),
    ]
    feed = make_feed(
        tmp_path / "in",
        [[future_event], quarantined_events, [late_event]],
        RECEIVED_EVENTS_SCHEMA,
    )
    result = windows.event_time_metrics(
        spark, feed, f"{tmp_path}/out", until=RunUntil.END
    )
    assert_same_rows(
        result.select("window_start", "p50_ms"),
        [(timestamp_at(10), 10_000.0), (timestamp_at(30), -10_000.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/set_aside"), quarantined_events
    )


def test_deduplicates_for_full_retention_period_then_evicts_state(spark, tmp_path):
    original = make_received_event(1, 0, 600)
    retry = make_received_event(2, 0, 600, amount=99.0)
    last_duplicate = make_received_event(5, 1_200, 600)
    future_event = make_received_event(3, 1_200, 1_800)
    reused_id = make_received_event(6, 1_200, 601)
    last_event = make_received_event(7, 9_000, 9_000)
    batches = [
        [retry, original],
        [future_event],
        [make_received_event(4, 1_200, 599)],
        [last_duplicate, reused_id],
        [last_event],
    ]
    result = replays.drop_replays(
        spark,
        make_feed(tmp_path / "in", batches, RECEIVED_EVENTS_SCHEMA),
        f"{tmp_path}/out",
    )
    assert_same_rows(result, [original, future_event, reused_id, last_event])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/set_aside"), batches[2])
    assert count_state_rows(spark, f"{tmp_path}/out", "events") == 1


def test_deduplicates_across_restarts_and_rerun_is_idempotent(spark, tmp_path):
    def run_job(events, until):
        rows = [
            (
                seq_no,
                1,
                timestamp_at(arrival_time),
                make_event_line(event_id, timestamp_at(event_time), amount),
            )
            for seq_no, arrival_time, event_id, event_time, amount in events
        ]
        feed = make_feed(tmp_path / "in", [rows] if rows else [], EVENT_LINES_SCHEMA)
        return sorted(
            collect_rows(
                replays.exactly_once_totals(spark, feed, f"{tmp_path}/out", until=until)
            )
        )

    assert run_job([(1, 1, 1, 1, 10.0), (2, 2, 2, 2, 20.0)], RunUntil.CAUGHT_UP) == []
    duplicate = (3, 3, 2, 2, 99.0)
    reused_id = (4, 3, 1, 3, 30.0)
    too_late = (5, 60, 5, 4, 1.0)
    totals = run_job(
        [duplicate, reused_id, too_late, (6, 60, 3, 60, 40.0)], RunUntil.END
    )
    assert totals == [
        (timestamp_at(0), timestamp_at(5), 3, 60.0),
        (timestamp_at(60), timestamp_at(65), 1, 40.0),
    ]
    assert run_job([], RunUntil.END) == totals


def test_gap_of_exactly_five_seconds_extends_session_across_batches(spark, tmp_path):
    other_connection_event = (2, 2, *make_received_event(2, 5, 5)[2:])
    batches = [
        [make_received_event(1, 0, 0), other_connection_event],
        [(3, *other_connection_event[1:])],
        [make_received_event(4, 5, None), make_received_event(5, 10.000001, 10)],
    ]
    feed = make_feed(tmp_path / "in", batches, RECEIVED_EVENTS_SCHEMA)
    result = activity.activity_sessions(
        spark, feed, f"{tmp_path}/out", until=RunUntil.END
    )
    expected = [
        (1, timestamp_at(0), timestamp_at(5), 2, 20.0),
        (1, timestamp_at(10.000001), timestamp_at(10.000001), 1, 10.0),
        (2, timestamp_at(5), timestamp_at(5), 2, 20.0),
    ]
    assert_same_rows(result, expected)


def test_undelivered_alerts_are_emitted_before_streams_end(spark, tmp_path):
    sent_events = [
        (seq_no, 1, seq_no, timestamp_at(event_time), 5.0, "view", False)
        for seq_no, event_time in ((1, 0), (2, 0), (3, 500))
    ]
    received_events = [
        make_received_event(1, 60, 0, event_id=1),
        make_received_event(2, 60.000001, 0, event_id=2),
        make_received_event(3, 500, 499, event_id=9),
    ]
    sent_feed = make_feed(tmp_path / "sent", [sent_events], SENT_EVENTS_SCHEMA)
    received_feed = make_feed(
        tmp_path / "received", [received_events], RECEIVED_EVENTS_SCHEMA
    )
    alerts_df = replays.undelivered_alerts(
        spark, sent_feed, received_feed, f"{tmp_path}/out"
    )
    assert collect_rows(alerts_df) == [(*sent_events[1][:-1], timestamp_at(60))]
    assert count_state_rows(spark, f"{tmp_path}/out", "alerts") == 2


def test_replay_appends_ordered_files_after_existing_files(spark, tmp_path):
    for start_id in (0, 50_000):
        feed = replay(
            spark.range(start_id, start_id + 50_000).repartition(5),
            str(tmp_path),
            ["id"],
            min_batches=2,
        )
    replay_folders = sorted(tmp_path.iterdir())
    assert [folder.name for folder in replay_folders] == [
        "replayed-000000",
        "replayed-000001",
    ]
    mtimes = [file.stat().st_mtime for file in sorted(tmp_path.glob("*/*.parquet"))]
    assert mtimes == sorted(set(mtimes)) and len(mtimes) == 4 * feed.files_per_batch
    files = [file for folder in replay_folders for file in read_parquet_files(folder)]
    assert [
        row_id for file in files for row_id in sorted(file["id"].to_pylist())
    ] == list(range(100_000))


@pytest.mark.parametrize("keeps_dates", [True, False])
def test_replay_uses_single_rename_unless_mtimes_cannot_be_set(
    spark, tmp_path, monkeypatch, keeps_dates
):
    published, original_publish = [], Folder.publish

    def publish_spy(folder, staging_path, name):
        published.append(name)
        original_publish(folder, staging_path, name)

    monkeypatch.setattr(Folder, "publish", publish_spy)
    if not keeps_dates:
        monkeypatch.setattr(Folder, "set_modified_millis", lambda *_: None)
    replay(spark.range(600), str(tmp_path), ["id"], min_batches=6)
    files = [
        str(file.relative_to(tmp_path))
        for file in sorted(tmp_path.glob("replayed-*/*.parquet"))
    ]
    assert len(files) == 6
    assert published == (["replayed-000000"] if keeps_dates else files)


def test_folder_listing_handles_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    assert (
        Folder(spark, str(tmp_path)).names()
        == Folder(spark, f"{tmp_path}/absent").names()
        == []
    )
    visible_names = ["a b, c", "day=1%3A2", "line\nfeed"]
    for name in (*visible_names, "_draft", ".crc"):
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == visible_names


def test_wall_clock_consumer_processes_all_live_producer_events(spark, tmp_path):
    produced_events = [
        json.loads(line)
        for (line,) in collect_rows(
            produce_events(spark, f"{tmp_path}/feed", rate=50, seconds=6)
        )
    ]
    result = plain_text.live_clock_metrics(
        spark, Feed(f"{tmp_path}/feed/lines"), f"{tmp_path}/out", until=RunUntil.END
    )
    ((event_count, max_p99_ms),) = collect_rows(
        result.selectExpr("sum(event_count)", "max(p99_ms)")
    )
    assert event_count == len(produced_events) > 0 and 0 < max_p99_ms < 600_000
