"""Tests for incrementally loaded tables: idempotency, crash recovery, resuming and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallystream.jobs import deliveries
from tallystream.jobs.feature_table import FeatureTable
from tallystream.plans.features import add_features
from tallystream.schemas import DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA
from tallystream.sources import commits
from tallystream.sources.commits import BatchTable, UpsertTable
from tallystream.sources.folders import Folder
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    append_parquet_file,
    collect_rows,
    count_rows_read,
)


def get_data_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def make_random_transactions(seed, count):
    rng = random.Random(seed)
    times = [None, *(timestamp_at(hour * 3_600) for hour in range(0, 99, 7))]
    column_choices = [1, 1, 2, None, seed], [None, 1.0, 4.0, 9.5], times, "AB"
    return [tuple(map(rng.choice, column_choices)) for _ in range(count)]


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    BatchTable(spark, str(tmp_path)).append("first", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish", None)
        BatchTable(spark, str(tmp_path)).append("second", spark.range(50, 60))
    assert_same_rows(BatchTable(spark, str(tmp_path)).read(), [(0,), (1,)])

    for _ in range(2):
        BatchTable(spark, str(tmp_path)).append("second", spark.range(2, 3))
    assert_same_rows(BatchTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])


def test_upserts_write_only_affected_keys_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_LIVE_COMMITS", 2)
    batches = [
        [("a", 1), (None, 1), ("idle", 1)],
        [("a", 2)],
        [(None, 4), ("b", 4)],
        [("a", 8)],
    ]
    for batch_no, rows in [*enumerate(batches), (1, batches[1])]:
        table = UpsertTable(spark, str(tmp_path), ["k"])
        table.upsert(
            f"batch-{batch_no}",
            make_df(spark, rows, "k string, n long"),
            [F.sum("n").alias("n")],
        )
    assert_same_rows(table.read(), [("a", 11), (None, 5), ("b", 4), ("idle", 1)])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/commit_no=1")) == [("a", 3)]
    assert BatchTable(spark, str(tmp_path)).oldest_commit == 3


def test_compaction_merges_small_batches_and_skips_large_old_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_LIVE_COMMITS", 2)
    for batch_no, size in enumerate([100_000, 1, 1, 1, 1]):
        BatchTable(spark, str(tmp_path), merge_small=True).append(
            f"batch-{batch_no}", spark.range(size)
        )
    rows_per_commit_df = (
        BatchTable(spark, str(tmp_path))
        .read_with_commit()
        .groupBy(commits.COMMIT_COLUMN)
        .count()
    )
    assert_same_rows(rows_per_commit_df, [(0, 100_000), (4, 3), (5, 1)])


def test_late_row_rewrites_only_same_user_from_its_timestamp_onward(spark, tmp_path):
    history = [
        (user, 10.0, timestamp_at(second), "A")
        for user in (1, 2)
        for second in range(5)
    ]
    table = FeatureTable(spark, str(tmp_path))
    batches = {"history": history, "late": [(1, 40.0, timestamp_at(3), "B")]}
    table.merge(
        {
            label: make_df(spark, rows, TRANSACTIONS_SCHEMA)
            for label, rows in batches.items()
        }
    )
    written_df = spark.read.parquet(f"{tmp_path}/commit_no=1").select(
        "user_id", "event_timestamp", "rolling_avg_amount"
    )
    assert_same_rows(
        written_df,
        [
            (1, timestamp_at(3), 16.0),
            (1, timestamp_at(3), 16.0),
            (1, timestamp_at(4), 15.0),
        ],
    )


def test_feature_table_matches_full_rebuild_after_every_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_LIVE_COMMITS", 3)
    batches = {f"batch-{seed}": make_random_transactions(seed, 20) for seed in range(5)}
    original_append = BatchTable.append
    merged_rows = []

    def append_and_compare(self, label, df):
        original_append(self, label, df)
        merged_rows.extend(batches[label])
        assert_same_rows(
            FeatureTable(spark, str(tmp_path)).read(),
            add_features(make_df(spark, merged_rows, TRANSACTIONS_SCHEMA)),
        )

    monkeypatch.setattr(BatchTable, "append", append_and_compare)
    for num_batches in (4, 5):
        batch_dfs = {
            label: make_df(spark, batches[label], TRANSACTIONS_SCHEMA)
            for label in list(batches)[:num_batches]
        }
        FeatureTable(spark, str(tmp_path)).merge(batch_dfs)
    assert len(merged_rows) == 100


def test_merge_scans_delivery_once(spark, tmp_path):
    num_rows = 20_000
    table = FeatureTable(spark, f"{tmp_path}/table")
    table.merge(
        {
            "history": make_df(
                spark, make_random_transactions(0, 30), TRANSACTIONS_SCHEMA
            )
        }
    )
    delivery_df = spark.read.parquet(
        append_parquet_file(
            tmp_path / "new", make_random_transactions(1, num_rows), TRANSACTIONS_SCHEMA
        )
    )
    assert (
        num_rows
        <= count_rows_read(spark, lambda: table.merge({"delivery": delivery_df}))
        < 2 * num_rows
    )


def test_edge_case_backlog_resumes_after_crash_and_matches_full_rebuild(
    either_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_LIVE_COMMITS", 3)
    history = [
        (user, 1.0 + hour, timestamp_at(3_600 * hour), "A")
        for user in (1, 2, 3, None)
        for hour in range(15)
    ]
    batches = {
        "history": [
            *history,
            (2, None, None, None),
            (3, float("inf"), timestamp_at(0), "A"),
            (4, None, timestamp_at(0), "A"),
        ],
        "late": [
            (1, 50.0, timestamp_at(3_600), "B"),
            (None, None, timestamp_at(36_000), None),
            (5, 1.0, timestamp_at(90_000), "B"),
        ]
        * 2,
        "empty": [],
        "untimed": [
            (None, 7.0, None, "C"),
            (2, -3.0, timestamp_at(43_200), "C"),
            (5, 3.0, None, "C"),
        ],
        "timely": [
            (user, 9.0, timestamp_at(90_000), "D") for user in (1, 2, 3, 4, 5, 5, None)
        ],
    }
    batch_dfs = {
        label: make_df(either_spark, rows, TRANSACTIONS_SCHEMA)
        for label, rows in batches.items()
    }
    FeatureTable(either_spark, str(tmp_path)).merge({"history": batch_dfs["history"]})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(BatchTable, "compact", None)
        FeatureTable(either_spark, str(tmp_path)).merge(batch_dfs)
    assert [
        label for label in batches if label in BatchTable(either_spark, str(tmp_path))
    ] == ["history", "late"]

    table = FeatureTable(either_spark, str(tmp_path))
    table.merge(batch_dfs)
    all_rows = [row for rows in batches.values() for row in rows]
    assert_same_rows(
        table.read(), add_features(make_df(either_spark, all_rows, TRANSACTIONS_SCHEMA))
    )


@pytest.mark.parametrize(
    "job",
    [
        deliveries.refresh_features,
        deliveries.refresh_daily_summary,
        deliveries.refresh_user_snapshot,
    ],
)
def test_job_applies_pending_deliveries_and_rerun_is_idempotent(spark, tmp_path, job):
    history_path = append_parquet_file(
        tmp_path / "history", make_random_transactions(0, 30), TRANSACTIONS_SCHEMA
    )
    output_path = str(tmp_path / "resumed")
    for batch_no in (5, 3):
        deliveries_path = append_parquet_file(
            tmp_path / "new",
            [(*row, batch_no) for row in make_random_transactions(batch_no, 10)],
            DELIVERIES_SCHEMA,
        )
        job(spark, history_path, deliveries_path, output_path)
    mtimes = get_data_file_mtimes(output_path)
    assert_same_rows(
        job(spark, history_path, deliveries_path, output_path),
        job(spark, history_path, deliveries_path, str(tmp_path / "at-once")),
    )
    assert get_data_file_mtimes(output_path) == mtimes
