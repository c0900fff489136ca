"""Tests for the synthetic data generators: distributions, determinism and output files."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest
from tallystream.jobs.transactions import generate_transactions
from tallystream.queries.datasets import generate_events_job, generate_transactions_job
from tallystream.schemas import EVENT_TYPES, TRANSACTIONS_SCHEMA
from tallystream.sources import synthetic
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    read_parquet_files,
    make_df,
    collect_rows,
    run_sql,
)


def assert_mean(values, expected_mean, stddev):
    assert abs(np.mean(values) - expected_mean) <= 5 * stddev / sqrt(len(values))


def assert_proportion(flags, proportion):
    assert_mean(flags, proportion, sqrt(proportion * (1 - proportion)))


def test_transactions_match_expected_distributions(spark, medium_tables):
    table = generate_transactions_job(spark, medium_tables).toArrow()
    users, amounts, codes = (
        table[name].to_numpy()
        for name in ("user_id", "transaction_amount", "category_code")
    )
    assert sorted(table["row_no"].to_pylist()) == list(
        range(run_sql(medium_tables, "FROM user_transactions").num_rows)
    )
    assert 1_000 <= users.min() and users.max() <= 9_998 and amounts.min() >= 0
    assert all(amount == round(amount, 2) for amount in amounts.tolist())
    assert_mean(users, 5_499, 8_999 / sqrt(12))
    assert_mean(amounts, 50, 50)
    assert_proportion(amounts > 50, exp(-1))
    for code, proportion in {"A": 0.1, "B": 0.2, "C": 0.5, "D": 0.2}.items():
        assert_proportion(codes == code, proportion)
    correlations = np.corrcoef(
        [users, amounts, codes == "C", np.roll(amounts, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 5 / sqrt(table.num_rows)


def test_transactions_depend_on_seed_but_not_partitioning(spark):
    rows = collect_rows(synthetic.transactions(spark, 500))
    assert rows == collect_rows(synthetic.transactions(spark, 1_700))[:500]
    assert rows != collect_rows(synthetic.transactions(spark, 500, seed=43))


def test_timestamps_reset_per_chunk_and_files_respect_chunk_size(spark, tmp_path):
    generate_transactions(spark, str(tmp_path), rows=2_000, chunk_size=20)
    result = generate_transactions(spark, str(tmp_path), rows=500, chunk_size=20)
    assert collect_rows(result.select("event_timestamp")) == [
        (timestamp_at(i % 20),) for i in range(500)
    ]
    files = read_parquet_files(tmp_path)
    assert all(
        file.num_rows <= 20 and file.column_names == TRANSACTIONS_SCHEMA.names
        for file in files
    )
    assert files[0]["event_timestamp"].type == pa.timestamp("us")
    assert_same_rows(
        [row for file in files for row in collect_rows(file)], result.drop("row_no")
    )


def test_events_match_expected_distributions_and_intervals(spark, medium_tables):
    rows = sorted(collect_rows(generate_events_job(spark, medium_tables)))
    event_counts = collect_rows(
        run_sql(
            medium_tables,
            "SELECT connection_id, count(*) FROM event_lines GROUP BY 1 ORDER BY 1",
        )
    )
    assert [row[:2] for row in rows] == [
        (connection_id, seq_no)
        for connection_id, count in event_counts
        for seq_no in range(count)
    ]
    assert {row[3] for row in rows if row[1] == 0} == {START}
    millisecond = timedelta(milliseconds=1)
    intervals_ms = np.array(
        [
            (current[3] - previous[3]) / millisecond
            for previous, current in pairwise(rows)
            if current[1]
        ]
    )
    assert set(intervals_ms) == {2, 10}
    assert_proportion(intervals_ms == 2, 0.1)

    _, _, ids, _, amounts, event_types = map(np.array, zip(*rows))
    assert (
        10_000 <= ids.min()
        and ids.max() <= 99_999
        and 5 <= amounts.min()
        and amounts.max() <= 500
    )
    assert_mean(ids, 54_999.5, 90_000 / sqrt(12))
    assert_mean(amounts, 252.5, 495 / sqrt(12))
    for event_type in EVENT_TYPES:
        assert_proportion(event_types == event_type, 1 / 3)


def test_large_feed_is_identical_with_and_without_splitting(spark, skewed_spark):
    rows_and_schema = [
        (1, 25_001),
        (2, 3),
        (3, 0),
    ], "connection_id long, event_count long"
    unsplit_rows, split_rows = (
        sorted(collect_rows(synthetic.events(make_df(session, *rows_and_schema))))
        for session in (spark, skewed_spark)
    )
    assert unsplit_rows == split_rows
    assert Counter(row[0] for row in unsplit_rows) == {1: 25_001, 2: 3}
