"""Tests for the transaction batch jobs: outputs and error handling."""

import logging
from datetime import datetime
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystream.jobs import transactions
from tallystream.plans import features, summaries
from tallystream.queries.datasets import rechunk_transactions
from tallystream.schemas import DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA, SchemaError
from tallystream.session import fork_session
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    read_parquet_files,
    make_df,
    append_parquet_file,
    get_physical_plan,
    collect_rows,
    run_sql,
)

EXPECTED_FEATURE_ROWS = [
    (None, 8.0, timestamp_at(0), "A", log(9), 8.0, 0.0),
    (1, 10.0, timestamp_at(0), "A", log(11), 10.0, 0.0),
    (1, 20.0, timestamp_at(1), "B", log(21), 30.0, -10.0),
    (1, 60.0, timestamp_at(1), "C", log(61), 30.0, 30.0),
    (1, None, timestamp_at(2), "C", None, 30.0, None),
    (2, 0.0, timestamp_at(0), "A", 0.0, 0.0, 0.0),
    (2, -1.0, timestamp_at(5), "D", None, -0.5, -0.5),
    (3, None, timestamp_at(0), None, None, None, None),
]
ROWS = [row[:4] for row in EXPECTED_FEATURE_ROWS]


def read_output_rows(folder):
    return [row for file in read_parquet_files(folder) for row in collect_rows(file)]


def test_tied_rows_share_running_mean_and_summary_count_excludes_null_users(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallystream"):
        result = transactions.build_features(
            spark,
            append_parquet_file(tmp_path / "in", ROWS, TRANSACTIONS_SCHEMA),
            str(tmp_path / "out"),
        )
    assert_same_rows(result, EXPECTED_FEATURE_ROWS)
    expected_summary = [
        (None, 1, None),
        ("A", 2, 18.0),
        ("B", 1, 20.0),
        ("C", 2, 60.0),
        ("D", 1, -1.0),
    ]
    assert read_output_rows(tmp_path / "out/summary") == expected_summary
    assert "build_features finished in" in caplog.text


def test_features_are_sorted_across_files(either_spark, awkward_tables, tmp_path):
    session = fork_session(
        either_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    transactions.build_features(
        session, f"{awkward_tables}/user_transactions.parquet", str(tmp_path)
    )
    sort_keys = [
        (user or 0, time or datetime.min)
        for user, _, time, *_ in read_output_rows(tmp_path / "features")
    ]
    assert len(read_parquet_files(tmp_path / "features")) > 3 and sort_keys == sorted(
        sort_keys
    )


def test_rerun_overwrites_both_outputs_and_preserves_extra_columns(spark, tmp_path):
    output_path = str(tmp_path / "out")
    transactions.build_features(
        spark,
        append_parquet_file(tmp_path / "first", ROWS, TRANSACTIONS_SCHEMA),
        output_path,
    )
    transactions.build_features(
        spark,
        append_parquet_file(tmp_path / "second", [(*ROWS[1], 4)], DELIVERIES_SCHEMA),
        output_path,
    )
    assert_same_rows(
        read_output_rows(f"{output_path}/features"),
        [(*ROWS[1], 4, *EXPECTED_FEATURE_ROWS[1][4:])],
    )
    assert read_output_rows(f"{output_path}/summary") == [("A", 1, 10.0)]


def test_features_support_alternative_column_types(either_spark, tmp_path):
    source_df = either_spark.range(40).selectExpr(
        "'ann' AS user_id",
        "CAST(id AS DECIMAL(9, 2)) AS transaction_amount",
        "timestamp_seconds(id) AS event_timestamp",
        "7 AS category_code",
    )
    source_df.write.parquet(f"{tmp_path}/in")
    result = transactions.build_features(
        either_spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert sorted(collect_rows(result.select("rolling_avg_amount"))) == [
        (i / 2,) for i in range(40)
    ]


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (
            transactions.build_features,
            r"event_timestamp \S+ is missing; column category_code \S+ is missing",
        ),
        (
            transactions.validate,
            r"user_id is string, not bigint; column event_timestamp \S+ is missing",
        ),
    ],
)
def test_schema_mismatch_raises_descriptive_error_and_logs_failure(
    spark, tmp_path, caplog, job, message
):
    pq.write_table(
        pa.table({"user_id": ["x"], "transaction_amount": [1.0]}),
        tmp_path / "in.parquet",
    )
    with pytest.raises(SchemaError, match=message):
        job(spark, str(tmp_path / "in.parquet"), str(tmp_path / "out"))
    assert f"{job.__name__} failed after" in caplog.text


def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path):
    input_path = append_parquet_file(tmp_path / "in", ROWS, TRANSACTIONS_SCHEMA)
    with pytest.raises(ValueError, match="would replace the input"):
        transactions.rechunk(spark, [input_path], str(tmp_path))
    assert len(read_output_rows(input_path)) == len(ROWS)


def test_summary_uses_column_pruning_and_partial_aggregation(spark, tmp_path):
    plan = get_physical_plan(
        summaries.category_summary(
            spark.read.parquet(append_parquet_file(tmp_path, ROWS, TRANSACTIONS_SCHEMA))
        )
    )
    assert (
        "partial_sum" in plan and "event_timestamp" not in plan and "Window" not in plan
    )


def test_top_deviations_applies_partial_limit_before_shuffle(spark, tmp_path):
    features_df = features.add_features(
        spark.read.parquet(append_parquet_file(tmp_path, ROWS, TRANSACTIONS_SCHEMA))
    )
    assert "row_number(), 20, Partial" in get_physical_plan(
        features.find_top_deviations(features_df)
    )


def test_amounts_outside_trailing_week_do_not_affect_result(spark):
    amount_by_day = {0: 1e300, 1: float("nan"), 5: 0.25, 8: 0.75}
    rows = [
        (1, amount, timestamp_at(day * 86_400), "A")
        for day, amount in amount_by_day.items()
    ]
    last_row_df = features.add_trailing_week(
        make_df(spark, rows, TRANSACTIONS_SCHEMA)
    ).filter("transaction_amount = 0.75")
    assert collect_rows(last_row_df) == [(*rows[-1], 2, 0.5, 0.25)]


def test_validation_routes_every_row_to_clean_or_quarantine(spark, tmp_path):
    violations_by_row = {
        (None, None, None, None): [
            "missing_user",
            "missing_amount",
            "missing_time",
            "unknown_category",
        ],
        (1, float("inf"), timestamp_at(0), "a"): ["bad_amount", "unknown_category"],
        (2, float("nan"), timestamp_at(0), "A"): ["bad_amount"],
        (3, -0.01, timestamp_at(0), "A"): ["bad_amount"],
    }
    valid_rows = [(4, 0.0, timestamp_at(0), "D")] * 2
    input_path = append_parquet_file(
        tmp_path / "in", [*violations_by_row, *valid_rows], TRANSACTIONS_SCHEMA
    )
    report_df = transactions.validate(spark, input_path, str(tmp_path / "out"))
    assert read_output_rows(tmp_path / "out/clean") == valid_rows
    assert_same_rows(
        read_output_rows(tmp_path / "out/quarantine"),
        [(*row, rules) for row, rules in violations_by_row.items()],
    )
    assert {("bad_amount", 3, 6), ("quarantined", 4, 6), ("repeated_row", 1, 6)} < set(
        collect_rows(report_df)
    )


def test_rechunk_limits_rows_per_file_and_removes_stale_files(spark, tmp_path):
    history_path = append_parquet_file(tmp_path / "a", ROWS, TRANSACTIONS_SCHEMA)
    deliveries_path = append_parquet_file(
        tmp_path / "b", [(*ROWS[0], 1)] * 2, DELIVERIES_SCHEMA
    )
    result = transactions.rechunk(
        spark, [history_path, deliveries_path], str(tmp_path / "out"), chunk_size=3
    )
    assert_same_rows(result.drop("file_name"), ROWS + ROWS[:1] * 2)
    assert all(
        file.num_rows <= 3 and file.column_names == TRANSACTIONS_SCHEMA.names
        for file in read_parquet_files(tmp_path / "out")
    )
    transactions.rechunk(spark, [deliveries_path], str(tmp_path / "out"), chunk_size=3)
    assert read_output_rows(tmp_path / "out") == ROWS[:1] * 2


def test_rechunk_preserves_all_input_rows(spark, small_tables):
    expected = run_sql(
        small_tables,
        "FROM user_transactions UNION ALL SELECT * EXCLUDE (batch_no) FROM new_transactions",
    )
    result = rechunk_transactions(spark, small_tables)
    assert_same_rows(
        result.filter("file_name IS NOT NULL").drop("file_name"), collect_rows(expected)
    )


@pytest.mark.parametrize("clock", [pa.int64(), pa.timestamp("ns")])
def test_nanoseconds_are_floored_to_microsecond_timestamp_ntz(spark, tmp_path, clock):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_999),
        1_999: datetime(1970, 1, 1, 0, 0, 0, 1),
        1_710_037_800_123_456_789: datetime(2024, 3, 10, 2, 30, 0, 123_456),
        None: None,
    }
    input_table = make_arrow_table(ROWS[:4], TRANSACTIONS_SCHEMA).set_column(
        2, "event_nanos", pa.array(list(expected), clock)
    )
    pq.write_table(input_table, tmp_path / "in.parquet")
    transactions.convert_nanos(
        spark, str(tmp_path / "in.parquet"), str(tmp_path / "out")
    )
    (output_table,) = read_parquet_files(tmp_path / "out")
    assert output_table["event_timestamp"].type == pa.timestamp("us")
    assert output_table["event_timestamp"].to_pylist() == list(expected.values())
