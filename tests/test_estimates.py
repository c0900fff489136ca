"""Tests for sketch error bounds and for parity between distributed and single-task outlier trimming."""

import random
import statistics
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tallystream.plans import latency_sketch, summaries
from tallystream.plans.steady_state import compute_steady_state_latency
from tallystream.queries.latency import approx_latency_rollup
from tallystream.queries.monitors import approx_window_percentiles
from tallystream.queries.shared_sql import MEASURED_EVENTS_CTE
from tallystream.queries.summaries import approx_active_users
from tests.support import assert_same_rows, make_df, collect_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_within_rank_error(result_df, sorted_latencies, relative_error):
    expected = {row[:-1]: row[-1] for row in collect_rows(sorted_latencies)}
    estimates = {row[:-4]: row[-4:] for row in collect_rows(result_df)}
    assert estimates.keys() == expected.keys()
    for key, (count, *percentiles) in estimates.items():
        assert count == len(expected[key]) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            lower_bound = expected[key][max(floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = expected[key][
                min(ceil((quantile + 0.005) * count) + 1, count) - 1
            ]
            assert (
                lower_bound - relative_error * abs(lower_bound)
                <= estimate
                <= upper_bound + relative_error * abs(upper_bound)
            )


def test_streaming_percentiles_are_within_rank_error(spark, tables):
    latencies_sql = f"""WITH {MEASURED_EVENTS_CTE}
        SELECT date_trunc('minute', arrival_time) AS start, list(latency_ms ORDER BY latency_ms) FROM measured
        GROUP BY start HAVING start + INTERVAL 1 MINUTE <= (SELECT max(arrival_time) FROM measured)"""
    assert_percentiles_within_rank_error(
        approx_window_percentiles(spark, tables), run_sql(tables, latencies_sql), 0
    )


def test_sketch_percentiles_are_within_relative_error(spark, tables):
    latencies_sql = f"""WITH {MEASURED_EVENTS_CTE}
        SELECT load_level, date_trunc('hour', arrival_time), list(latency_ms ORDER BY latency_ms)
        FROM measured LEFT JOIN stream_connections USING (connection_id) GROUP BY ALL"""
    assert_percentiles_within_rank_error(
        approx_latency_rollup(spark, tables), run_sql(tables, latencies_sql), 0.005
    )


def test_sketch_size_is_bounded(spark):
    latencies_df = spark.range(-500_000, 500_000).selectExpr(
        "0 * id AS k", "id * id * id AS latency_us"
    )
    assert (
        latency_sketch.build_sketches(latencies_df, ["k"])
        .select(F.size("buckets"))
        .first()[0]
        < 9_000
    )


def test_active_user_estimates_are_exact_at_low_cardinality(spark, tables):
    exact_sql = """WITH active AS (
            SELECT event_timestamp::DATE AS date, category_code, user_id FROM user_transactions
            WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
        )
        SELECT date, category_code, count(*), count(DISTINCT user_id), (
            SELECT count(DISTINCT user_id) FROM active other
            WHERE other.category_code IS NOT DISTINCT FROM own.category_code
                AND other.date BETWEEN own.date - 6 AND own.date
        ) FROM active own GROUP BY date, category_code"""
    assert_same_rows(
        approx_active_users(spark, tables), collect_rows(run_sql(tables, exact_sql))
    )


def test_high_cardinality_user_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    visits_df = spark.range(400_000).selectExpr(
        "id div 2 AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 DAY * (id % 4) AS event_timestamp",
        "'A' AS category_code",
    )
    estimates, estimates_with_duplicates = (
        sorted(
            collect_rows(
                summaries.estimate_active_users(df).select(
                    "event_date", "daily_users", "weekly_users"
                )
            )
        )
        for df in (visits_df, visits_df.union(visits_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert [row[1] for row in estimates] == pytest.approx([100_000] * 4, rel=0.05)
    assert [row[2] for row in estimates] == pytest.approx(
        [100_000, 100_000, 200_000, 200_000], rel=0.05
    )


@pytest.mark.parametrize("heavy", ["id < 1000", "id >= 99000", "id % 100 = 0"])
def test_heavy_hitter_at_threshold_is_found_in_any_row_order(spark, heavy):
    df = spark.range(100_000).selectExpr(f"if({heavy}, -1, id) AS user_id")
    assert collect_rows(summaries.find_heavy_hitters(df)) == [(-1, 1_000, 100_000)]


def test_outlier_trimming_matches_brute_force(either_spark):
    rng = random.Random(5)
    latencies_by_level = {
        "stalls": [
            *(round(rng.gauss(5_000, 300)) for _ in range(60)),
            10**5,
            10**7,
            -(10**9),
        ],
        "hits the limit": [*range(60), *(10**power for power in range(4, 12))],
        None: [7] * 30 + [9_000],
        "single": [3],
    }

    def compute_trimmed_stats(level, latencies, num_trims=0):
        mean = statistics.mean(latencies)
        stddev = statistics.stdev(latencies) if len(latencies) > 1 else None
        inliers = [
            value
            for value in latencies
            if stddev is None or abs(value - mean) <= 3 * stddev
        ]
        if len(inliers) < len(latencies) and num_trims < 4:
            return compute_trimmed_stats(level, inliers, num_trims + 1)
        return (
            level,
            len(latencies_by_level[level]),
            num_trims,
            len(latencies),
            mean / 1e3,
            None if stddev is None else stddev / 1e3,
        )

    counts = [
        (level, value, values.count(value))
        for level, values in latencies_by_level.items()
        for value in set(values)
    ]
    result_df = compute_steady_state_latency(
        make_df(
            either_spark, counts, "load_level string, latency_us long, events long"
        ),
        3,
        4,
    )
    assert_same_rows(
        result_df, [compute_trimmed_stats(*item) for item in latencies_by_level.items()]
    )
