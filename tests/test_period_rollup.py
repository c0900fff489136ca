"""Tests that the period rollup counts active users without shuffling a row per user per day."""

from tallystream.plans.summaries import period_rollup
from tests.support import collect_rows
from tests.test_batch_cost import get_shuffle_write_bytes


def test_shuffle_size_does_not_scale_with_active_days_per_user(spark):
    def measure_shuffle_bytes(num_days):
        time_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id div 5000)) AS event_timestamp"
        columns = (
            "id % 5000 AS user_id",
            "1D AS transaction_amount",
            time_expr,
            "'A' AS category_code",
        )
        rollup_df = period_rollup(
            spark.range(5_000 * num_days, numPartitions=1).selectExpr(*columns)
        )
        initial_bytes = get_shuffle_write_bytes(spark)
        assert collect_rows(rollup_df.select("active_users")) == [(5_000,)] * 2 * (
            num_days + 2
        )
        return get_shuffle_write_bytes(spark) - initial_bytes

    assert measure_shuffle_bytes(31) < 2 * measure_shuffle_bytes(1)
