"""Model training and scoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystream.models.disputes import train_dispute_model
from tallystream.models.expected_amount import predict_amounts
from tallystream.models.latency_load import fit_latency_to_load
from tallystream.models.segments import segment_users
from tallystream.plans.metrics import measure
from tallystream.queries.shared_sql import MEASURED_EVENTS_CTE, window_start
from tallystream.queries.tables import load, get_table_path
from tallystream.sources.folders import make_scratch_path

TRAIN_BEFORE = datetime(2024, 2, 15)


def spend_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into four segments by spend and category mix."""
    return segment_users(
        spark,
        get_table_path(sf_dir, "user_transactions"),
        make_scratch_path(spark, "segments"),
    )


def dispute_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each review's dispute probability with a model trained on reviews before ``TRAIN_BEFORE``."""
    reviews_path = get_table_path(sf_dir, "transaction_reviews")
    history_path = get_table_path(sf_dir, "user_transactions")
    return train_dispute_model(
        spark,
        reviews_path,
        history_path,
        make_scratch_path(spark, "disputes"),
        TRAIN_BEFORE,
    )


def expected_amount_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the log amount of each new transaction from the transaction history."""
    history_path = get_table_path(sf_dir, "user_transactions")
    deliveries_path = get_table_path(sf_dir, "new_transactions")
    return predict_amounts(
        spark,
        history_path,
        deliveries_path,
        make_scratch_path(spark, "expected-amounts"),
    )


LATENCY_LOAD_SQL = f"""
WITH {MEASURED_EVENTS_CTE}, observed AS (
    SELECT count(*) AS w, ln(count(*) / 5) AS x, unnest([50, 95, 99]) AS percentile_no,
        ln(1 + greatest(unnest(quantile_cont(latency_ms, [0.5, 0.95, 0.99])), 0)) AS y
    FROM measured GROUP BY connection_id, {window_start("event_time")}
), repeated AS (SELECT *, unnest(range(w)) AS copy_no FROM observed)
SELECT percentile_no, count(*) FILTER (copy_no = 0) AS window_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT unnest([50, 95, 99]) AS percentile_no) LEFT JOIN repeated USING (percentile_no) GROUP BY ALL
"""


def latency_load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regression of each latency percentile on the offered load."""
    return fit_latency_to_load(measure(load(spark, sf_dir, "received_events")))
