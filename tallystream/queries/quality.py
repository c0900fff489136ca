"""Data quality queries that validate, profile and monitor transactions."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import transactions
from tallystream.operators.reuse import materialize
from tallystream.plans import profiling, quality
from tallystream.plans.features import AMOUNT, CATEGORY, FEATURES, add_features
from tallystream.queries.shared_sql import build_features_sql
from tallystream.queries.tables import load, get_table_path
from tallystream.sources.folders import make_scratch_path

RULE_REPORT_SQL = """
WITH checked AS (
    SELECT user_id IS NULL AS no_user, transaction_amount IS NULL AS no_amount, event_timestamp IS NULL AS no_time,
        coalesce(transaction_amount < 0 OR NOT isfinite(transaction_amount), false) AS bad,
        coalesce(category_code NOT IN ('A', 'B', 'C', 'D'), true) AS unknown
    FROM user_transactions
), counted AS (
    SELECT count(*) FILTER (no_user) AS missing_user, count(*) FILTER (no_amount) AS missing_amount,
        count(*) FILTER (no_time) AS missing_time, count(*) FILTER (bad) AS bad_amount,
        count(*) FILTER (unknown) AS unknown_category,
        count(*) FILTER (no_user OR no_amount OR no_time OR bad OR unknown) AS quarantined,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_transactions)) AS repeated_row,
        count(*) AS total_rows
    FROM checked
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)
"""


def validate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split transactions into valid and quarantined rows and return the failure count per rule."""
    return transactions.validate(
        spark,
        get_table_path(sf_dir, "user_transactions"),
        make_scratch_path(spark, "validated"),
    )


TIE_AUDIT_SQL = """
WITH ties AS (
    SELECT user_id, count(*) AS size, count(DISTINCT (transaction_amount, category_code)) AS variants
    FROM user_transactions GROUP BY user_id, event_timestamp HAVING size > 1
)
SELECT user_id, count(*) AS tie_count, sum(size)::BIGINT AS tied_rows, max(size) AS largest_tie,
    count(*) FILTER (variants > 1) AS ambiguous_ties
FROM ties GROUP BY user_id
"""


def timestamp_tie_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with multiple transactions at the same timestamp."""
    return quality.audit_timestamp_ties(load(spark, sf_dir, "user_transactions"))


USER_SKEW_PROFILE_SQL = """
WITH sizes AS (SELECT user_id, count(*) AS size FROM user_transactions GROUP BY user_id)
SELECT (2 ** floor(log2(size)))::BIGINT AS band_start, count(*) AS user_count, sum(size)::BIGINT AS row_count,
    sum(size) / (SELECT count(*) FROM user_transactions) AS row_share, max(size) AS largest_size,
    first(user_id ORDER BY size DESC, user_id NULLS LAST) AS largest_user_id
FROM sizes GROUP BY band_start
"""


def user_skew_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the skew in transaction counts across users."""
    return quality.build_skew_profile(load(spark, sf_dir, "user_transactions"))


FEATURE_STATISTICS_SQL = f"""
SELECT category_code, feature_name, count(v) AS value_count, count(*) - count(v) AS null_count,
    avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value, max(v) AS max_value,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM ({build_features_sql("user_transactions")}) UNPIVOT INCLUDE NULLS (
    v FOR feature_name IN (transaction_amount, log_transaction, rolling_avg_amount, amount_diff_from_avg)
)
GROUP BY ALL
"""


def feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-category summary statistics for the amount and its three derived features."""
    features_df = add_features(load(spark, sf_dir, "user_transactions")).select(
        CATEGORY, AMOUNT, *FEATURES
    )
    return profiling.compute_feature_statistics(materialize(features_df, "features"))


BATCH_DRIFT_SQL = """
WITH batches AS (
    SELECT batch_no, count(*) AS row_count, avg(transaction_amount) AS avg_amount
    FROM new_transactions GROUP BY batch_no
), sides AS (
    SELECT batch_no, transaction_amount AS amount, category_code, 1 AS fresh, 0 AS known FROM new_transactions
    UNION ALL
    SELECT unnest((SELECT list(batch_no) FROM batches)), transaction_amount, category_code, 0, 1
    FROM user_transactions
), amount_gaps AS (
    SELECT batch_no, abs(sum(fresh) OVER upto / nullif(sum(fresh) OVER whole, 0)
        - sum(known) OVER upto / nullif(sum(known) OVER whole, 0)) AS gap
    FROM sides WHERE amount IS NOT NULL
    WINDOW whole AS (PARTITION BY batch_no), upto AS (PARTITION BY batch_no ORDER BY amount)
), category_gaps AS (
    SELECT batch_no, abs(sum(fresh) / sum(sum(fresh)) OVER whole
        - sum(known) / greatest(sum(sum(known)) OVER whole, 1)) AS gap
    FROM sides GROUP BY batch_no, category_code WINDOW whole AS (PARTITION BY batch_no)
)
SELECT *, (SELECT max(gap) FROM amount_gaps g WHERE g.batch_no = batches.batch_no) AS amount_distance,
    (SELECT sum(gap) / 2 FROM category_gaps g WHERE g.batch_no = batches.batch_no) AS category_distance
FROM batches
"""


def batch_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each batch's amount and category distributions relative to the transaction history."""
    return profiling.compute_batch_drift(
        load(spark, sf_dir, "new_transactions"),
        load(spark, sf_dir, "user_transactions"),
    )


GENERATOR_PARAMETERS_SQL = """
WITH valid AS (
    SELECT *, row_number() OVER (ORDER BY transaction_amount) AS place, count(*) OVER () AS size,
        1 - exp(-transaction_amount / nullif(avg(transaction_amount) OVER (), 0)) AS expected
    FROM user_transactions
    WHERE user_id IS NOT NULL AND isfinite(transaction_amount) AND transaction_amount >= 0
        AND category_code IN ('A', 'B', 'C', 'D')
)
SELECT count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    avg((category_code = 'A')::INTEGER) AS weight_a, avg((category_code = 'B')::INTEGER) AS weight_b,
    avg((category_code = 'C')::INTEGER) AS weight_c, avg((category_code = 'D')::INTEGER) AS weight_d,
    avg(transaction_amount) AS amount_scale,
    max(greatest(place / size - expected, expected - (place - 1) / size)) AS amount_distance
FROM valid
"""


def fit_generator_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the synthetic data generator's parameters from real transactions."""
    return profiling.fit_generator(load(spark, sf_dir, "user_transactions"))
