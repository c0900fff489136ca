"""Per-user feature queries: full builds, incremental refreshes, streaming serving and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.jobs import deliveries, transactions
from tallystream.operators.numbering import number_rows, with_file_positions
from tallystream.plans import features
from tallystream.queries.shared_sql import (
    ALL_TRANSACTIONS_CTE,
    LOG_AMOUNT_SQL,
    build_features_sql,
)
from tallystream.queries.tables import load, get_table_path
from tallystream.sources.feeds import Feed
from tallystream.sources.folders import make_scratch_path
from tallystream.streaming.transactions import serve_features

TRANSACTION_FEATURES_SQL = build_features_sql("user_transactions")


def transaction_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full batch job, which writes sorted feature and summary tables, and return the written features."""
    return transactions.build_features(
        spark,
        get_table_path(sf_dir, "user_transactions"),
        make_scratch_path(spark, "features"),
    )


NUMBERED_FEATURES_SQL = f"""
SELECT row_number() OVER (
    ORDER BY user_id NULLS FIRST, event_timestamp NULLS FIRST, transaction_amount NULLS FIRST, category_code NULLS FIRST
) AS row_no, * FROM ({TRANSACTION_FEATURES_SQL})
"""


def reproducible_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table in a deterministic order and number the rows by position in the output files."""
    source = get_table_path(sf_dir, "user_transactions")
    output = make_scratch_path(spark, "features")
    features_df = transactions.build_features(
        spark, source, output, tie_breakers=[features.AMOUNT, features.CATEGORY]
    )
    return number_rows(with_file_positions(features_df))


ORDER_SPEND_FEATURES_SQL = """
SELECT o_orderkey, o_custkey, CASE WHEN o_totalprice > -1 THEN ln(1 + o_totalprice) END AS log_transaction,
    avg(o_totalprice) OVER so_far AS rolling_avg_amount,
    o_totalprice - avg(o_totalprice) OVER so_far AS amount_diff_from_avg
FROM orders WINDOW so_far AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST)
"""


def order_spend_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same three features on ``orders``, comparing each order with its customer's running mean."""
    orders = spark.read.parquet(get_table_path(sf_dir, "orders"))
    features_df = features.add_features(
        orders, key="o_custkey", time="o_orderdate", amount="o_totalprice"
    )
    return features_df.select("o_orderkey", "o_custkey", *features.FEATURES)


REFRESHED_FEATURES_SQL = (
    f"WITH {ALL_TRANSACTIONS_CTE} {build_features_sql('all_transactions')}"
)


def incremental_feature_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the incremental batches into the stored feature table one at a time and return the result."""
    history_path = get_table_path(sf_dir, "user_transactions")
    batches_path = get_table_path(sf_dir, "new_transactions")
    return deliveries.refresh_features(
        spark, history_path, batches_path, make_scratch_path(spark, "feature-table")
    )


USER_FEATURE_SNAPSHOT_SQL = f"""
WITH {ALL_TRANSACTIONS_CTE}
SELECT user_id, count(*) OVER own AS transaction_count, event_timestamp AS last_timestamp,
    transaction_amount AS last_amount, {LOG_AMOUNT_SQL} AS log_transaction,
    avg(transaction_amount) OVER own AS rolling_avg_amount,
    transaction_amount - avg(transaction_amount) OVER own AS amount_diff_from_avg
FROM all_transactions WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (own ORDER BY event_timestamp DESC NULLS LAST, transaction_amount DESC NULLS LAST) = 1
"""


def user_feature_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every incremental batch into the serving table and return each user's latest features."""
    history_path = get_table_path(sf_dir, "user_transactions")
    batches_path = get_table_path(sf_dir, "new_transactions")
    return deliveries.refresh_user_snapshot(
        spark, history_path, batches_path, make_scratch_path(spark, "user-snapshot")
    )


SERVED_FEATURES_SQL = f"""
WITH {ALL_TRANSACTIONS_CTE}
SELECT *, {LOG_AMOUNT_SQL} AS log_transaction, avg(transaction_amount) OVER known AS rolling_avg_amount,
    transaction_amount - avg(transaction_amount) OVER known AS amount_diff_from_avg
FROM all_transactions
WINDOW known AS (PARTITION BY user_id ORDER BY batch_no NULLS FIRST, event_timestamp NULLS FIRST)
QUALIFY batch_no IS NOT NULL
"""


def streaming_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve features from a stream of incremental batches, ingested in two runs with a restart in between."""
    batches = load(spark, sf_dir, "new_transactions")
    feed = Feed(make_scratch_path(spark, "feed"))
    output = make_scratch_path(spark, "served-features")
    in_first_run = F.col("batch_no") <= (batches.agg(F.avg("batch_no")).first()[0] or 0)
    for batch_filter in (in_first_run, ~in_first_run):
        batches.filter(batch_filter).write.mode("append").parquet(feed.path)
        features_df = serve_features(
            spark, feed, get_table_path(sf_dir, "user_transactions"), output
        )
    return features_df


FEATURES_AS_OF_SQL = """
SELECT r.review_id, r.user_id, r.event_timestamp, count(t.transaction_amount) AS history_count,
    avg(t.transaction_amount) AS rolling_avg_amount,
    r.transaction_amount - avg(t.transaction_amount) AS amount_diff_from_avg
FROM transaction_reviews r LEFT JOIN user_transactions t ON t.user_id IS NOT DISTINCT FROM r.user_id
    AND coalesce(t.event_timestamp, '-infinity') <= coalesce(r.event_timestamp, '-infinity')
GROUP BY r.review_id, r.user_id, r.event_timestamp, r.transaction_amount
"""


def features_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up point-in-time user features for each reviewed transaction."""
    features_df = features.features_as_of(
        load(spark, sf_dir, "transaction_reviews"),
        load(spark, sf_dir, "user_transactions"),
    )
    return features_df.select(
        "review_id",
        "user_id",
        "event_timestamp",
        "history_count",
        "rolling_avg_amount",
        "amount_diff_from_avg",
    )


TRAILING_WEEK_FEATURES_SQL = """
WITH timed AS (
    SELECT *, CASE WHEN event_timestamp IS NOT NULL THEN transaction_amount END AS counted FROM user_transactions
)
SELECT * EXCLUDE (counted), count(counted) OVER recent AS week_count, avg(counted) OVER recent AS week_avg_amount,
    transaction_amount - avg(counted) OVER recent AS amount_diff_from_week
FROM timed
WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(event_timestamp) RANGE 604799999999 PRECEDING)
"""


def trailing_week_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each transaction with its user's mean over a trailing seven-day window."""
    return features.add_trailing_week(load(spark, sf_dir, "user_transactions"))


CATEGORY_MEANS_SQL = """
SELECT *,
    avg(transaction_amount) OVER (PARTITION BY category_code ORDER BY event_timestamp NULLS FIRST)
        AS category_avg_amount,
    avg(transaction_amount) OVER (PARTITION BY category_code, user_id ORDER BY event_timestamp NULLS FIRST)
        AS user_category_avg_amount
FROM user_transactions
"""


def category_expanding_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the running mean amount within each transaction's category, both across all users and per user."""
    return features.add_category_means(load(spark, sf_dir, "user_transactions"))


UNUSUAL_TRANSACTIONS_SQL = """
WITH past AS (
    SELECT *, count(*) OVER earlier AS prior_count, avg(transaction_amount) OVER earlier AS prior_avg,
        stddev_samp(transaction_amount) OVER earlier AS prior_stddev
    FROM user_transactions
    WHERE user_id IS NOT NULL AND transaction_amount IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    QUALIFY prior_count >= 10 AND min(transaction_amount) OVER earlier < max(transaction_amount) OVER earlier
)
SELECT *, (transaction_amount - prior_avg) / prior_stddev AS z_score FROM past WHERE abs(z_score) > 3
"""


def unusual_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions more than three standard deviations from the mean of the user's prior amounts."""
    return features.find_outlier_transactions(load(spark, sf_dir, "user_transactions"))


TOP_DEVIATIONS_SQL = f"""
SELECT category_code, (row_number() OVER ranking)::INTEGER AS place, user_id, transaction_amount,
    event_timestamp, amount_diff_from_avg
FROM ({TRANSACTION_FEATURES_SQL}) WHERE transaction_amount IS NOT NULL
WINDOW ranking AS (PARTITION BY category_code ORDER BY round(amount_diff_from_avg, 6) DESC,
    user_id NULLS FIRST, event_timestamp NULLS FIRST, transaction_amount)
QUALIFY place <= 20
"""


def top_deviations_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 transactions per category, ranked by how far they exceed the user's running mean."""
    return features.find_top_deviations(
        features.add_features(load(spark, sf_dir, "user_transactions"))
    )


FEATURE_RESTATEMENTS_SQL = f"""
WITH {ALL_TRANSACTIONS_CTE}, compared AS (
    SELECT *, avg(transaction_amount) OVER so_far AS new_mean,
        avg(transaction_amount) FILTER (batch_no IS NULL) OVER so_far AS old_mean,
        count(transaction_amount) FILTER (batch_no IS NOT NULL) OVER so_far AS added
    FROM all_transactions WINDOW so_far AS (PARTITION BY user_id ORDER BY event_timestamp NULLS FIRST)
)
SELECT user_id, count(*) AS restated_rows, min(event_timestamp) AS first_restated,
    max(abs(new_mean - old_mean)) AS max_abs_change
FROM compared WHERE batch_no IS NULL AND added > 0 GROUP BY user_id
"""


def feature_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per user, how much late-arriving rows in the incremental batches change the published features."""
    return features.compute_restatements(
        load(spark, sf_dir, "user_transactions"),
        load(spark, sf_dir, "new_transactions"),
    )


SERVING_SKEW_SQL = f"""
WITH {ALL_TRANSACTIONS_CTE}, compared AS (
    SELECT batch_no, abs(avg(transaction_amount) OVER served - avg(transaction_amount) OVER rebuilt) AS gap
    FROM all_transactions
    WINDOW served AS (PARTITION BY user_id ORDER BY batch_no NULLS FIRST, event_timestamp NULLS FIRST),
        rebuilt AS (PARTITION BY user_id ORDER BY event_timestamp NULLS FIRST)
)
SELECT batch_no, count(gap) AS compared_rows, count(*) FILTER (gap > 1e-6) AS skewed_rows,
    avg(gap) AS avg_abs_skew, max(gap) AS max_abs_skew
FROM compared WHERE batch_no IS NOT NULL GROUP BY batch_no
"""


def serving_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure training-serving skew between the running means served at ingestion and those from a full rebuild."""
    return features.compute_serving_skew(
        load(spark, sf_dir, "user_transactions"),
        load(spark, sf_dir, "new_transactions"),
    )
