"""Transaction counts and volumes by category, period and user."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import deliveries, transactions
from tallystream.plans import summaries
from tallystream.queries.shared_sql import ALL_TRANSACTIONS_CTE
from tallystream.queries.tables import replay_table_as_feed, load, get_table_path
from tallystream.sources.folders import make_scratch_path
from tallystream.streaming.transactions import live_category_summary

_TOTALS_SQL = (
    "count(user_id) AS total_transactions, sum(transaction_amount) AS total_volume"
)

CATEGORY_SUMMARY_SQL = (
    f"SELECT category_code, {_TOTALS_SQL} FROM user_transactions GROUP BY ALL"
)


def category_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transaction count and volume per category to a sorted table and return it."""
    return transactions.build_summary(
        spark,
        get_table_path(sf_dir, "user_transactions"),
        make_scratch_path(spark, "summary"),
    )


LIVE_CATEGORY_SUMMARY_SQL = f"""
SELECT category_code, {_TOTALS_SQL}, max(event_timestamp) AS latest_event FROM user_transactions GROUP BY ALL
"""


def streaming_category_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published category summary after the stream has processed all transaction files."""
    feed = replay_table_as_feed(spark, sf_dir, "user_transactions", min_batches=3)
    return live_category_summary(spark, feed, make_scratch_path(spark, "live-summary"))


DAILY_SUMMARY_SQL = f"""
WITH {ALL_TRANSACTIONS_CTE}
SELECT event_timestamp::DATE AS event_date, category_code, {_TOTALS_SQL}, max(batch_no) AS last_batch_no
FROM all_transactions GROUP BY ALL
"""


def incremental_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each delivered batch into the stored summary by day and category, and return the result."""
    history_path = get_table_path(sf_dir, "user_transactions")
    deliveries_path = get_table_path(sf_dir, "new_transactions")
    return deliveries.refresh_daily_summary(
        spark, history_path, deliveries_path, make_scratch_path(spark, "daily-summary")
    )


USER_CATEGORY_MIX_SQL = """
WITH coded AS (
    SELECT user_id, transaction_amount AS amount,
        CASE WHEN category_code IN ('A', 'B', 'C', 'D') THEN category_code ELSE 'other' END AS code
    FROM user_transactions WHERE user_id IS NOT NULL
)
SELECT user_id,
    count(*) FILTER (code = 'A') AS count_a, count(*) FILTER (code = 'B') AS count_b,
    count(*) FILTER (code = 'C') AS count_c, count(*) FILTER (code = 'D') AS count_d,
    count(*) FILTER (code = 'other') AS count_other,
    sum(amount) FILTER (code = 'A') AS volume_a, sum(amount) FILTER (code = 'B') AS volume_b,
    sum(amount) FILTER (code = 'C') AS volume_c, sum(amount) FILTER (code = 'D') AS volume_d,
    sum(amount) FILTER (code = 'other') AS volume_other
FROM coded GROUP BY user_id
"""


def user_category_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot category counts and volumes into one row per user."""
    return summaries.category_mix(load(spark, sf_dir, "user_transactions"))


CATEGORY_PERIOD_ROLLUP_SQL = """
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
        unnest([event_timestamp::DATE, date_trunc('month', event_timestamp)::DATE, NULL]) AS period_start
    FROM user_transactions WHERE event_timestamp IS NOT NULL
), scopes AS (SELECT *, unnest([false, true]) AS all_categories FROM periods)
SELECT grain, period_start, all_categories, CASE WHEN NOT all_categories THEN category_code END AS category_code,
    count(user_id) AS total_transactions, count(DISTINCT user_id) AS active_users,
    sum(transaction_amount) AS total_volume
FROM scopes GROUP BY 1, 2, 3, 4
"""


def category_period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the category summary by day, month and all time, with totals and exact active user counts."""
    return summaries.period_rollup(load(spark, sf_dir, "user_transactions"))


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users per category."""
    return summaries.estimate_active_users(load(spark, sf_dir, "user_transactions"))


HEAVY_USERS_SQL = """
SELECT user_id, count(*) AS estimated_rows, (SELECT count(user_id) FROM user_transactions) AS total_rows
FROM user_transactions WHERE user_id IS NOT NULL GROUP BY user_id HAVING 100 * count(*) >= total_rows
"""


def approx_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users who account for at least 1% of transactions, using a frequent-items sketch."""
    return summaries.find_heavy_hitters(load(spark, sf_dir, "user_transactions"))
