"""Features that compare each transaction with prior transaction history.

In this module, window frames include rows with the same timestamp, null keys form one group, null
timestamps tie and sort first, and means ignore null amounts. Other input columns pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_SECOND, epoch_micros, floor_div
from tallystream.functions.values import log_amount
from tallystream.operators.names import helper_name
from tallystream.operators.reuse import cached, materialize, expand_struct_once
from tallystream.operators.running import (
    COUNT,
    MAX,
    MIN,
    MOMENTS,
    SUM,
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)
from tallystream.operators.skew import Sample
from tallystream.schemas import TRANSACTIONS_SCHEMA

USER, AMOUNT, TIME, CATEGORY = TRANSACTIONS_SCHEMA.names
FEATURES = ("log_transaction", "rolling_avg_amount", "amount_diff_from_avg")

_WEEK_MICROS = 7 * 24 * 3600 * MICROS_PER_SECOND
_COUNT, _SUM, _MEAN, _MICROS, _IS_OWN = map(
    helper_name, ("count", "sum", "mean", "micros", "is_own")
)


def feature_columns(amount: Column, mean: Column) -> dict[str, Column]:
    """Return the three ``FEATURES`` expressions for an amount and its user's expanding mean."""
    return dict(zip(FEATURES, (log_amount(amount), mean, amount - mean)))


def with_expanding_mean(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str] = (USER,),
    time: str = TIME,
    amount: str = AMOUNT,
    **options: object,
) -> DataFrame:
    """Add ``output_col``, the mean amount per key up to and including each row's timestamp.

    ``options`` are forwarded to ``with_running_aggregates``.
    """
    aggregates = {
        _COUNT: RunningAggregate(COUNT, F.col(amount)),
        _SUM: RunningAggregate(SUM, F.col(amount)),
    }
    running_totals = with_running_aggregates(rows, keys, [time], aggregates, **options)
    return running_totals.withColumn(output_col, F.try_divide(_SUM, _COUNT)).drop(
        *aggregates
    )


def add_features(
    rows: DataFrame,
    key: str = USER,
    time: str = TIME,
    amount: str = AMOUNT,
    *,
    sort_output: bool = False,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add the log amount, the expanding mean per key, and the amount's difference from that mean.

    With ``sort_output``, the result is ordered by key, time and ``tie_breakers`` without an extra shuffle.
    """
    with_mean = with_expanding_mean(
        rows,
        _MEAN,
        [key],
        time,
        amount,
        sort_output=sort_output,
        tie_breakers=tie_breakers,
    )
    return with_mean.withColumns(feature_columns(F.col(amount), F.col(_MEAN))).drop(
        _MEAN
    )


def transaction_totals_columns() -> dict[str, Column]:
    """Return expressions for a single transaction's contribution to ``user_totals``."""
    return {
        "amount_count": F.col(AMOUNT).isNotNull().cast("long"),
        "amount_sum": F.col(AMOUNT),
    }


def user_totals(
    transactions: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Compute ``amount_count`` and ``amount_sum`` per user, adding ``prior_totals`` if provided."""
    partial_totals = transactions.withColumns(transaction_totals_columns()).select(
        USER, "amount_count", "amount_sum"
    )
    return (
        (
            partial_totals
            if prior_totals is None
            else partial_totals.unionByName(prior_totals)
        )
        .groupBy(USER)
        .agg(
            F.sum("amount_count").alias("amount_count"),
            F.sum("amount_sum").alias("amount_sum"),
        )
    )


def add_incremental_features(
    transactions: DataFrame, prior_totals: DataFrame, order_by: Sequence[str] = (TIME,)
) -> DataFrame:
    """Add the same features as ``add_features``, seeding each mean with ``prior_totals`` (see ``user_totals``)."""
    # Prior totals have nulls in the ordering columns after the union, so they sort first.
    new_rows = transactions.withColumns(
        {**transaction_totals_columns(), _IS_OWN: F.lit(True)}
    )
    aggregates = {
        _COUNT: RunningAggregate(SUM, F.col("amount_count")),
        _SUM: RunningAggregate(SUM, F.col("amount_sum")),
    }
    return (
        with_running_aggregates(
            new_rows.unionByName(prior_totals, allowMissingColumns=True),
            [USER],
            order_by,
            aggregates,
        )
        .filter(_IS_OWN)
        .withColumns(feature_columns(F.col(AMOUNT), F.try_divide(_SUM, _COUNT)))
        .drop(_IS_OWN, "amount_count", "amount_sum", *aggregates)
    )


def features_as_of(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Compute point-in-time features for each row of ``observations`` from its user's ``history``.

    Adds ``history_count`` and the ``FEATURES``. This as-of join unions and sorts both inputs instead
    of joining each observation to every earlier transaction.
    """
    past_amount_col = helper_name("past_amount")
    past_amounts = history.filter(F.col(AMOUNT).isNotNull()).select(
        USER, TIME, F.col(AMOUNT).alias(past_amount_col)
    )
    aggregates = {
        "history_count": RunningAggregate(COUNT, F.col(past_amount_col)),
        _SUM: RunningAggregate(SUM, F.col(past_amount_col)),
    }
    return (
        with_running_aggregates(
            observations.unionByName(past_amounts, allowMissingColumns=True),
            [USER],
            [TIME],
            aggregates,
        )
        .filter(F.col(past_amount_col).isNull())
        .withColumns(
            feature_columns(F.col(AMOUNT), F.try_divide(_SUM, "history_count"))
        )
        .drop(past_amount_col, _SUM)
    )


def add_trailing_week(transactions: DataFrame) -> DataFrame:
    """Add the count and mean of the user's amounts over a trailing 168 hours, and the difference from that mean.

    Timestamps are bucketed into fixed weeks. A row's trailing window covers the current week up to its
    offset, plus the previous week after that offset. Both parts are running sums, so the per-row cost
    doesn't grow with the number of rows in a week. Amounts are never subtracted, so expired values
    leave no floating-point error. Rows with a null timestamp are excluded from every window.
    """
    week_col, offset_col, prev_count_col, prev_sum_col = map(
        helper_name, ("week", "offset", "echo_count", "echo_sum")
    )
    micros = F.col(_MICROS)
    is_original = F.col(_IS_OWN)
    # Duplicate each row into the following week's bucket.
    duplicated = transactions.select(
        "*", epoch_micros(F.col(TIME)).alias(_MICROS)
    ).withColumn(_IS_OWN, F.explode(F.lit([True, False])))
    bucketed = duplicated.withColumns(
        {
            week_col: floor_div(micros, _WEEK_MICROS) + (~is_original).cast("long"),
            offset_col: F.pmod(micros, F.lit(_WEEK_MICROS)),
        }
    )
    current_week_amount, prev_week_amount = (
        F.when(condition & F.col(offset_col).isNotNull(), F.col(AMOUNT))
        for condition in (is_original, ~is_original)
    )
    aggregates = {
        _COUNT: RunningAggregate(COUNT, current_week_amount),
        _SUM: RunningAggregate(SUM, current_week_amount),
        prev_count_col: RunningAggregate(COUNT, prev_week_amount, WindowFrame.AFTER),
        prev_sum_col: RunningAggregate(SUM, prev_week_amount, WindowFrame.AFTER),
    }
    count = F.col(_COUNT) + F.col(prev_count_col)
    mean = F.try_divide(F.zeroifnull(_SUM) + F.zeroifnull(prev_sum_col), count)
    return (
        with_running_aggregates(bucketed, [USER, week_col], [offset_col], aggregates)
        .filter(is_original)
        .withColumns(
            {
                "week_count": count,
                "week_avg_amount": mean,
                "amount_diff_from_week": F.col(AMOUNT) - mean,
            }
        )
        .drop(_MICROS, _IS_OWN, week_col, offset_col, *aggregates)
    )


def add_category_means(transactions: DataFrame) -> DataFrame:
    """Add the expanding mean amount per category and per (user, category)."""
    sample = Sample.of(transactions.select(USER, CATEGORY, TIME))
    with cached(sample.rows):
        with_category_mean = with_expanding_mean(
            transactions, "category_avg_amount", [CATEGORY], sample=sample
        )
        return with_expanding_mean(
            with_category_mean,
            "user_category_avg_amount",
            [USER, CATEGORY],
            sample=sample,
        )


def find_outlier_transactions(
    transactions: DataFrame, min_history: int = 10, max_z: float = 3.0
) -> DataFrame:
    """Return transactions whose absolute z-score against the user's strictly earlier amounts exceeds ``max_z``.

    Rows with a null user, amount or timestamp are ignored. A transaction is never flagged if its
    history has fewer than ``min_history`` rows or zero variance.
    """
    moments_col, min_col, max_col = map(helper_name, ("moments", "lowest", "highest"))
    amount = F.col(AMOUNT)
    moments = F.col(moments_col)
    valid_rows = transactions.filter(
        F.col(USER).isNotNull() & amount.isNotNull() & F.col(TIME).isNotNull()
    )
    aggregates = {
        moments_col: RunningAggregate(MOMENTS, amount, WindowFrame.BEFORE),
        min_col: RunningAggregate(MIN, amount, WindowFrame.BEFORE),
        max_col: RunningAggregate(MAX, amount, WindowFrame.BEFORE),
    }
    stddev = F.when(
        F.col(min_col) < F.col(max_col),
        F.sqrt(moments["scatter"] / (moments["count"] - 1)),
    )
    prior_stats = F.struct(
        moments["count"].alias("prior_count"),
        moments["mean"].alias("prior_avg"),
        stddev.alias("prior_stddev"),
    )
    running_stats = with_running_aggregates(
        valid_rows.withColumn(_MICROS, epoch_micros(F.col(TIME))),
        [USER],
        [_MICROS],
        aggregates,
    )
    return (
        expand_struct_once(running_stats, prior_stats)
        .withColumn(
            "z_score", F.try_divide(amount - F.col("prior_avg"), "prior_stddev")
        )
        .filter(
            (F.col("prior_count") >= min_history)
            & (F.abs("z_score") > max_z)
            & ~F.isnan("z_score")
        )
        .drop(_MICROS, *aggregates)
    )


def find_top_deviations(features: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` transactions per category furthest above the user's expanding mean, ranked as ``place``.

    Differences are rounded to six decimal places so that summation order can't break ties.
    Spark keeps only each task's top rows before the shuffle, so a skewed category adds no extra cost.
    """
    scaled_diff = F.rint(F.col("amount_diff_from_avg") * 1e6)
    rank_window = Window.partitionBy(CATEGORY).orderBy(
        scaled_diff.desc(), USER, TIME, AMOUNT
    )
    return (
        features.filter(F.col(AMOUNT).isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(CATEGORY, "place", USER, AMOUNT, TIME, "amount_diff_from_avg")
    )


def compute_serving_skew(
    history: DataFrame, batches: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compute training-serving skew per ``batch_no`` by comparing served means with a full recompute.

    Serving uses the history and earlier batches regardless of their timestamps, but no later data.
    A full recompute has access to every row, but uses only those up to the transaction's timestamp.
    """
    served = add_incremental_features(
        batches, materialize(user_totals(history), "user-totals"), ["batch_no", TIME]
    )
    all_transactions = materialize(served, "served").unionByName(
        history, allowMissingColumns=True
    )
    abs_skew = F.abs(F.col("rolling_avg_amount") - F.col("rebuilt"))
    return (
        with_expanding_mean(all_transactions, "rebuilt")
        .filter("batch_no IS NOT NULL")
        .groupBy("batch_no")
        .agg(
            F.count(abs_skew).alias("compared_rows"),
            F.count_if(abs_skew > tolerance).alias("skewed_rows"),
            F.avg(abs_skew).alias("avg_abs_skew"),
            F.max(abs_skew).alias("max_abs_skew"),
        )
    )


def compute_restatements(history: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Compute, per user, how many published means in ``history`` the ``new_transactions`` restate, and by how much."""
    published = history.select(USER, TIME, F.col(AMOUNT).alias("_old"))
    added = new_transactions.filter(F.col(AMOUNT).isNotNull()).select(
        USER, TIME, F.col(AMOUNT).alias("_new")
    )
    aggregates = {
        "_old_count": RunningAggregate(COUNT, F.col("_old")),
        "_old_sum": RunningAggregate(SUM, F.col("_old")),
        "_new_count": RunningAggregate(COUNT, F.col("_new")),
        "_new_sum": RunningAggregate(SUM, F.col("_new")),
    }
    old_mean = F.try_divide("_old_sum", "_old_count")
    new_mean = F.try_divide(
        F.col("_old_sum") + F.col("_new_sum"), F.col("_old_count") + F.col("_new_count")
    )
    return (
        with_running_aggregates(
            published.unionByName(added, allowMissingColumns=True),
            [USER],
            [TIME],
            aggregates,
        )
        .filter(F.col("_new").isNull() & (F.col("_new_count") > 0))
        .groupBy(USER)
        .agg(
            F.count("*").alias("restated_rows"),
            F.min(TIME).alias("first_restated"),
            F.max(F.abs(new_mean - old_mean)).alias("max_abs_change"),
        )
    )
