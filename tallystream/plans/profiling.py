"""Distribution profiling for amounts and features: summary statistics, drift, and generator fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.values import is_valid_amount
from tallystream.operators.percentiles import aggregate_with_percentiles
from tallystream.operators.reuse import materialize
from tallystream.operators.running import (
    COUNT,
    MAX,
    MIN,
    MOMENTS,
    SUM,
    RunningAggregate,
    with_running_aggregates,
)
from tallystream.operators.skew import null_safe_join
from tallystream.plans.features import AMOUNT, CATEGORY, FEATURES, USER
from tallystream.schemas import CATEGORIES


def compute_feature_statistics(
    features_df: DataFrame, features: Sequence[str] = (AMOUNT, *FEATURES)
) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact percentiles per category and feature."""
    unpivoted = features_df.unpivot(CATEGORY, list(features), "feature_name", "value")
    value = F.col("value")
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    aggregates = {
        "value_count": (COUNT, value),
        "row_count": (COUNT, F.lit(1)),
        "value_sum": (SUM, value.cast("double")),
        "moments": (MOMENTS, value),
        "min_value": (MIN, value),
        "max_value": (MAX, value),
    }
    count = F.col("value_count")
    return aggregate_with_percentiles(
        unpivoted, [CATEGORY, "feature_name"], "value", percentiles, aggregates
    ).select(
        CATEGORY,
        "feature_name",
        count,
        (F.col("row_count") - count).alias("null_count"),
        F.try_divide("value_sum", count).alias("mean_value"),
        F.sqrt(F.try_divide("moments.scatter", count - 1)).alias("stddev_value"),
        "min_value",
        "max_value",
        *percentiles,
    )


def compute_batch_drift(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the distribution drift of each ``batch_no`` from the history, on a scale from 0 to 1.

    ``amount_distance`` is the exact two-sample Kolmogorov-Smirnov statistic of the amounts, and
    ``category_distance`` is the total variation distance between the two category distributions.
    """
    batch_stats = materialize(
        batches.groupBy("batch_no").agg(
            F.count("*").alias("row_count"),
            F.count(AMOUNT).alias("amounts"),
            F.avg(AMOUNT).alias("avg_amount"),
        ),
        "delivery-sizes",
    )
    return (
        batch_stats.join(
            _amount_ks_distance(batches, history, batch_stats), "batch_no", "left"
        )
        .join(_category_distance(batches, history, batch_stats), "batch_no", "left")
        .drop("amounts")
    )


def fit_generator(transactions: DataFrame) -> DataFrame:
    """Estimate the generator parameters from the valid transactions and return them as a single row.

    ``amount_distance`` measures goodness of fit: it is the Kolmogorov-Smirnov distance between
    the amounts and an exponential distribution with the observed mean.
    """
    valid_df = transactions.filter(
        F.col(USER).isNotNull()
        & is_valid_amount(F.col(AMOUNT))
        & F.col(CATEGORY).isin(*CATEGORIES)
    )
    amount_counts = materialize(valid_df.groupBy(AMOUNT).count(), "amount-counts")
    row_count, scale = amount_counts.agg(
        F.sum("count"), F.sum(F.col(AMOUNT) * F.col("count")) / F.sum("count")
    ).first()

    expected_cdf = -F.expm1(-F.try_divide(AMOUNT, F.lit(scale).cast("double")))
    ecdf_upper = F.col("through") / row_count
    ecdf_lower = (F.col("through") - F.col("count")) / row_count
    ranked = with_running_aggregates(
        amount_counts, [], [AMOUNT], {"through": RunningAggregate(SUM, F.col("count"))}
    )
    ks_distance = ranked.agg(
        F.max(F.greatest(ecdf_upper - expected_cdf, expected_cdf - ecdf_lower))
    )
    weights = (
        F.avg((F.col(CATEGORY) == code).cast("int")).alias(f"weight_{code.lower()}")
        for code in CATEGORIES
    )
    return valid_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(USER).alias("user_count"),
        *weights,
        F.avg(AMOUNT).alias("amount_scale"),
    ).withColumn("amount_distance", ks_distance.scalar())


def _amount_ks_distance(
    batches: DataFrame, history: DataFrame, batch_stats: DataFrame
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each batch's amounts and the historical amounts.

    The difference between the empirical CDFs peaks at or just before one of the batch's values. The history
    is therefore ranked once, together with two probe rows per batch value, rather than once per batch.
    """
    amounts = batches.select("batch_no", AMOUNT).unionByName(
        history.select(AMOUNT), allowMissingColumns=True
    )
    counts = materialize(
        amounts.filter(F.col(AMOUNT).isNotNull()).groupBy("batch_no", AMOUNT).count(),
        "amount-counts",
    )
    baseline = counts.filter("batch_no IS NULL").select(
        AMOUNT, F.lit(0).alias("side"), F.col("count").alias("known")
    )
    probes = counts.filter("batch_no IS NOT NULL").withColumn(
        "side", F.explode(F.lit([-1, 1]))
    )

    order_by = [AMOUNT, "side"]
    increment = F.when(F.col("side") > 0, F.col("count"))
    ranked = with_running_aggregates(
        probes, ["batch_no"], order_by, {"delivered": RunningAggregate(SUM, increment)}
    )
    combined = ranked.unionByName(baseline, allowMissingColumns=True)
    cumulative = with_running_aggregates(
        combined, [], order_by, {"seen": RunningAggregate(SUM, F.col("known"))}
    )
    diff = (
        F.zeroifnull("delivered") / F.col("amounts")
        - F.zeroifnull("seen") / baseline.agg(F.sum("known")).scalar()
    )
    cdf_diffs = cumulative.join(batch_stats, "batch_no").select(
        "batch_no", F.abs(diff).alias("gap")
    )
    return cdf_diffs.groupBy("batch_no").agg(F.max("gap").alias("amount_distance"))


def _category_distance(
    batches: DataFrame, history: DataFrame, batch_stats: DataFrame
) -> DataFrame:
    """Compute the total variation distance between the category distributions of each batch and the history.

    Categories missing from a batch need no rows: together they account for the history's remaining share.
    """
    baseline = history.groupBy(CATEGORY).agg(F.count("*").alias("known"))
    counts = (
        null_safe_join(
            batches.groupBy("batch_no", CATEGORY).count(), baseline, [CATEGORY], "left"
        )
        .join(batch_stats, "batch_no")
        .withColumns(
            {
                "known": F.zeroifnull("known"),
                "all_known": history.agg(F.count("*")).scalar(),
            }
        )
    )
    divisor = F.greatest("all_known", F.lit(1))
    present_diff = F.sum(
        F.abs(F.col("count") / F.col("row_count") - F.col("known") / divisor)
    )
    missing_diff = (F.max("all_known") - F.sum("known")) / F.max(divisor)
    return counts.groupBy("batch_no").agg(
        ((present_diff + missing_diff) / 2).alias("category_distance")
    )
