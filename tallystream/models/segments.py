"""User segmentation by k-means clustering on mean amount and category mix.

Centroids are initialised from equal-sized quantile buckets of mean amount, which MLlib's ``KMeans``
doesn't support. Each iteration can only improve on that initialisation, and the result doesn't depend
on a seed or on the partitioning. An iteration is one small aggregation over the stored profiles.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.values import is_valid_amount, log_amount
from tallystream.jobs.timing import timed
from tallystream.operators.running import (
    COUNT,
    RunningAggregate,
    with_running_aggregates,
)
from tallystream.plans.features import AMOUNT, CATEGORY, USER
from tallystream.schemas import CATEGORIES, TRANSACTIONS_SCHEMA
from tallystream.sources.folders import require_no_path_overlap
from tallystream.sources.tables import read_table, overwrite_table

log = logging.getLogger(__name__)

PROFILE_FEATURES = ("log_avg_amount", *(f"share_{code.lower()}" for code in CATEGORIES))

# Squared distances below this are floating-point error between identical profiles.
_EPSILON = 1e-24

Centroids = list[list[float]]


@timed
def segment_users(
    spark: SparkSession, source: str, output: str, segments: int = 4
) -> DataFrame:
    """Fit spending segments on transactions, save the centroids to ``output/centres``, and assign every user."""
    require_no_path_overlap(spark, output, source)
    profiles = overwrite_table(
        build_spend_profiles(read_table(spark, source, TRANSACTIONS_SCHEMA)),
        f"{output}/profiles",
    )
    save_centroids(spark, fit_centroids(profiles, segments), f"{output}/centres")
    return assign_segments(profiles, load_centroids(spark, f"{output}/centres"))


def build_spend_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each user's ``PROFILE_FEATURES`` from the transactions with a valid amount."""
    category_shares = (
        F.count_if(F.col(CATEGORY) == code) / F.count("*") for code in CATEGORIES
    )
    return (
        transactions.filter(F.col(USER).isNotNull() & is_valid_amount(F.col(AMOUNT)))
        .groupBy(USER)
        .agg(
            *(
                feature.alias(name)
                for name, feature in zip(
                    PROFILE_FEATURES, (log_amount(F.avg(AMOUNT)), *category_shares)
                )
            )
        )
    )


def assign_segments(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid. Also works for users not seen during training."""
    return profiles.withColumn("segment", _nearest_centroid(centroids))


def fit_centroids(
    profiles: DataFrame,
    segments: int = 4,
    tolerance: float = 0.01,
    max_steps: int = 100,
) -> Centroids:
    """Run k-means until at most a ``tolerance`` fraction of users are closer to another segment's mean.

    Returns fewer than ``segments`` centroids only if there are fewer distinct profiles.
    """
    if segments < 1:
        raise ValueError(f"segments must be positive, got {segments}")
    user_count = profiles.count()
    if not user_count:
        return []
    candidate, (centroids, _) = None, _means(
        _assign_quantile_segments(profiles, user_count, segments), F.lit(False)
    )
    for _ in range(max_steps):
        is_reassigned = (
            F.col("segment") != _nearest_centroid(candidate)
            if candidate
            else F.lit(True)
        )
        means, reassigned_count = _means(
            assign_segments(profiles, centroids), is_reassigned
        )
        if candidate and reassigned_count <= tolerance * user_count:
            return candidate
        next_centroids = _reseed_empty_segments(profiles, means, segments)
        # Centroids are only a valid result if no segment is empty and reseeding adds none.
        candidate = (
            centroids if len(means) == len(centroids) == len(next_centroids) else None
        )
        centroids = next_centroids
    log.warning(
        "the segments had not settled after %d steps; their centres may be poor",
        max_steps,
    )
    return centroids


def save_centroids(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Write one row per segment with its centroid."""
    centroid_array = F.array(*(F.lit(centroid) for centroid in centroids)).cast(
        "array<array<double>>"
    )
    overwrite_table(
        spark.range(1, numPartitions=1).select(
            F.posexplode(centroid_array).alias("segment", "centre")
        ),
        path,
    )


def load_centroids(spark: SparkSession, path: str) -> Centroids:
    """Load the centroids written by ``save_centroids``."""
    rows = (
        spark.read.schema("segment int, centre array<double>").parquet(path).collect()
    )
    return [row.centre for row in sorted(rows)]


def _squared_distances_sql(centroids: Centroids) -> str:
    """Return SQL for the array of squared distances from a profile to each centroid."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(PROFILE_FEATURES, centroid)
        )

    return f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS ARRAY<DOUBLE>)"


def _nearest_centroid(centroids: Centroids) -> Column:
    distances_sql = _squared_distances_sql(centroids)
    return F.expr(
        f"int(array_position({distances_sql}, array_min({distances_sql}))) - 1"
    )


def _assign_quantile_segments(
    profiles: DataFrame, user_count: int, segments: int
) -> DataFrame:
    """Bucket by mean amount like ``ntile``, but without a single-partition window. The first buckets get the remainder."""
    bucket_size, remainder = divmod(user_count, segments)
    ranked = with_running_aggregates(
        profiles,
        [],
        [PROFILE_FEATURES[0], USER],
        {"rank": RunningAggregate(COUNT, F.lit(1))},
    )
    row_index = F.col("rank") - 1
    bucket = F.greatest(
        F.floor(row_index / (bucket_size + 1)),
        F.floor((row_index - remainder) / max(bucket_size, 1)),
    )
    return ranked.withColumn("segment", bucket)


def _means(assignments: DataFrame, is_reassigned: Column) -> tuple[Centroids, int]:
    """Return the mean of each non-empty segment and the number of reassigned users."""
    mean = F.array(*(F.avg(name) for name in PROFILE_FEATURES)).alias("mean")
    segment_stats = sorted(
        assignments.groupBy("segment")
        .agg(mean, F.count_if(is_reassigned).alias("moved"))
        .collect()
    )
    return [row.mean for row in segment_stats], sum(row.moved for row in segment_stats)


def _reseed_empty_segments(
    profiles: DataFrame, centroids: Centroids, segments: int
) -> Centroids:
    """Reseed each empty segment with the profile furthest from its nearest centroid."""
    while len(centroids) < segments:
        distance = F.expr(f"array_min({_squared_distances_sql(centroids)})")
        max_distance, *furthest_profile = profiles.agg(
            F.max(F.struct(distance, *PROFILE_FEATURES))
        ).first()[0]
        if max_distance <= _EPSILON:
            break
        centroids = [*centroids, furthest_profile]
    return centroids
