"""Compact, mergeable latency sketches with a relative-error guarantee.

Latencies are counted in logarithmic buckets whose boundaries grow by ``BUCKET_GROWTH_FACTOR``
(DDSketch; Masson, Rim and Lee, VLDB 2019). Ranks are exact, values have a relative error of at most
0.5%, and the full 64-bit latency range needs fewer than 9,000 buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.plans.metrics import latency_percentiles

BUCKET_GROWTH_FACTOR = 1.01


def build_sketches(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sketch per key as ``buckets``, a map from bucket index to event count.

    Bucket 0 holds zero, bucket n holds latencies from ``BUCKET_GROWTH_FACTOR ** (n - 1)`` up to
    ``BUCKET_GROWTH_FACTOR ** n`` microseconds, and bucket -n holds the corresponding negative range.
    """
    latency = F.col("latency_us")
    magnitude = F.floor(F.log(F.abs(latency)) / math.log(BUCKET_GROWTH_FACTOR)) + 1
    bucket = (
        F.when(latency > 0, magnitude)
        .when(latency < 0, -magnitude)
        .otherwise(0)
        .cast("int")
    )
    counts = events.groupBy(*keys, bucket.alias("bucket")).count()
    return counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    )


def estimate_percentiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and return an exact ``event_count`` and approximate percentiles."""
    bucket = F.col("key")
    midpoint = F.signum(bucket) * F.pow(
        F.lit(BUCKET_GROWTH_FACTOR), F.abs(bucket) - 0.5
    )
    buckets = sketches.select(*keys, F.explode("buckets")).withColumn(
        "latency_us", midpoint
    )
    return latency_percentiles(
        buckets, keys, [F.sum("value").alias("event_count")], weight="value"
    )
