"""Steady-state latency per load level, estimated by iterative outlier trimming (sigma clipping).

Each iteration removes latencies more than ``sigmas`` standard deviations from the mean of the remaining
values, so the retained range is always an interval. An iteration tracks two bounds per level and
aggregates the stored counts per distinct latency within them; the counts are never rewritten.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_MILLI
from tallystream.operators.lookup import fits_broadcast, salted_join
from tallystream.operators.percentiles import aggregate_with_percentiles
from tallystream.operators.reuse import materialize
from tallystream.operators.skew import null_safe_join

_LEVEL_KEYS = ["load_level"]


def compute_steady_state_latency(
    latencies: DataFrame, sigmas: float = 3.0, max_iterations: int = 30
) -> DataFrame:
    """Compute sigma-clipped latency statistics per level from the output of ``latency.count_latencies_by_level``.

    ``trim_rounds`` counts the iterations that removed outliers. If it equals ``max_iterations``,
    the level may not have converged.
    """
    if sigmas < 1:
        raise ValueError(f"sigmas below 1 could trim a level to nothing, got {sigmas}")
    agg_exprs = (
        "sum(events) AS event_count",
        "double(min(latency_us)) AS low",
        "double(max(latency_us)) AS high",
    )
    initial_bounds = aggregate_with_percentiles(
        latencies,
        _LEVEL_KEYS,
        "latency_us",
        {"median": 0.5},
        [*map(F.expr, agg_exprs)],
        weight="events",
    )
    bounds = materialize(initial_bounds, "levels")
    # Check the size once: later bounds tables never have more rows or columns than this one.
    can_broadcast = fits_broadcast(bounds)
    lower_limit, upper_limit = (
        F.expr(f"mean_us {sign} {float(sigmas)!r}D * stddev_us") for sign in "-+"
    )
    has_converged = (F.col("low") == F.col("high")) | (
        (F.col("low") >= lower_limit) & (F.col("high") <= upper_limit)
    )

    results = []
    for iteration in range(max_iterations + 1):
        observation = Observation()
        is_done = has_converged | F.lit(iteration == max_iterations)
        stats = _compute_level_stats(latencies, bounds, can_broadcast).observe(
            observation, F.count_if(~is_done).alias("open")
        )
        stats = materialize(stats, "levels")
        results.append(
            stats.filter(is_done).withColumn("trim_rounds", F.lit(iteration))
        )
        if not observation.get["open"]:
            break
        next_bounds = F.greatest("low", lower_limit).alias("low"), F.least(
            "high", upper_limit
        ).alias("high")
        bounds = stats.filter(~is_done).select(
            *_LEVEL_KEYS, "event_count", "median", *next_bounds
        )
    return reduce(DataFrame.union, results).select(
        *_LEVEL_KEYS,
        "event_count",
        "trim_rounds",
        "kept_count",
        (F.col("mean_us") / MICROS_PER_MILLI).alias("mean_ms"),
        (F.col("stddev_us") / MICROS_PER_MILLI).alias("stddev_ms"),
    )


def _compute_level_stats(
    latencies: DataFrame, bounds: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Compute the min, max, count, mean and standard deviation of the latencies within each level's bounds.

    For numerical stability, sums of squares are centered on the level's median, which is robust to outliers.
    """
    if can_broadcast:
        joined = null_safe_join(latencies, F.broadcast(bounds), _LEVEL_KEYS)
    else:
        joined = salted_join(latencies, bounds, _LEVEL_KEYS, "inner")
    inliers = joined.filter("latency_us BETWEEN low AND high").withColumn(
        "centre", F.expr("least(greatest(double(median), low), high)")
    )
    mean_offset = "(sum(events * (latency_us - centre)) / sum(events))"
    sum_sq_dev = f"greatest(sum(events * power(latency_us - centre, 2)) - sum(events) * power({mean_offset}, 2), 0)"
    agg_exprs = (
        "double(min(latency_us)) AS low",
        "double(max(latency_us)) AS high",
        "sum(events) AS kept_count",
        f"centre + {mean_offset} AS mean_us",
        f"sqrt(try_divide(if(min(latency_us) = max(latency_us), 0, {sum_sq_dev}), sum(events) - 1)) AS stddev_us",
    )
    return inliers.groupBy(*_LEVEL_KEYS, "event_count", "median", "centre").agg(
        *map(F.expr, agg_exprs)
    )
