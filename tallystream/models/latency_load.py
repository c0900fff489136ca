"""Latency as a function of offered load: a weighted linear regression of log latency on log rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.clock import aligned_window_start
from tallystream.operators.reuse import materialize
from tallystream.plans.metrics import PERCENTILES, WINDOW_SECONDS, latency_percentiles


def fit_latency_to_load(measurements: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + latency in ms) on ln(events per second) for each percentile.

    Each connection and event-time window is one observation, weighted by its event count. Negative
    percentiles are clamped to zero. Windows with the same event count have the same load and weight, so
    they are pre-aggregated. The fit then mean-centres these few rows for numerical stability.
    """
    windows = latency_percentiles(
        measurements.withColumn(
            "window_start", aligned_window_start("event_time", WINDOW_SECONDS)
        ),
        ["connection_id", "window_start"],
        [F.count("*").alias("events")],
    )
    stats_cols = map(_regression_stats, PERCENTILES)
    load_stats = materialize(
        windows.groupBy("events").agg(F.count("*").alias("windows"), *stats_cols),
        "loads",
    )
    weight = F.col("events") * F.col("windows")
    log_load = F.log(F.col("events") / WINDOW_SECONDS)
    variables = {
        "load": log_load,
        **{name: F.col(name)["mean"] for name in PERCENTILES},
    }
    weighted_mean_cols = (
        (F.sum(weight * value) / F.sum(weight)).alias(name)
        for name, value in variables.items()
    )
    means = load_stats.agg(*weighted_mean_cols).first()

    def fit_regression(name: str) -> Column:
        stats = F.col(name)
        x = log_load - means["load"]
        y = variables[name] - means[name]
        slope = F.when(
            F.count("*") > 1, F.try_divide(F.sum(weight * x * y), F.sum(weight * x * x))
        )
        r_squared = F.try_divide(
            slope * F.sum(weight * x * y), F.sum(weight * (y * y + stats["variance"]))
        )
        return F.struct(
            F.lit(round(100 * PERCENTILES[name])).alias("percentile_no"),
            F.zeroifnull(F.sum("windows")).alias("window_count"),
            slope.alias("slope"),
            (F.lit(means[name]) - slope * means["load"]).alias("intercept"),
            F.when(F.min(stats["lowest"]) < F.max(stats["highest"]), r_squared).alias(
                "r_squared"
            ),
        )

    return load_stats.agg(
        F.array(*map(fit_regression, PERCENTILES)).alias("lines")
    ).select(F.inline("lines"))


def _regression_stats(percentile: str) -> Column:
    log_latency = F.log1p(F.greatest(percentile, F.lit(0.0)))
    aggregates = {
        "mean": F.avg,
        "variance": F.var_pop,
        "lowest": F.min,
        "highest": F.max,
    }
    return F.struct(
        *(aggregate(log_latency).alias(name) for name, aggregate in aggregates.items())
    ).alias(percentile)
