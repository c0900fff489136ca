"""Tests for feature statistics, which aggregate skewed categories in slices."""

import random

from pyspark.sql import functions as F

from tallystream.plans.profiling import compute_feature_statistics
from tests.support import assert_same_rows, make_df, get_physical_plan


def test_sliced_plan_scans_features_once(wide_spark, tmp_path):
    features_df = wide_spark.range(10_000).selectExpr(
        "string(id % 2) AS category_code", "double(id) AS a"
    )
    features_df.write.parquet(f"{tmp_path}/features")
    stats_df = compute_feature_statistics(
        wide_spark.read.parquet(f"{tmp_path}/features"), ["a"]
    )
    assert "_slice_before" in get_physical_plan(stats_df)
    assert get_physical_plan(stats_df).count("FileScan parquet") == 1


def test_matches_builtin_aggregates_on_edge_cases(either_spark):
    rng = random.Random(4)
    samplers = {
        "spread": lambda: rng.gauss(0, 100),
        "far from zero": lambda: rng.gauss(1e5, 1),
        "mostly tied": lambda: rng.choice([3.0, 3.0, 3.0, rng.uniform(0, 6)]),
        "all equal": lambda: 0.1,
        "all null": lambda: None,
        "infinite": lambda: rng.choice([1.0, *[float("inf")] * 3]),
        "not a number": lambda: rng.choice([1.0, 2.0, 3.0, float("nan")]),
        None: lambda: rng.choice([None, float(rng.randrange(9))]),
    }
    rows = [
        (category, sample(), sample())
        for category, sample in samplers.items()
        for _ in range(101)
    ]
    rows += [
        ("single", 4.0, None),
        ("twice", 2.0, 1.0),
        ("twice", 2.0, 1.0),
        ("", None, None),
    ]
    features_df = make_df(
        either_spark, rows, "category_code string, a double, b double"
    )
    builtin_aggs = [
        "count(v)",
        "count_if(v IS NULL)",
        "avg(v)",
        "stddev_samp(v)",
        "min(v)",
        "max(v)",
    ]
    builtin_aggs += [f"percentile(v, {quantile})" for quantile in (0.5, 0.95, 0.99)]
    grouped = features_df.unpivot("category_code", ["a", "b"], "name", "v").groupBy(
        "category_code", "name"
    )
    assert_same_rows(
        compute_feature_statistics(features_df, ["a", "b"]),
        grouped.agg(*map(F.expr, builtin_aggs)),
    )
    assert_same_rows(
        compute_feature_statistics(features_df.filter("false"), ["a", "b"]), []
    )
