"""Tests for sorted running aggregates: ordering across partitions and partition count scaling."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallystream.operators.running import (
    COUNT,
    RunningAggregate,
    with_running_aggregates,
)
from tallystream.session import fork_session
from tests.support import make_df, get_physical_plan, collect_rows

AMOUNTS = [
    None,
    -math.inf,
    -2.5,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    0.3,
    0.1 + 0.2,
    1e300,
    math.inf,
    math.nan,
]


def compute_sorted_running_counts(df, *tie_breakers):
    aggregates = {"n": RunningAggregate(COUNT, F.lit(1))}
    return with_running_aggregates(
        df, ["k"], ["t"], aggregates, sort_output=True, tie_breakers=tie_breakers
    )


def place(row):
    return [
        (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)
        for value in row[:4]
    ]


@pytest.mark.parametrize(("key_type", "shuffles"), [("long", 1), ("double", 2)])
def test_floats_are_sorted_across_partitions(skewed_spark, key_type, shuffles):
    session = fork_session(skewed_spark, {"spark.sql.adaptive.enabled": "false"})
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, 1, 2]),
            choice([None, 1, 2]),
            choice(AMOUNTS),
            choice([None, 1, 2]),
        )
        for _ in range(900)
    ]
    source_df = make_df(session, rows, f"k {key_type}, t long, v double, c long")
    result = compute_sorted_running_counts(source_df, "v", "c")
    assert list(map(place, collect_rows(result))) == sorted(map(place, rows))
    assert get_physical_plan(result).count("- Exchange ") == shuffles


def test_partition_size_stays_bounded_for_large_input(spark):
    session = fork_session(spark, {"spark.tallystream.sortTaskRows": "500"})
    source_df = session.range(2_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "id div 4 AS k", "id AS t"
    )
    result = compute_sorted_running_counts(source_df).withColumn(
        "task", F.spark_partition_id()
    )
    assert result.toArrow().to_pandas()["task"].value_counts().max() < 1_000
