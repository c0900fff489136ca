"""Tests for exact percentiles, using NumPy as the reference implementation."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.operators.percentiles import aggregate_with_percentiles
from tests.support import assert_same_rows, make_df, collect_rows

QUANTILES = {"lowest": 0, "p50": 0.5, "p95": 0.95, "p999": 0.999, "highest": 1}


@pytest.mark.parametrize("weight", [None, "w"])
def test_matches_numpy_with_ties_nulls_and_weights(either_spark, weight):
    rng = random.Random(2)
    samplers = {
        "spread": lambda: rng.gauss(0, 100),
        "mostly tied": lambda: rng.choice([3.0, 3.0, 3.0, rng.uniform(0, 6)]),
        "all equal": lambda: -2.5,
        "all null": lambda: None,
        None: lambda: rng.choice([None, float(rng.randrange(9))]),
    }
    rows = [
        (key, sample(), rng.randrange(1, 40))
        for key, sample in samplers.items()
        for _ in range(101)
    ]
    rows += [
        (f"size {size}", float(n * n), 1) for size in (1, 2, 3, 21) for n in range(size)
    ]
    source_df = make_df(either_spark, rows, "k string, v double, w long")
    result_df = aggregate_with_percentiles(
        source_df, ["k"], "v", QUANTILES, [F.count("*")], weight=weight
    )

    def build_expected_row(key):
        group = [row for row in rows if row[0] == key]
        values = [
            v for _, v, w in group if v is not None for _ in range(w if weight else 1)
        ]
        return (
            key,
            len(group),
            *(
                float(np.quantile(values, q)) if values else None
                for q in QUANTILES.values()
            ),
        )

    assert_same_rows(result_df, map(build_expected_row, {row[0] for row in rows}))


def test_integer_input_returns_exact_decimals(spark):
    source_df = make_df(
        spark, [(1, 10**17 + n) for n in (10, 20, 30, 40)], "k long, v long"
    )
    result_df = aggregate_with_percentiles(
        source_df, ["k"], "v", {"p50": 0.5, "p99": 0.99}
    )
    assert collect_rows(result_df) == [
        (1, Decimal(10**17 + 25), Decimal("100000000000000039.7"))
    ]


def test_interpolation_between_equal_infinities_returns_infinity(spark):
    source_df = make_df(
        spark, [(1, value) for value in (1.0, *[float("inf")] * 3)], "k long, v double"
    )
    assert collect_rows(
        aggregate_with_percentiles(source_df, ["k"], "v", {"p50": 0.5})
    ) == [(1, float("inf"))]


@pytest.mark.parametrize("fractions", [{}, {"p": 95}, {"p": -0.1}])
def test_rejects_invalid_fractions(spark, fractions):
    with pytest.raises(ValueError, match="fraction"):
        aggregate_with_percentiles(spark.range(1), ["id"], "id", fractions)
