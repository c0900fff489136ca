"""Tests for running aggregates and hot-key slicing, checked against brute-force results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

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
from tallystream.operators.skew import IS_TIE_SLICE, IS_UNSLICED, SLICE, slice_hot_keys
from tallystream.plans.features import add_features
from tallystream.session import MIN_SLICE_ROWS, fork_session
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

SPAN_PREDICATES = {
    WindowFrame.THROUGH: lambda other, current: other <= current,
    WindowFrame.BEFORE: lambda other, current: other < current,
    WindowFrame.AFTER: lambda other, current: other > current,
}


def make_random_rows(times, values):
    rng = random.Random(1)
    keys = (rng.choice(["hot"] * 5 + ["", None, str(i % 9)]) for i in range(300))
    return [(key, rng.choice(times), rng.choice(values)) for key in keys]


@pytest.mark.parametrize("span", WindowFrame)
def test_running_aggregates_match_brute_force(either_spark, span):
    rows = make_random_rows([*range(-20, 40), *[7] * 30], [None, *range(-5, 20)])
    aggregates = {
        name: RunningAggregate(aggregator, F.col("v"), span)
        for name, aggregator in dict(n=COUNT, s=SUM, lo=MIN, hi=MAX).items()
    }
    result = with_running_aggregates(
        make_df(either_spark, rows, "k string, t long, v long"),
        ["k"],
        ["t"],
        aggregates,
    )

    def compute_expected(key, time):
        values = [
            v
            for k, t, v in rows
            if k == key and SPAN_PREDICATES[span](t, time) and v is not None
        ]
        return (
            len(values),
            sum(values) if values else None,
            min(values, default=None),
            max(values, default=None),
        )

    assert_same_rows(result, [(*row, *compute_expected(*row[:2])) for row in rows])


@pytest.mark.parametrize("span", WindowFrame)
def test_moments_are_numerically_stable_for_large_values(either_spark, span):
    rows = make_random_rows(range(100), [None, *(1e9 + n for n in range(8))])
    source_df = make_df(either_spark, rows, "k string, t long, v double")
    for key, time, _, actual in collect_rows(
        with_running_aggregates(
            source_df, ["k"], ["t"], {"m": RunningAggregate(MOMENTS, F.col("v"), span)}
        )
    ):
        values = [
            v
            for k, t, v in rows
            if k == key and SPAN_PREDICATES[span](t, time) and v is not None
        ]
        if not values:
            assert actual is None
            continue
        assert actual["count"] == len(values)
        assert actual["mean"] == pytest.approx(statistics.mean(values), abs=1e-5)
        assert actual["scatter"] == pytest.approx(
            statistics.pvariance(values) * len(values), abs=1e-3
        )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_nulls_tie_and_sort_first_with_two_order_columns(either_spark, keys):
    rows = make_random_rows([None, None, 1, 2, 3], [None, 1, 2, 3, 4, 5])
    source_df = make_df(either_spark, rows, "k string, a long, b long")
    result = with_running_aggregates(
        source_df, keys, ["a", "b"], {"n": RunningAggregate(COUNT, F.lit(1))}
    )

    def compute_running_count(current):
        return sum(
            (a or 0, b or 0) <= (current[1] or 0, current[2] or 0)
            for k, a, b in rows
            if not keys or k == current[0]
        )

    assert_same_rows(result, [(*row, compute_running_count(row)) for row in rows])


def test_sorted_output_uses_single_shuffle(either_spark):
    rows = make_random_rows([None, *range(50), *[7] * 30], [1])
    source_df = make_df(either_spark, rows, "k string, t long, v long")
    result = with_running_aggregates(
        source_df,
        ["k"],
        ["t"],
        {"s": RunningAggregate(SUM, F.col("v"))},
        sort_output=True,
    )
    plan = get_physical_plan(result)
    assert (
        plan.count("Exchange rangepartitioning") == plan.count("+- Sort ") == 1
        and "hashpartitioning" not in plan
    )
    sort_keys = [
        (key is not None, key or "", -1 if time is None else time)
        for key, time, *_ in collect_rows(result)
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "hot_time", ["id", "5", "NULL"], ids=["spread out", "all tied", "all null"]
)
def test_hot_key_is_split_across_partitions(wide_spark, hot_time):
    source_df = wide_spark.range(0, 90_000, 1, 24)
    skewed_df = source_df.selectExpr(
        "if(id % 3 = 0, 0, id % 3000) AS k", f"if(id % 3 = 0, {hot_time}, id) AS t"
    )
    result = with_running_aggregates(
        skewed_df, ["k"], ["t"], {"n": RunningAggregate(COUNT, F.lit(1))}
    )
    partition_stats = collect_rows(
        result.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"))
    )
    assert max(size for _, size, _ in partition_stats) < 9_000
    assert max(max_count for *_, max_count in partition_stats) == 30_000


def test_tie_breakers_make_output_order_deterministic(either_spark):
    rows = make_random_rows([None, *range(9), *[7] * 30], [None, *range(20)])
    expected = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for num_partitions in (1, 7):
        source_df = make_df(
            either_spark,
            random.Random(num_partitions).sample(rows, len(rows)),
            "k string, t long, v long",
        )
        options = {"sort_output": True, "tie_breakers": ["v"]}
        result = with_running_aggregates(
            source_df.repartition(num_partitions),
            ["k"],
            ["t"],
            {"n": RunningAggregate(COUNT, F.lit(1))},
            **options,
        )
        assert [row[:3] for row in collect_rows(result)] == expected


def test_input_columns_do_not_collide_with_internal_columns(either_spark):
    names = [
        "_count",
        "_sum",
        "_mean",
        "_salt",
        "_position",
        "_slice",
        "_cuts",
        "_below",
        "_right_0",
        "_carried__sum",
    ]
    source_df = make_df(
        either_spark, make_random_rows(range(50), [1]), "k string, t long, v long"
    )
    features_df = add_features(
        source_df.withColumns({name: F.lit(name) for name in names}),
        "k",
        "t",
        "v",
        sort_output=True,
    )
    assert collect_rows(
        features_df.select(*names, "rolling_avg_amount").distinct()
    ) == [(*names, 1.0)]


def test_slice_boundary_arrays_are_not_attached_to_rows(skewed_spark):
    sliced_df = slice_hot_keys(
        skewed_spark.range(500).selectExpr("id % 2 AS k", "id"), ["k"], ["id"]
    )
    node = sliced_df._jdf.queryExecution().optimizedPlan()
    while node.children().nonEmpty():
        assert "array" not in node.schema().simpleString()
        node = node.children().last()


def test_slices_only_hot_keys_and_isolates_large_tie_groups(skewed_spark):
    rows = [("hot", time) for time in [*range(40), *[20] * 40]] + [
        ("cold", time) for time in range(5)
    ]
    sliced_df = slice_hot_keys(
        make_df(skewed_spark, rows, "k string, t long"), ["k"], ["t"]
    )
    assert set(collect_rows(sliced_df.filter(IS_UNSLICED).select("k"))) == {("cold",)}
    assert collect_rows(
        sliced_df.filter("k = 'hot' AND t = 20").selectExpr(IS_TIE_SLICE).distinct()
    ) == [(True,)]
    assert (
        max(
            size
            for _, size in collect_rows(
                sliced_df.filter("t != 20").groupBy(SLICE).count()
            )
        )
        <= 12
    )


def test_plan_stays_small_with_many_slice_boundaries(spark):
    source_df = (
        fork_session(spark, {MIN_SLICE_ROWS.name: "2"})
        .range(40_000)
        .selectExpr("0 * id AS k", "id")
    )
    result = with_running_aggregates(
        source_df, ["k"], ["id"], {"n": RunningAggregate(COUNT, F.lit(1))}
    ).filter("n != id + 1")
    assert len(get_physical_plan(result)) < 20_000
    assert result.count() == 0
