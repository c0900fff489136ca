"""Tests for lookup joins, broadcast size checks, salted joins and hierarchy root resolution."""

import pytest
from pyspark.sql import functions as F

from tallystream.operators.ancestry import with_roots
from tallystream.operators.lookup import fits_broadcast, lookup_join, salted_join
from tallystream.session import MAX_BROADCAST_BYTES, fork_session
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_lookup_join_matches_dict_lookup(either_spark, how):
    names = {1: "hot", None: "null", 3: "cold", 9: "unused"}
    rows = list(enumerate([1] * 60 + [None] * 30 + [2] * 30 + [3, 4]))
    lookup_df = make_df(either_spark, names.items(), "k long, name string")
    result_df = lookup_join(
        make_df(either_spark, rows, "n long, k long"), lookup_df, ["k"], how
    )
    expected = {
        "left": [(n, k, names.get(k)) for n, k in rows],
        "inner": [(n, k, names[k]) for n, k in rows if k in names],
        "anti": [(n, k) for n, k in rows if k not in names],
    }
    assert_same_rows(result_df, expected[how])


def test_broadcast_size_check_accounts_for_variable_length_values(spark):
    limited_spark = fork_session(spark, {MAX_BROADCAST_BYTES.name: "10000"})
    assert fits_broadcast(limited_spark.range(100))
    assert not fits_broadcast(limited_spark.range(1_000))
    assert not fits_broadcast(
        limited_spark.range(10).selectExpr("repeat('x', 2000) AS code")
    )
    assert not fits_broadcast(
        limited_spark.range(10).selectExpr("sequence(1, 2000) AS numbers")
    )


def test_salted_join_distributes_hot_key_across_partitions(wide_spark):
    skewed_df = wide_spark.range(0, 90_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = salted_join(skewed_df, wide_spark.range(90_000), ["id"], "inner")
    partition_sizes = collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 9_000


def test_with_roots_handles_long_chains_trees_and_cycles(either_spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        **{n: 3 for n in range(100, 140)},
    }
    parents |= {200: 999, 201: 200, 300: 300, 400: 401, 401: 402, 402: 400, 403: 402}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    result_df = with_roots(
        make_df(either_spark, parents.items(), "node long, parent long"),
        "node",
        "parent",
    )
    assert_same_rows(
        result_df,
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )
