import hashlib

import pytest
from pyspark.sql import functions as F

from tallystream.llm.exact_dedup import find_exact_duplicates, merge_runs
from tests.llm.corpora import documents, lower_ascii
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LONG_TEXT = "long " * 200_000
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "É",
            "é",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "A",
        ]
    ),
    *((doc_id, f"text {doc_id % 7}") for doc_id in range(10, 90)),
    (-5, "same"),
    (95, "twice"),
    (95, "twice"),
    (None, "same"),
    (None, "nameless"),
]


def deduplicate_brute_force(choose):
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        canonical_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(
            group_ids
        ), doc_id == canonical_id, hashlib.sha256(lower_ascii(text).encode()).digest()


@pytest.mark.parametrize(("fan_in", "choose"), [(2, min), (8, max)])
def test_duplicate_groups_match_brute_force_for_any_fan_in(spark, fan_in, choose):
    docs_df = documents(spark, ROWS).repartition(11)
    assert_same_rows(
        find_exact_duplicates(docs_df, fan_in=fan_in, keep_largest=choose is max),
        deduplicate_brute_force(choose),
    )


@pytest.mark.parametrize(
    "options", [{}, {"witness": lambda text: text}], ids=["second hash", "whole text"]
)
def test_secondary_key_resolves_hash_collisions(spark, options):
    result_df = find_exact_duplicates(
        documents(spark, ROWS).repartition(9),
        digest=lambda text: F.length(text) % 2,
        **options,
    )
    assert_same_rows(
        result_df.drop("digest"), [row[:4] for row in deduplicate_brute_force(min)]
    )


def test_each_merge_round_uses_one_shuffle_and_sort_aggregation(spark):
    runs_df = spark.range(64).selectExpr(
        "id", "id % 3 AS digest", "0 AS witness", "id % 16 AS run"
    )
    plan = get_physical_plan(merge_runs(runs_df, fan_in=2))
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (4, 8)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_exact_duplicates(documents(spark, []))) == []
