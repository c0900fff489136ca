import random

import pytest
from pyspark.sql import functions as F

from tallystream.llm.quality import score_quality, parse_host_and_path, with_site_priors
from tests.llm.corpora import documents, generate_prose, words
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, quality int"
EVIDENCE_SCHEMA = "name string, host string, path string, evidence double"
TEXT_CORRUPTIONS = (
    " | ".join,
    "$$$ ".join,
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: f"{tokens[0]} " * len(tokens),
)


def example(number):
    num_words = random.Random(number).randint(15, 400)
    text = (
        TEXT_CORRUPTIONS[number // 5 % 4](words(num_words, number))
        if number % 5 == 0
        else generate_prose(num_words, number)
    )
    return number, text, f"https://site{number % 7}.example/{number % 3}/page"


def score(spark, rows, labels):
    return score_quality(
        documents(spark, rows, SCHEMA),
        make_df(spark, labels, LABELS_SCHEMA),
        *parse_host_and_path(F.col("url")),
    )


def make_site_rows(host, path, num_high_quality, num_low_quality):
    return [(None, host, path, 12.0)] * num_high_quality + [
        (None, host, path, -12.0)
    ] * num_low_quality


def compute_priors(spark, rows):
    priors_df = with_site_priors(make_df(spark, rows, EVIDENCE_SCHEMA), 0.5)
    return {row.name: row for row in priors_df.filter("name IS NOT NULL").collect()}


def test_classifies_held_out_and_edge_case_documents(spark):
    long_text = generate_prose(100_000, "long")
    edge_cases = [
        (-1, None, None),
        (-2, " ", "not a url"),
        (-3, long_text, None),
        (None, generate_prose(50, 0), None),
        *[example(601)] * 2,
    ]
    edge_cases += [(-4, generate_prose(300, 1) + " SPAM!!" * 100_000, None)]
    labels = [
        *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)),
        (300, None),
        (None, 0),
    ]
    scored_df = score(spark, [*map(example, range(600)), *edge_cases], labels).select(
        "doc_id", "kept"
    )
    expected = [
        (-1, False),
        (-2, False),
        (-3, True),
        (-4, False),
        (None, True),
        (601, True),
        (601, True),
    ]
    assert_same_rows(
        scored_df, [*((doc_id, doc_id % 5 > 0) for doc_id in range(600)), *expected]
    )


def test_priors_follow_evidence_for_large_sites_and_shrink_for_sparse_sites(
    either_spark,
):
    rows = [
        row
        for i in range(20)
        for path in "ab"
        for row in make_site_rows(f"h{i}", path, i, 19 - i)
    ]
    rows += [
        row
        for i in range(8)
        for row in make_site_rows(f"m{i}", "a", 16, 4)
        + make_site_rows(f"m{i}", "b", 4, 16)
    ]
    rows += (
        make_site_rows("farm", "a", 0, 200)
        + make_site_rows("tiny", "a", 0, 1)
        + make_site_rows(None, None, 200, 0)
    )
    cases = {
        "on the farm": ("farm", "a"),
        "new path on the farm": ("farm", "new"),
        "tiny site": ("tiny", "a"),
        "new site": ("new", "a"),
        "good path": ("m0", "a"),
        "bad path": ("m0", "b"),
        "no site": (None, None),
    }
    results = compute_priors(
        either_spark,
        rows + [(name, *host_and_path, 0.0) for name, host_and_path in cases.items()],
    )
    priors = {name: row.path_prior for name, row in results.items()}
    assert priors["new site"] == pytest.approx(0.5, abs=0.01)
    assert priors["on the farm"] <= priors["new path on the farm"] < 0.05
    assert 0.25 < priors["tiny site"] < priors["new site"]
    assert priors["bad path"] < 0.4 < 0.6 < priors["good path"] < priors["no site"]


def test_identically_distributed_sites_get_the_global_prior(spark):
    rng = random.Random(0)
    rows = [
        (str(n), f"h{n % 100}", f"p{n % 3}", rng.choice([12.0, 12.0, 12.0, -12.0]))
        for n in range(6000)
    ]
    assert all(
        row.path_prior == pytest.approx(0.75, abs=0.06)
        for row in compute_priors(spark, rows).values()
    )


def test_rejects_only_empty_texts_without_labels_and_handles_empty_input(spark):
    scored_df = score(
        spark,
        [example(5), example(6), (7, None, None), (8, None, None), (9, "", None)],
        [],
    )
    assert_same_rows(
        scored_df.select("doc_id", "kept"),
        [(5, True), (6, True), (7, False), (8, False), (9, False)],
    )
    assert collect_rows(score(spark, [], [(1, 1)])) == []
