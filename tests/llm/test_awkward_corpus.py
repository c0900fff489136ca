"""Tests for every corpus query on empty tables and on tables with nulls, duplicate rows and duplicate keys."""

import pytest

from tallystream.llm import queries
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_rows

BENCHMARK_PASSAGE = generate_prose(20, "benchmark")
# Synthetic data: each text appears with a null key, a shared key and its own key.
TEXTS = [
    None,
    "",
    " \n",
    "One",
    generate_prose(50, 1),
    generate_prose(50, 1).upper(),
    f"{generate_prose(50, 2)} {BENCHMARK_PASSAGE}",
]
KEYED_TEXTS = [(key, text) for i, text in enumerate(TEXTS) for key in (None, -1, i)] + [
    (4, TEXTS[4])
]
TABLES = {
    "documents": (
        [
            (key, text, None, None if key is None else "web", None)
            for key, text in KEYED_TEXTS
        ],
        "doc_id long, text string, lang string, source string, n_chars long",
    ),
    "labels": (
        [
            (3, 0, 1),
            (4, 1, 0),
            (4, 1, 0),
            (5, None, None),
            (6, 1, 0),
            (6, 0, 1),
            (None, 1, 1),
            (99, 0, 0),
        ],
        "doc_id long, quality int, toxic int",
    ),
    "benchmark": (
        [(1, BENCHMARK_PASSAGE), (1, BENCHMARK_PASSAGE), (None, "One"), (2, None)],
        "item_id long, text string",
    ),
    "pages": (
        [(key, None, text) for key, text in KEYED_TEXTS],
        "page_id long, url string, html string",
    ),
}
# Output columns of each query that must never be null.
NON_NULL_COLUMNS_BY_QUERY = {
    queries.exact_dedup: ["group_size", "kept", "text_sha256"],
    queries.license_scan: ["coverage", "matches"],
    queries.toxicity_scores: ["held_out", "score", "predicted"],
    queries.shard_assignment: ["size", "text_crc32", "shard", "slot"],
    queries.quality_scores: ["held_out", "score", "kept"],
    queries.source_mix: ["size", "source_size", "target", "taken"],
    queries.near_dedup: ["n_shingles", "kept"],
    queries.contamination: [
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ],
    queries.warc_round_trip: ["payload_bytes", "payload_digest", "record_type"],
}

parametrize_queries = pytest.mark.parametrize(
    "query", NON_NULL_COLUMNS_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpora")
    for name, (rows, schema) in TABLES.items():
        df = documents(spark, rows, schema)
        df.write.parquet(f"{base_dir}/awkward/{name}.parquet")
        df.limit(0).write.parquet(f"{base_dir}/empty/{name}.parquet")
    return base_dir


@parametrize_queries
def test_returns_one_row_per_input_with_required_columns_non_null(spark, folder, query):
    result_df = query(spark, f"{folder}/awkward")
    non_null_df = result_df.dropna(subset=NON_NULL_COLUMNS_BY_QUERY[query])
    assert_same_rows(
        non_null_df.select(result_df.columns[0]), [(key,) for key, _ in KEYED_TEXTS]
    )


@parametrize_queries
def test_empty_input_returns_no_rows(spark, folder, query):
    assert query(spark, f"{folder}/empty").collect() == []
