"""Tests for the corpus queries on the datasets in ``TEST_DATA_DIR``."""

import zlib

import pytest

from tallystream.llm import queries
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

QUERY_SQL_PAIRS = [
    (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
    (queries.near_dedup, queries.NEAR_DUPLICATES_SQL),
    (queries.contamination, queries.CONTAMINATION_SQL),
]


@pytest.fixture(scope="module")
def texts(medium_tables):
    return dict(
        collect_rows(run_sql(medium_tables, "SELECT doc_id, text FROM documents"))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    result_df = query(spark, small_tables)
    expected = run_sql(small_tables, statement)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy(spark, medium_tables, texts, query, label, accuracy):
    labels = dict(
        collect_rows(run_sql(medium_tables, f"SELECT doc_id, {label} FROM labels"))
    )
    rows = query(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_detects_licenses_only_in_documents_with_notices(spark, medium_tables, texts):
    notices = {
        "MIT": "Released under the MIT License",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    for row in queries.license_scan(spark, medium_tables).collect():
        text, detected = texts[row.doc_id], {match.license for match in row.matches}
        assert detected >= {name for name, notice in notices.items() if notice in text}
        assert not detected or "license" in text.lower() or "reserved" in text.lower()


def test_shards_are_balanced_and_contain_each_document_once(
    spark, medium_tables, texts
):
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    sharded_df = queries.shard_assignment(spark, medium_tables)
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == queries.SHARDS
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


def test_source_mix_is_within_tolerance_of_each_target(spark, medium_tables, texts):
    mix_pdf = queries.source_mix(spark, medium_tables).toPandas()
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert mix_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    for _, source_pdf in mix_pdf.groupby("source"):
        stddev = (
            source_pdf["size"] ** 2
            * (source_pdf["rate"] % 1)
            * (1 - source_pdf["rate"] % 1)
        ).sum() ** 0.5
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0]) <= 4 * stddev
        )


def test_source_mix_counts_words_per_row_for_duplicate_and_null_ids(spark, tmp_path):
    # With weights 5 and 2, the first source is capped at sampling rate 2 and the second gets exactly rate 1.
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d e", "x"),
        (1, "f g h i", "y"),
        (None, "j k l", "y"),
    ]
    make_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix_df = queries.source_mix(spark, str(tmp_path)).select("doc_id", "size", "taken")
    assert_same_rows(
        mix_df, [(1, 2, 4), (1, 2, 4), (None, 3, 6), (1, 4, 4), (None, 3, 3)]
    )


def test_warc_round_trip_preserves_every_page(spark, small_tables):
    expected = run_sql(small_tables, "SELECT page_id, strlen(html) FROM pages")
    assert_same_rows(
        queries.warc_round_trip(spark, small_tables).select("page_id", "payload_bytes"),
        collect_rows(expected),
    )
