from collections import Counter

import pytest

import corpus_pipeline
from tallystream.llm.sharding import ADDED_COLUMNS
from tallystream.operators.reuse import materialize
from tests.llm.corpora import documents, generate_prose, words
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_PASSAGE = generate_prose(40, "benchmark")
CLEAN_DOCS = [
    (
        doc_id,
        generate_prose(100, doc_id),
        "en",
        ("web", "books", None)[doc_id % 3],
        None,
    )
    for doc_id in range(60)
]
LOW_QUALITY_DOCS = [
    (doc_id, " | ".join(words(100, doc_id)), None, "web", 1)
    for doc_id in range(100, 120)
]
EMPTY_DOCS = [(120, None, None, None, None), (121, "", "en", "web", 0)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, *CLEAN_DOCS[2][1:]),
    (201, CLEAN_DOCS[3][1] + " More.", "de", "web", 5),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(100, 300)} {BENCHMARK_PASSAGE}", "en", "books", 5)
]
CLEAN_EDGE_CASE_DOCS = [
    (400, f"{generate_prose(30_000, 400)} {BENCHMARK_PASSAGE}", "en", "web", 5),
    (None, generate_prose(100, 401), None, None, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EMPTY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + CLEAN_EDGE_CASE_DOCS
    )
    labels = [
        *((row[0], 1) for row in CLEAN_DOCS[::2]),
        *((row[0], 0) for row in LOW_QUALITY_DOCS[::2]),
    ]
    documents(spark, rows, SCHEMA).selectExpr("*", "7 AS copy_no").write.parquet(
        f"{base_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    make_df(spark, [(1, BENCHMARK_PASSAGE)], "item_id long, text string").write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    return str(base_dir)


def test_each_stage_drops_only_expected_rows(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    input_columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, tables), name)
        stage_outputs.append(
            Counter(
                tuple(row[:5])
                for row in docs_df.filter("copy_no = 7 AND `a.b` = 'a.b'").collect()
            )
        )
    quality_filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs
    assert quality_filtered == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + CLEAN_EDGE_CASE_DOCS
    )
    assert deduplicated == Counter(
        CLEAN_DOCS + CONTAMINATED_DOCS + CLEAN_EDGE_CASE_DOCS
    )
    assert decontaminated == Counter(CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS)
    assert set(mixed) == set(decontaminated)
    assert {count for row, count in mixed.items() if row[3] != "web"} == {2}
    assert {count for row, count in mixed.items() if row[3] == "web"} == {1, 2}
    assert sharded == mixed
    assert docs_df.columns == [*input_columns, *ADDED_COLUMNS]


def test_empty_corpus_passes_through_all_stages(spark, tables, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
