"""Pipeline stages that wrap the corpus operators as document transforms, configured for the standard tables.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return exactly the input columns, including extra columns
of any name. If a filter rejects a row, all rows with the same ``doc_id`` (including null) are dropped with it.
Empty input produces empty output. See each operator for how it handles null, empty and long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.decontamination import find_benchmark_overlap
from tallystream.llm.frames import row_as_struct
from tallystream.llm.mixing import (
    resample_documents,
    compute_sampling_rates,
    round_robin_weights,
)
from tallystream.llm.near_dedup import near_duplicates
from tallystream.llm.quality import score_quality
from tallystream.llm.queries import MIX_BUDGET, MIX_WEIGHTS, SHARDS, load
from tallystream.llm.sharding import assign_shards
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.sources.folders import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those without words."""
    scores = score_quality(
        docs, load(spark, sf_dir, "labels"), host=F.col("source"), path=F.col("lang")
    )
    return _drop_rejected(docs, scores.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the smallest ``doc_id``, with ties broken by the smallest row as JSON.

    Rows with a null ``doc_id`` belong to no group and are all kept.
    """
    dedup_results = (
        near_duplicates(docs)
        .groupBy("doc_id", "kept")
        .agg(F.count("doc_id").alias("rows"))
    )
    duplicates = materialize(
        dedup_results.filter("NOT kept OR rows > 1"), "near-duplicates"
    )
    unique_docs = _drop_rejected(docs, duplicates)
    tied_ids = duplicates.filter("kept").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_rows = lookup_join(_pack_rows(docs), tied_ids, ["doc_id"], "semi")
    return unique_docs.union(
        tied_rows.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return _drop_rejected(
        docs,
        find_benchmark_overlap(docs, load(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to their sources' target weights. Upsampling produces duplicate rows."""
    rates = compute_sampling_rates(
        docs, round_robin_weights(MIX_WEIGHTS), budget=MIX_BUDGET
    )
    return resample_documents(_pack_rows(docs, "source"), rates).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and its position within that shard."""
    return assign_shards(docs, make_scratch_path(spark, "slot-maps"), SHARDS)


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select("doc_id", *extra_cols, row_as_struct(docs).alias("row"))


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return lookup_join(_pack_rows(docs), rejected_ids, ["doc_id"], "anti").select(
        "row.*"
    )
