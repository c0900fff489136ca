"""Queries that run the corpus operators on a folder of standard tables, with DuckDB reference SQL for the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.decontamination import find_benchmark_overlap
from tallystream.llm.exact_dedup import find_exact_duplicates
from tallystream.llm.frames import text_or_empty
from tallystream.llm.labelled import is_held_out
from tallystream.llm.licenses import scan_licenses
from tallystream.llm.mixing import (
    resample_documents,
    compute_sampling_rates,
    round_robin_weights,
    word_count,
)
from tallystream.llm.near_dedup import near_duplicates
from tallystream.llm.quality import score_quality
from tallystream.llm.sharding import assign_shards, stored_bytes
from tallystream.llm.toxicity import score_toxicity, train_toxicity
from tallystream.llm.warc import read_archives, resolve_revisits, write_archives
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.queries.tables import get_table_path
from tallystream.sources.folders import make_scratch_path

SHARDS = 8
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def load(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a standard table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(get_table_path(sf_dir, table))


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ``doc_id`` in each group as kept."""
    dedup_results = find_exact_duplicates(
        load(spark, sf_dir, "documents"), keep_largest=True
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license texts and notices found in each document."""
    return scan_licenses(load(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = load(spark, sf_dir, "documents")
    model = train_toxicity(docs, load(spark, sf_dir, "labels").filter(~is_held_out()))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
        "worst_word",
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of ``SHARDS`` byte-balanced shards; ``slot`` is its position in the shard."""
    docs = load(spark, sf_dir, "documents")
    checksum = F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    doc_sizes = materialize(
        docs.select("doc_id", stored_bytes().alias("size"), checksum), "sizes"
    )
    return assign_shards(
        doc_sizes, make_scratch_path(spark, "slot-maps"), SHARDS, size=F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    labels = load(spark, sf_dir, "labels").filter(~is_held_out())
    scores = score_quality(
        load(spark, sf_dir, "documents"),
        labels,
        host=F.col("source"),
        path=F.col("lang"),
    )
    return scores.withColumns(
        {"held_out": is_held_out(), "predicted": F.col("kept").cast("int")}
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words sampled from it (``taken``).

    Sampled copies are counted per input row, even when ``doc_id`` is null or duplicated.
    """
    docs = load(spark, sf_dir, "documents")
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        docs.select(row_no, "doc_id", "source", word_count().alias("size")), "sizes"
    )
    rates = compute_sampling_rates(
        doc_sizes,
        round_robin_weights(MIX_WEIGHTS),
        size=F.col("size"),
        budget=MIX_BUDGET,
    )
    sampled_sizes = (
        resample_documents(doc_sizes, rates)
        .groupBy("row_no")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        lookup_join(doc_sizes, rates, ["source"])
        .join(sampled_sizes, "row_no", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "source",
            "rate",
        )
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, marking the smallest ``doc_id`` in each group as kept."""
    return near_duplicates(load(spark, sf_dir, "documents"))


_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS n,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (run, n)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS varchar))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the number of words in 13-gram benchmark matches and a summary of the matched items."""
    overlap = find_benchmark_overlap(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return the records read back from them."""
    folder = make_scratch_path(spark, "warc")
    write_archives(load(spark, sf_dir, "pages"), folder)
    return resolve_revisits(
        read_archives(spark, folder, with_payload=False).records
    ).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
    )
