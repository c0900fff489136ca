"""Parquet-to-Parquet jobs and the command-line interface for the corpus operators.

A document ``source`` has ``doc_id`` and ``text`` columns. The ``output`` path must not exist: jobs never overwrite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import cli
from tallystream.jobs.timing import timed
from tallystream.llm.chat import build_prefix_examples
from tallystream.llm.decontamination import find_benchmark_overlap
from tallystream.llm.exact_dedup import find_exact_duplicates
from tallystream.llm.frames import quoted_col
from tallystream.llm.licenses import scan_licenses
from tallystream.llm.mixing import (
    resample_documents,
    compute_sampling_rates,
    weights_by_name,
)
from tallystream.llm.near_dedup import near_duplicates
from tallystream.llm.quality import score_quality, parse_host_and_path
from tallystream.llm.sharding import assign_shards, write_shards
from tallystream.llm.toxicity import score_toxicity, train_toxicity
from tallystream.llm.warc import read_archives, resolve_revisits, write_archives


@timed
def find_copies(
    spark: SparkSession, source: str, output: str, keep_largest: bool = False
) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return _write_and_reload(
        find_exact_duplicates(spark.read.parquet(source), keep_largest=keep_largest),
        output,
    )


@timed
def find_near_copies(
    spark: SparkSession, source: str, output: str, min_percent: int = 75
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return _write_and_reload(
        near_duplicates(spark.read.parquet(source), min_percent=min_percent), output
    )


@timed
def find_licenses(
    spark: SparkSession, source: str, output: str, min_coverage: float = 0.8
) -> DataFrame:
    """Detect license texts and notices in each document."""
    return _write_and_reload(
        scan_licenses(spark.read.parquet(source), min_coverage=min_coverage), output
    )


@timed
def find_contamination(
    spark: SparkSession, source: str, benchmark: str, output: str
) -> DataFrame:
    """Find passages in each document that overlap a benchmark with ``item_id`` and ``text`` columns."""
    return _write_and_reload(
        find_benchmark_overlap(
            spark.read.parquet(source), spark.read.parquet(benchmark)
        ),
        output,
    )


@timed
def rate_toxicity(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Train on labels with ``doc_id`` and ``toxic`` columns, then score every document."""
    docs_df = spark.read.parquet(source)
    return _write_and_reload(
        score_toxicity(docs_df, train_toxicity(docs_df, spark.read.parquet(labels))),
        output,
    )


@timed
def rate_quality(
    spark: SparkSession, source: str, labels: str, output: str, url: str | None = None
) -> DataFrame:
    """Train on labels with ``doc_id`` and ``quality`` columns, then score every document.

    ``url`` names the column to parse the host and path from. If omitted, all documents are treated as one site.
    """
    host, path = parse_host_and_path(quoted_col(url)) if url else (F.lit(""), F.lit(""))
    return _write_and_reload(
        score_quality(
            spark.read.parquet(source), spark.read.parquet(labels), host, path
        ),
        output,
    )


@timed
def mix(
    spark: SparkSession,
    source: str,
    output: str,
    weights: Sequence[str],
    budget: float = 1.0,
    max_rate: float = 2.0,
) -> DataFrame:
    """Resample documents by their ``source`` column to match weights such as ``web=5 books=2``.

    Unlisted sources are dropped. The output has about ``budget`` times the word count of the input.
    """
    parsed_weights = [weight.rpartition("=") for weight in weights]
    if not all(separator for _, separator, _ in parsed_weights):
        raise ValueError(f"weights must look like name=number, got {' '.join(weights)}")
    docs_df = spark.read.parquet(source)
    weighting = weights_by_name(
        {name: float(value) for name, _, value in parsed_weights}
    )
    return _write_and_reload(
        resample_documents(
            docs_df,
            compute_sampling_rates(
                docs_df, weighting, budget=budget, max_rate=max_rate
            ),
        ),
        output,
    )


@timed
def shard(
    spark: SparkSession, source: str, output: str, slot_maps: str, shards: int
) -> DataFrame:
    """Write documents to shards of roughly equal byte size.

    Runs that share the ``slot_maps`` directory reassign only the slots needed to rebalance.
    """
    sharded_df = assign_shards(spark.read.parquet(source), slot_maps, shards)
    write_shards(sharded_df, output)
    return spark.read.schema(sharded_df.schema).parquet(output)


@timed
def format_chats(
    spark: SparkSession, source: str, output: str, train_on_turn_end: bool = False
) -> DataFrame:
    """Build one training example per reply from turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns."""
    return _write_and_reload(
        build_prefix_examples(
            spark.read.parquet(source), train_on_turn_end=train_on_turn_end
        ),
        output,
    )


@timed
def archive(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write pages with ``page_id``, ``url`` and ``html`` columns as WARC files."""
    return write_archives(spark.read.parquet(source), output)


@timed
def salvage(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read WARC files into ``output/records`` and write their corrupt byte ranges to ``output/gaps``."""
    records_df, gaps_df = read_archives(spark, source)
    _write_and_reload(gaps_df, f"{output}/gaps")
    return _write_and_reload(resolve_revisits(records_df), f"{output}/records")


JOBS: dict[str, cli.Job] = {
    "exact-dedup": find_copies,
    "near-dedup": find_near_copies,
    "licenses": find_licenses,
    "contamination": find_contamination,
    "toxicity": rate_toxicity,
    "quality": rate_quality,
    "mix": mix,
    "shard": shard,
    "format-chats": format_chats,
    "archive": archive,
    "salvage": salvage,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Exits with a non-zero status on failure."""
    cli.run(
        cli.build_parser(
            JOBS, "tallystream.llm", "Prepare a text corpus for training."
        ).parse_args(argv)
    )


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)
