"""Jobs that generate, validate, convert and compute features for transaction datasets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallystream.functions.clock import from_epoch_nanos
from tallystream.jobs.timing import timed
from tallystream.plans import quality
from tallystream.plans.features import TIME, add_features
from tallystream.plans.summaries import category_summary
from tallystream.schemas import TRANSACTIONS_SCHEMA
from tallystream.session import fork_session, run_concurrently
from tallystream.sources import synthetic
from tallystream.sources.folders import require_no_path_overlap
from tallystream.sources.tables import DEFAULT_CHUNK_SIZE, read_table, overwrite_table


@timed
def build_features(
    spark: SparkSession, source: str, output: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Write the category summary and per-user features for a transaction dataset.

    ``output/features`` is globally sorted by user, time and then ``tie_breakers``, and ``output/summary``
    by category. The order is deterministic if the tie-breakers uniquely identify each row. A rerun
    overwrites both tables. The four required columns may have any compatible types, and extra
    columns pass through. Returns the features.
    """
    for table in ("summary", "features"):
        require_no_path_overlap(spark, f"{output}/{table}", source)
    transactions = read_table(spark, source, TRANSACTIONS_SCHEMA, any_type=True)
    sort_options = {"sort_output": True, "tie_breakers": tie_breakers}
    _, features = run_concurrently(
        spark,
        lambda: overwrite_table(category_summary(transactions), f"{output}/summary"),
        lambda: overwrite_table(
            add_features(transactions, **sort_options), f"{output}/features"
        ),
    )
    return features


@timed
def build_summary(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the transaction count and volume per category, sorted, to ``output/summary``."""
    require_no_path_overlap(spark, f"{output}/summary", source)
    transactions = read_table(spark, source, TRANSACTIONS_SCHEMA, any_type=True)
    return overwrite_table(category_summary(transactions), f"{output}/summary")


@timed
def validate(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split transactions into ``output/clean`` and ``output/quarantine``, and count failures per rule.

    Quarantined rows include a ``broken_rules`` column. The counts are written to ``output/report`` and returned.
    """
    require_no_path_overlap(spark, output, source)
    transactions = read_table(spark, source, TRANSACTIONS_SCHEMA)
    invalid_df = transactions.filter(quality.violates_any_rule()).withColumn(
        "broken_rules", quality.broken_rules()
    )
    *_, report = run_concurrently(
        spark,
        lambda: overwrite_table(
            transactions.filter(~quality.violates_any_rule()), f"{output}/clean"
        ),
        lambda: overwrite_table(invalid_df, f"{output}/quarantine"),
        lambda: overwrite_table(
            quality.build_rule_report(transactions), f"{output}/report"
        ),
    )
    return report


@timed
def generate_transactions(
    spark: SparkSession,
    output: str,
    rows: int = 10_000_000,
    seed: int = synthetic.DEFAULT_SEED,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Write deterministic synthetic transactions with at most ``chunk_size`` rows per file.

    Returns the generated rows with an additional ``row_no`` column that is not written.
    """
    transactions = synthetic.transactions(spark, rows, seed, chunk_size)
    overwrite_table(transactions.drop("row_no"), output, chunk_size)
    return transactions


@timed
def rechunk(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Compact several transaction datasets into one with at most ``chunk_size`` rows per file.

    Spark combines small files into one partition on read, so no shuffle is needed. Returns the written
    rows, each with its output ``file_name``.
    """
    require_no_path_overlap(spark, output, *sources)
    tables = (
        read_table(spark, source, TRANSACTIONS_SCHEMA).select(
            *TRANSACTIONS_SCHEMA.names
        )
        for source in sources
    )
    output_df = overwrite_table(reduce(DataFrame.union, tables), output, chunk_size)
    return output_df.select("*", "_metadata.file_name")


@timed
def convert_nanos(
    spark: SparkSession, source: str, output: str, column: str = "event_nanos"
) -> DataFrame:
    """Convert an export with nanosecond timestamps to the transaction schema, rounding down to microseconds.

    ``column`` holds epoch nanoseconds, either as an integer or as a Parquet nanosecond timestamp,
    which Spark cannot read by default.
    """
    require_no_path_overlap(spark, output, source)
    read_session = fork_session(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"})
    source_schema = StructType(
        [field for field in TRANSACTIONS_SCHEMA if field.name != TIME]
    ).add(column, LongType())
    converted = read_table(read_session, source, source_schema).withColumn(
        TIME, from_epoch_nanos(F.col(column))
    )
    overwrite_table(converted.select(*TRANSACTIONS_SCHEMA.names), output)
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(output)
