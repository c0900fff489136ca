"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Each input partition produces one *run*: its distinct digests in sorted order, each with its minimum ID and
row count. Runs are merged in a binomial tree of radix ``fan_in``: each round merges the runs whose IDs
differ only in the last digit, until a single run remains. Each run is partitioned across all tasks by
digest, so even the root is not bottlenecked on one task, and a text with a billion duplicates contributes
at most ``fan_in`` entries to any merge.

To guard against hash collisions, entries merge only if a secondary check value, the *witness*, also matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import select_id_and_text, lower_ascii
from tallystream.operators.reuse import materialize

_CONTENT_HASH_COLUMNS = ["digest", "witness"]


def sha256(text: Column) -> Column:
    """Return the default digest, a 32-byte SHA-256 hash."""
    return F.unhex(F.sha2(text, 256))


def length_and_hash(text: Column) -> Column:
    """Return the default witness: the byte length and a second hash independent of the digest."""
    return F.struct(
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash")
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep_largest: bool = False,
    fan_in: int = 8,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    witness: Callable[[Column], Column] = length_and_hash,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``digest`` for each input row.

    Each duplicate group keeps its smallest key, or its largest with ``keep_largest`` (integer keys only). Texts are
    read once and never shuffled, unless ``witness`` returns the text itself for a byte-for-byte comparison.

    Null text is treated as empty, and long texts are not truncated. A null key is kept only if its group has no
    non-null key. Repeated rows each count towards ``group_size`` and get the same result. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    normalised_df = select_id_and_text(docs_df, key, text).withColumn(
        "text", normalise(F.col("text"))
    )
    hash_cols = [
        digest(F.col("text")).alias("digest"),
        witness(F.col("text")).alias("witness"),
    ]
    digests_df = materialize(
        normalised_df.select("id", *hash_cols, F.spark_partition_id().alias("run")),
        "digests",
    )

    duplicate_groups_df = merge_runs(digests_df, fan_in, keep_largest).filter(
        "group_size > 1"
    )
    # Join groups to runs first, then to each run's rows, so a very large group is split by run to limit skew.
    run_groups_df = (
        digests_df.select(*_CONTENT_HASH_COLUMNS, "run")
        .distinct()
        .join(duplicate_groups_df, _CONTENT_HASH_COLUMNS)
    )
    keep_id = F.coalesce("keep_id", "id")
    return digests_df.join(
        run_groups_df, [*_CONTENT_HASH_COLUMNS, "run"], "left"
    ).select(
        F.col("id").alias(key),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def merge_runs(
    digests_df: DataFrame, fan_in: int, keep_largest: bool = False
) -> DataFrame:
    """Tree-aggregate rows of ``id``, ``digest``, ``witness`` and ``run`` into one row per distinct text."""
    rank = F.bitwise_not("id") if keep_largest else F.col("id")
    # Spark computes a struct's minimum with a sort aggregate on both sides of the exchange, which sorts the runs.
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), rank.alias("rank"), "id")
    entries_df = digests_df.select(
        "run",
        *_CONTENT_HASH_COLUMNS,
        sort_key.alias("smallest"),
        F.lit(1).alias("group_size"),
    )
    max_run_id = digests_df.agg(F.max("run")).first()[0] or 1
    while max_run_id:
        parent_run = F.expr(f"run div {fan_in}").alias("run")
        entries_df = entries_df.groupBy(parent_run, *_CONTENT_HASH_COLUMNS).agg(
            F.min("smallest").alias("smallest"), F.sum("group_size").alias("group_size")
        )
        max_run_id //= fan_in
    return entries_df.select(
        *_CONTENT_HASH_COLUMNS, F.col("smallest.id").alias("keep_id"), "group_size"
    )
