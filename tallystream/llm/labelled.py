"""Holdout splitting and sampling of labelled data for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import quoted_col


def is_held_out(key: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a row is in the evaluation fold, one of ``num_folds``. Null keys are never held out."""
    return (
        F.crc32(quoted_col(key).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def sample_labelled_rows(
    df: DataFrame,
    value_col: str,
    labels_df: DataFrame,
    key: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``id``, ``value_col``, ``label`` and ``draw``, the ID hash used for sampling.

    ``df`` must have ``id`` and ``value_col``. Null IDs, labels other than 0 and 1, and IDs with conflicting labels are
    dropped. Duplicate IDs keep their minimum value. The sample is independent of partitioning.
    """
    if max_rows < 1:
        raise ValueError(f"the sample needs at least one row, got {max_rows}")
    valid_labels_df = labels_df.select(
        quoted_col(key).alias("id"), quoted_col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_df = consistent_labels_df.join(df.select("id").distinct(), "id").withColumn(
        "draw", F.xxhash64("id")
    )
    sampled_df = matched_df.orderBy("draw", "id").limit(max_rows)
    return (
        df.join(F.broadcast(sampled_df), "id")
        .groupBy("id", "label", "draw")
        .agg(F.min(value_col).alias(value_col))
    )
