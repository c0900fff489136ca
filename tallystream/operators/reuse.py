"""Helpers for reusing intermediate results without recomputing them. All tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from tallystream.operators.names import helper_name
from tallystream.session import default_setting
from tallystream.sources.folders import make_scratch_path
from tallystream.sources.tables import overwrite_table

# Lets AQE coalesce small partitions and split skewed ones before caching.
_ADAPTIVE_CACHE_CONFIG_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to a scratch table in shared storage.

    Use it in loops and for results that are read after the function that produced them has returned.
    Unlike a checkpoint, the table allows column pruning in later passes.
    """
    return overwrite_table(rows, make_scratch_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed.

    A DataFrame that the caller has already cached is not unpersisted on exit.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    with default_setting(rows.sparkSession, _ADAPTIVE_CACHE_CONFIG_KEY, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def expand_struct_once(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns that downstream filters can read without re-evaluating it.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per
    reference. It can't push a filter below the generator that produces the column.
    """
    temp_col = helper_name("fields")
    return (
        rows.withColumn(temp_col, struct_col)
        .selectExpr("*", f"inline(array({temp_col}))")
        .drop(temp_col)
    )
