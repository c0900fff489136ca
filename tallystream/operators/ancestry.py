"""Root lookup in a parent-child hierarchy by pointer jumping, using O(log depth) joins."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize


def with_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add ``root``, the first ancestor with no parent in ``df``, and ``depth``, the number of edges to it.

    ``node_col`` must be unique and non-null. Both new columns are null for a row that is in a cycle or
    leads into one. Each iteration replaces a row's pointer with its ancestor's, doubling the distance covered.
    Depths are contiguous, so once an iteration resolves no new rows, only cycles remain.
    """
    parent_keys = df.select(
        F.col(node_col).alias(parent_col), F.lit(True).alias("_has_parent")
    )
    is_root = F.col("_has_parent").isNull()
    initial_links = {
        "root": F.when(is_root, F.col(node_col)).otherwise(F.col(parent_col)),
        "depth": (~is_root).cast("long"),
        "_done": is_root,
    }
    links, unresolved = _materialize_links(
        lookup_join(df, parent_keys, [parent_col])
        .withColumns(initial_links)
        .drop("_has_parent")
    )
    prev_unresolved = None
    while unresolved not in (0, prev_unresolved):
        prev_unresolved = unresolved
        links, unresolved = _materialize_links(_jump_pointers(links, node_col))
    resolved_cols = {
        name: F.when(F.col("_done"), F.col(name)) for name in ("root", "depth")
    }
    return links.withColumns(resolved_cols).drop("_done")


def _jump_pointers(links: DataFrame, node_col: str) -> DataFrame:
    ancestors = links.select(
        F.col(node_col).alias("root"),
        F.struct("root", "depth", "_done").alias("_above"),
    )
    ancestor = F.col("_above")
    updated_links = lookup_join(
        links.filter("NOT _done"), ancestors, ["root"], "inner"
    ).withColumns(
        {
            "root": ancestor["root"],
            "depth": F.col("depth") + ancestor["depth"],
            "_done": ancestor["_done"],
        }
    )
    return links.filter("_done").unionByName(updated_links.drop("_above"))


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the links and, in the same pass, count the rows not yet resolved to a root."""
    observation = Observation()
    materialized = materialize(
        links.observe(observation, F.count_if(~F.col("_done")).alias("waiting")),
        "ancestry",
    )
    return materialized, observation.get["waiting"]
