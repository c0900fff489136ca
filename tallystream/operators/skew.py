"""Detect skewed keys that are too large for one task and split them into slices.

A key is *hot* if its row count exceeds the *slice* size. The slice size is
``spark.tallystream.minSliceRows``, increased as needed to stay within ``MAX_SLICES`` slices. Hot keys
and their range boundaries are estimated from a bounded sample. Sampling affects only partitioning,
never aggregate results. It yields at most about ``MAX_SLICES`` keys and boundaries regardless of
input size, so they are safe to broadcast.

These functions evaluate their input eagerly (a count, then a scan of the sampled columns). Pass
a table or a cached DataFrame rather than an expensive plan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.names import helper_name
from tallystream.operators.reuse import expand_struct_once
from tallystream.session import MIN_SLICE_ROWS

MAX_SLICES = 65_536

SLICE = helper_name("slice")
SLICE_COUNT = helper_name("slices")
# SQL expressions on the slice ID: whether the key was left unsplit, whether all rows in the slice have
# the same sort key and so need no sorting, and the hot key ID shared by all slices of a key.
IS_UNSLICED = f"({SLICE} = -1)"
IS_TIE_SLICE = f"({SLICE} % 2 = 0)"
KEY_OF_SLICE = f"shiftright({SLICE}, 32)"

_SAMPLES_PER_SLICE = 32
_POSITION, _HOT_KEY, _FIRST_CUT, _CUTS, _BELOW = map(
    helper_name, ("position", "hot_key", "first_cut", "cuts", "below")
)


@dataclass(frozen=True)
class Sample:
    """A random sample of ``input_rows`` rows, in which ``per_slice`` sampled ``rows`` represent one slice."""

    rows: DataFrame
    per_slice: int
    input_fits_a_slice: bool
    input_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Sample":
        """Count the input and build a lazy sample. Cache its ``rows`` to slice the same input in several ways."""
        min_slice_rows = MIN_SLICE_ROWS.of(df.sparkSession)
        row_count = df.count()
        slice_rows = max(min_slice_rows, math.ceil(row_count / MAX_SLICES))
        per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        return cls(
            df.sample(fraction=per_slice / slice_rows, seed=0),
            per_slice,
            row_count <= min_slice_rows,
            row_count,
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their estimated ``SLICE_COUNT``, with a broadcast hint.

    Returns None if no key is hot.
    """
    sample = Sample.of(df.select(*keys))
    if sample.input_fits_a_slice:
        return None
    slice_counts = sample.rows.groupBy(*keys).agg(
        F.expr(f"count(*) div {sample.per_slice} AS {SLICE_COUNT}")
    )
    hot_keys = slice_counts.filter(f"{SLICE_COUNT} > 0").toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys, slice_counts.schema))
        if hot_keys.num_rows
        else None
    )


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample: Sample | None = None,
) -> DataFrame | None:
    """Add a ``SLICE`` ID that range-partitions each hot key by ``order_by``, or return None if no key is hot.

    Within a key, slice IDs increase in sort order and tied rows share a slice. Null and each boundary
    value get a dedicated slice, which isolates very large groups of ties. If ``keys`` is empty, the
    whole input is treated as one hot key.
    """
    sample = sample or Sample.of(df.select(*dict.fromkeys([*keys, *order_by])))
    if keys and sample.input_fits_a_slice:
        return None
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    boundaries_df = _cuts(
        sample.rows.withColumn(_POSITION, sort_key), sample.per_slice, keys
    )
    boundaries_table = boundaries_df.toArrow()
    if not boundaries_table.num_rows:
        return None

    # Store all boundaries in one constant array and give each row only its key's offset and length. A joined
    # array would be copied for every row wherever Spark can't use codegen, such as on wide tables.
    spark = df.sparkSession
    boundaries_per_key = boundaries_table[_CUTS].combine_chunks()
    counts = boundaries_per_key.value_lengths().to_numpy()
    single_row_table = pa.table(
        {
            _CUTS: pa.ListArray.from_arrays(
                [0, counts.sum()], boundaries_per_key.flatten()
            )
        }
    )
    boundaries = spark.createDataFrame(
        single_row_table, boundaries_df.select(_CUTS).schema
    ).scalar()
    ranges = {
        _HOT_KEY: np.arange(len(counts)),
        _FIRST_CUT: np.cumsum(counts) - counts,
        _CUTS: counts,
    }
    if keys:
        index = {key: boundaries_table[key] for key in keys} | {
            name: pa.array(values, pa.int32()) for name, values in ranges.items()
        }
        schema = boundaries_df.select(
            *keys, *(F.lit(0).alias(name) for name in ranges)
        ).schema
        indexed = null_safe_join(
            df,
            F.broadcast(spark.createDataFrame(pa.table(index), schema)),
            keys,
            "left",
        )
    else:
        indexed = df.withColumns(
            {name: F.lit(int(values[0])) for name, values in ranges.items()}
        )

    bucketed = _count_boundaries_below(
        indexed.withColumn(_POSITION, sort_key), boundaries, int(counts.max())
    )
    is_on_boundary = (
        (_boundary_at(boundaries, _BELOW) == F.col(_POSITION))
        .eqNullSafe(True)
        .cast("int")
    )
    slice_index = F.when(F.col(_POSITION).isNull(), 0).otherwise(
        F.expr(f"2 * {_BELOW} + 1") + is_on_boundary
    )
    slice_id = F.coalesce(
        F.expr(f"shiftleft(bigint({_HOT_KEY}), 32)") + slice_index, F.lit(-1)
    )
    # Stop Spark from tracing a join key back through the binary search, which doubles the expression at every step.
    return expand_struct_once(bucketed, F.struct(slice_id.alias(SLICE))).drop(
        _POSITION, _BELOW, *ranges
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: helper_name(f"right{i}") for i, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def broadcast_slice_summaries(summaries: DataFrame) -> DataFrame:
    """Eagerly collect a table with one row per slice and return it with a broadcast hint.

    Each boundary and each hot key adds two slices, so ``MAX_SLICES`` also bounds the size of this table.
    """
    return F.broadcast(
        summaries.sparkSession.createDataFrame(summaries.toArrow(), summaries.schema)
    )


def _cuts(sample_df: DataFrame, per_slice: int, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's boundaries: every ``per_slice``-th sampled sort key, sorted, distinct and non-null."""
    boundaries_sql = f"filter(sort_array(collect_list({_POSITION})), (cut, place) -> (place + 1) % {per_slice} = 0)"
    count_col = helper_name("sampled")
    per_key = sample_df.groupBy(*keys).agg(
        F.expr(f"array_distinct({boundaries_sql}) AS {_CUTS}"),
        F.count("*").alias(count_col),
    )
    return (per_key.filter(f"{count_col} >= {per_slice}") if keys else per_key).drop(
        count_col
    )


def _boundary_at(boundaries: Column, index_sql: str) -> Column:
    """Return the boundary at ``index_sql`` for the row's key, clamping the index to that key's last boundary."""
    return F.get(boundaries, F.expr(f"{_FIRST_CUT} + least({index_sql}, {_CUTS} - 1)"))


def _count_boundaries_below(
    df: DataFrame, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_BELOW`` by binary search over the boundaries, using one projection per step to stay in codegen."""
    df = df.withColumn(_BELOW, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        is_below = _boundary_at(boundaries, f"{_BELOW} | {(1 << bit) - 1}") < F.col(
            _POSITION
        )
        df = df.withColumn(
            _BELOW, F.col(_BELOW).bitwiseOR(F.when(is_below, 1 << bit).otherwise(0))
        )
    return df
