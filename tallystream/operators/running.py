"""Skew-tolerant running aggregates per key.

A regular window sorts all rows of a key in a single task. Here a hot key is split into slices
along the sort order (see ``skew``). The window is evaluated per slice, then merged with the carry from
the preceding slices, which is computed in a small pre-aggregation pass. The rows are shuffled and
sorted once, as they are for the regular window that is used when no key is hot.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallystream.operators.names import helper_name
from tallystream.operators.skew import (
    IS_TIE_SLICE,
    KEY_OF_SLICE,
    SLICE,
    Sample,
    broadcast_slice_summaries,
    slice_hot_keys,
)
from tallystream.session import SORT_TASK_ROWS

Scope = Callable[[Column], Column]


class WindowFrame(Enum):
    """A row's window frame within its key. ``BEFORE`` and ``AFTER`` require a single integer order column."""

    THROUGH = "earlier rows, the row itself and those tied with it"
    BEFORE = "strictly earlier rows"
    AFTER = "strictly later rows"


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregate, which can be computed from partial results.

    ``of_values`` aggregates rows and ``of_parts`` merges partial aggregates; both pass every
    aggregate expression through the given ``Scope``, which may apply a window to it.
    ``of_two`` merges two non-null partial aggregates.
    """

    of_values: Callable[[Column, Scope], Column]
    of_parts: Callable[[Column, Scope], Column]
    of_two: Callable[[Column, Column], Column]


def _make_scoped_aggregate(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, Scope], Column]:
    return lambda value, scope: scope(aggregate(value))


def _moments_struct(count: Column, mean: Column, sum_squares: Column) -> Column:
    return F.when(
        count > 0,
        F.struct(
            count.alias("count"), mean.alias("mean"), sum_squares.alias("scatter")
        ),
    )


def _moments_from_values(value: Column, scope: Scope) -> Column:
    count = F.nullifzero(scope(F.count(value)))
    return _moments_struct(count, scope(F.avg(value)), scope(F.var_pop(value)) * count)


def _moments_from_partials(part: Column, scope: Scope) -> Column:
    # Shift by the first partial's mean to avoid catastrophic cancellation between large, nearly equal squares.
    reference_mean = F.coalesce(
        scope(F.first(part["mean"], ignorenulls=True)), part["mean"]
    )
    delta = part["mean"] - reference_mean
    count = scope(F.sum(part["count"]))
    mean_shift = scope(F.sum(part["count"] * delta)) / count
    shifted_sum_squares = scope(F.sum(part["scatter"] + part["count"] * delta * delta))
    return _moments_struct(
        count,
        reference_mean + mean_shift,
        shifted_sum_squares - count * mean_shift * mean_shift,
    )


def _merge_moments(left: Column, right: Column) -> Column:
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * right["count"] / count
    sum_squares = (
        left["scatter"] + right["scatter"] + delta * mean_shift * left["count"]
    )
    return _moments_struct(count, left["mean"] + mean_shift, sum_squares)


COUNT = Aggregator(
    _make_scoped_aggregate(F.count),
    _make_scoped_aggregate(F.sum),
    lambda left, right: left + right,
)
SUM = Aggregator(
    _make_scoped_aggregate(F.sum),
    _make_scoped_aggregate(F.sum),
    lambda left, right: left + right,
)
MIN = Aggregator(_make_scoped_aggregate(F.min), _make_scoped_aggregate(F.min), F.least)
MAX = Aggregator(
    _make_scoped_aggregate(F.max), _make_scoped_aggregate(F.max), F.greatest
)
# A struct of count, mean and scatter (sum of squared deviations from the mean); null if there are no values.
MOMENTS = Aggregator(_moments_from_values, _moments_from_partials, _merge_moments)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: the aggregator ``fold`` applied to each non-null ``value`` in the window frame ``span``."""

    fold: Aggregator
    value: Column
    span: WindowFrame = WindowFrame.THROUGH


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    sort_output: bool = False,
    tie_breakers: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``. Null keys form one group, and nulls sort first.

    With ``sort_output`` the single shuffle uses range partitioning, so the result is globally sorted by ``keys``,
    ``order_cols`` and ``tie_breakers`` without the second shuffle that an ``orderBy`` would cost. Tie-breakers
    don't affect the aggregates. Pass a ``sample`` of the same rows to avoid counting and sampling them again.
    The second shuffle is only needed for floats in the keys or nested in a tie-breaker.
    """
    sample = sample or Sample.of(rows.select(*dict.fromkeys([*keys, *order_cols])))

    def apply_windows(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        if sort_output and not _has_float_keys(df, partition_cols):
            df = _repartition_by_range(df, partition_cols, sample).sortWithinPartitions(
                *partition_cols, *order_cols, *tie_breakers
            )
        scopes = {
            frame: _make_window_scope(partition_cols, order_cols, frame)
            for frame in {agg.span for agg in aggregates.values()}
        }
        return df.withColumns(
            {
                name: agg.fold.of_values(agg.value, scopes[agg.span])
                for name, agg in aggregates.items()
            }
        )

    sliced = slice_hot_keys(rows, keys, order_cols, sample)
    if sliced is None:
        partition_cols, helper_cols = list(keys), []
        result = apply_windows(rows, partition_cols)
    else:
        # A tie slice gets its result entirely from the slice summaries, so its rows can go to any partition.
        salt_exprs = enumerate(
            [
                *(_to_sortable_key(rows, name) for name in tie_breakers),
                F.spark_partition_id(),
            ]
        )
        salts = {
            helper_name(f"salt{i}"): F.when(F.expr(IS_TIE_SLICE), value)
            for i, value in salt_exprs
        }
        partition_cols, helper_cols = [*keys, SLICE, *salts], [
            SLICE,
            *salts,
            *map(_carry_column_name, aggregates),
        ]
        result = (
            apply_windows(sliced.withColumns(salts), partition_cols)
            .join(_compute_slice_carry(sliced, aggregates), SLICE, "left")
            .withColumns(
                {
                    name: _merge_with_carry(name, agg.fold)
                    for name, agg in aggregates.items()
                }
            )
        )
    if sort_output:
        partitioned = (
            _repartition_by_range(result, partition_cols, sample)
            if _has_float_keys(result, partition_cols)
            else result
        )
        result = partitioned.sortWithinPartitions(
            *partition_cols, *order_cols, *tie_breakers
        )
    return result.drop(*helper_cols)


def _repartition_by_range(
    rows: DataFrame, partition_cols: Sequence[str], sample: Sample
) -> DataFrame:
    """Repartition by range. Beyond ``SORT_TASK_ROWS`` rows per core, add partitions rather than growing them."""
    spark = rows.sparkSession
    num_partitions = math.ceil(sample.input_rows / SORT_TASK_ROWS.of(spark))
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows.repartitionByRange(*partition_cols)
    return rows.repartitionByRange(num_partitions, *partition_cols)


def _has_float_keys(rows: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Check for float partition keys. A window over them forces a hash shuffle, which undoes any range partitioning."""
    return bool(
        re.search(
            r"\b(double|float)\b", rows.select(*partition_cols).schema.simpleString()
        )
    )


def _to_sortable_key(rows: DataFrame, name: str) -> Column:
    """Return the column, encoding floats as order-preserving integers with -0.0 equal to 0 and NaN last."""
    value = F.col(name)
    if not isinstance(rows.select(value).schema[0].dataType, (DoubleType, FloatType)):
        return value
    bits = F.reflect(
        F.lit("java.lang.Double"),
        F.lit("doubleToLongBits"),
        F.abs(value).cast("double"),
    ).cast("long")
    return F.when(value < 0, -bits).when(value >= 0, bits)


def _make_window_scope(
    partition_cols: Sequence[Column | str],
    order_cols: Sequence[str],
    frame: WindowFrame,
) -> Scope:
    direction = F.desc if frame is WindowFrame.AFTER else F.asc
    frame_end = Window.currentRow if frame is WindowFrame.THROUGH else -1
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    framed_window = window.rangeBetween(Window.unboundedPreceding, frame_end)
    return lambda expr: expr.over(framed_window)


def _compute_slice_carry(
    sliced: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each slice's carry: the aggregate of the other slices in its frame, or the full result for a tie slice."""
    partials = sliced.groupBy(SLICE).agg(
        *(
            agg.fold.of_values(agg.value, lambda expr: expr).alias(name)
            for name, agg in aggregates.items()
        )
    )
    scopes = {
        frame: _make_window_scope([F.expr(KEY_OF_SLICE)], [SLICE], frame)
        for frame in WindowFrame
    }

    def build_carry(name: str, agg: RunningAggregate) -> Column:
        frame_result = agg.fold.of_parts(F.col(name), scopes[agg.span])
        if agg.span is not WindowFrame.THROUGH:
            return frame_result
        return F.when(F.expr(IS_TIE_SLICE), frame_result).otherwise(
            agg.fold.of_parts(F.col(name), scopes[WindowFrame.BEFORE])
        )

    carry_cols = (
        build_carry(name, agg).alias(_carry_column_name(name))
        for name, agg in aggregates.items()
    )
    return broadcast_slice_summaries(partials.select(SLICE, *carry_cols))


def _merge_with_carry(name: str, aggregator: Aggregator) -> Column:
    carry = F.col(_carry_column_name(name))
    slice_result = F.col(name)
    return (
        F.when(carry.isNull(), slice_result)
        .when(F.expr(IS_TIE_SLICE) | slice_result.isNull(), carry)
        .otherwise(aggregator.of_two(carry, slice_result))
    )


def _carry_column_name(name: str) -> str:
    return helper_name(f"carried_{name}")
