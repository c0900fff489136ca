"""Exact percentiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here values are
ranked by a sort, which can spill, and a regular aggregate selects the two around each target
rank. A hot group is first split into slices by value range (see ``skew``). Per-slice counts identify
the few slices that contain a target rank; only those are shuffled and sorted. Mergeable aggregates
are computed in the same pass as the counts, so the other slices are not needed again.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.operators.names import helper_name
from tallystream.operators.running import Aggregator
from tallystream.operators.skew import (
    IS_TIE_SLICE,
    IS_UNSLICED,
    KEY_OF_SLICE,
    SLICE,
    broadcast_slice_summaries,
    null_safe_join,
    slice_hot_keys,
)

# Maps each output column name to an ``Aggregator`` and its input column.
AggregateSpecs = Mapping[str, tuple[Aggregator, Column]]

_SLICE_RANK_COLUMNS = (
    SLICE,
    "_slice_before",
    "_slice_through",
    "_key_size",
    "_needs_sort",
)


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    aggregates: Sequence[Column] | AggregateSpecs = (),
    *,
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys``; return ``aggregates`` and a percentile of ``value_col`` for each of ``fractions``.

    A percentile is interpolated linearly at rank (n - 1) * fraction of the n non-null values. It is
    an exact decimal for integer values and a double for doubles. ``weight`` names an optional column of
    frequency weights. If a group is hot, passing ``aggregates`` as ``AggregateSpecs`` saves a pass over the rows.
    """
    exact_fractions = {
        name: Decimal(str(fraction)) for name, fraction in fractions.items()
    }
    if not exact_fractions or not all(
        0 <= fraction <= 1 for fraction in exact_fractions.values()
    ):
        raise ValueError(
            f"need at least one fraction, each from 0 to 1, got {dict(fractions)}"
        )
    group_cols = [f"`{key}`" for key in keys]
    value_sql = f"`{value_col}`"
    weight_sql = f"if({value_sql} IS NULL, 0, {f'`{weight}`' if weight else 1})"
    sliced = slice_hot_keys(df, keys, [value_col])
    percentile_cols = [
        F.expr(f"{_percentile_sql(value_sql, fraction)} AS `{name}`")
        for name, fraction in exact_fractions.items()
    ]
    if isinstance(aggregates, Mapping):
        if sliced is not None:
            return _aggregate_sliced_rows(
                sliced,
                keys,
                value_sql,
                weight_sql,
                exact_fractions.values(),
                aggregates,
                percentile_cols,
            )
        aggregates = _build_aggregate_columns(aggregates)
    if sliced is None:
        ranked = _rank_rows(df, group_cols, value_sql, weight_sql)
    else:
        ranked = _rank_sliced_rows(
            sliced, group_cols, value_sql, weight_sql, exact_fractions.values()
        )
    return ranked.groupBy(*keys).agg(*aggregates, *percentile_cols)


def _rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_sql: str
) -> DataFrame:
    """Add ``_through``, the cumulative value count including this row, and ``_size``, the group's total count."""
    window_sql = f"PARTITION BY {', '.join(group_cols)} ORDER BY {order_col}"
    return df.selectExpr(
        "*",
        f"sum({weight_sql}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _through",
        f"sum({weight_sql}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _size",
    )


def _rank_sliced_rows(
    sliced: DataFrame,
    group_cols: Sequence[str],
    value_sql: str,
    weight_sql: str,
    fractions: Iterable[Decimal],
) -> DataFrame:
    """Rank like ``_rank_rows``, but give all rows of a slice that needs no sort the slice's last rank."""
    slice_counts = sliced.groupBy(SLICE).agg(F.expr(f"sum({weight_sql}) AS _values"))
    with_bounds = sliced.join(
        broadcast_slice_summaries(
            _with_slice_rank_bounds(slice_counts, fractions).select(
                *_SLICE_RANK_COLUMNS
            )
        ),
        SLICE,
    )
    sorted_rows = _to_group_ranks(
        _rank_rows(
            with_bounds.filter("_needs_sort"),
            [*group_cols, SLICE],
            value_sql,
            weight_sql,
        )
    )
    return sorted_rows.unionByName(_rank_unsorted_slices(with_bounds))


def _aggregate_sliced_rows(
    sliced: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    weight_sql: str,
    fractions: Iterable[Decimal],
    specs: AggregateSpecs,
    percentile_cols: Sequence[Column],
) -> DataFrame:
    """Compute ``specs`` and ``percentile_cols`` per group. A slice that needs no sort is represented by its minimum."""
    group_cols = [f"`{key}`" for key in keys]
    # Unsliced groups share a single row, which bounds the size of the slice table.
    hot_group_cols = (
        F.expr(f"if({IS_UNSLICED}, NULL, {group_col}) AS {group_col}")
        for group_col in group_cols
    )
    partials = sliced.groupBy(SLICE, *hot_group_cols).agg(
        F.expr(f"sum({weight_sql}) AS _values"),
        F.expr(f"min({value_sql}) AS {value_sql}"),
        *_build_aggregate_columns(specs),
    )
    largest_first = Window.partitionBy(F.expr(KEY_OF_SLICE)).orderBy(
        F.desc("_values"), SLICE
    )
    key_window = largest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        helper_name(f"total_{name}"): aggregator.of_parts(
            F.col(name), lambda expr: expr.over(key_window)
        )
        for name, (aggregator, _) in specs.items()
    }
    is_first = F.expr(f"NOT {IS_UNSLICED}") & (F.row_number().over(largest_first) == 1)
    summaries = broadcast_slice_summaries(
        _with_slice_rank_bounds(partials, fractions).withColumns(
            {**totals, "_first": is_first}
        )
    )

    sorted_rows = _to_group_ranks(
        _rank_within_slices(sliced, summaries, keys, value_sql, weight_sql)
    )
    ranked = sorted_rows.unionByName(
        _rank_unsorted_slices(
            summaries.select(*group_cols, value_sql, *_SLICE_RANK_COLUMNS)
        ),
        allowMissingColumns=True,
    )
    aggregated = ranked.groupBy(*keys).agg(
        *_build_aggregate_columns(specs), *percentile_cols
    )
    hot_group_totals = summaries.filter("_first").select(
        *group_cols, F.lit(True).alias("_is_hot"), *totals
    )
    result_cols = {
        name: F.when(F.col("_is_hot"), F.col(total)).otherwise(F.col(name))
        for name, total in zip(specs, totals)
    }
    return (
        null_safe_join(aggregated, hot_group_totals, keys, "left")
        .withColumns(result_cols)
        .drop("_is_hot", *totals)
    )


def _rank_within_slices(
    sliced: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    weight_sql: str,
) -> DataFrame:
    """Rank rows within the slices that need sorting. Slice metadata is joined on after the sort."""
    key_aliases = {key: helper_name(f"key{i}") for i, key in enumerate(keys)}
    slices_to_sort = (
        summaries.filter("_needs_sort")
        .withColumnsRenamed(key_aliases)
        .select(*_SLICE_RANK_COLUMNS, *key_aliases.values())
    )
    unsliced_keys = {key: F.when(F.expr(IS_UNSLICED), F.col(key)) for key in keys}
    rows_to_sort = sliced.join(slices_to_sort, SLICE, "semi").withColumns(unsliced_keys)
    ranked = _rank_rows(
        rows_to_sort, [SLICE, *(f"`{key}`" for key in keys)], value_sql, weight_sql
    ).join(slices_to_sort, SLICE)
    return ranked.withColumns(
        {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
    ).drop(*key_aliases.values())


def _build_aggregate_columns(specs: AggregateSpecs) -> list[Column]:
    return [
        aggregator.of_values(value, lambda expr: expr).alias(name)
        for name, (aggregator, value) in specs.items()
    ]


def _with_slice_rank_bounds(
    slice_counts: DataFrame, fractions: Iterable[Decimal]
) -> DataFrame:
    """Add each slice's rank bounds within its group (``_SLICE_RANK_COLUMNS``), derived from the ``_values`` counts."""
    contains_target_rank = " OR ".join(
        f"{_covers_lower_rank_sql('_through', fraction)} AND NOT {_covers_upper_rank_sql('(_through - _values)', fraction)}"
        for fraction in fractions
    )
    return _rank_rows(slice_counts, [KEY_OF_SLICE], SLICE, "_values").selectExpr(
        "*",
        "_through - _values AS _slice_before",
        "_through AS _slice_through",
        f"if({IS_UNSLICED}, NULL, _size) AS _key_size",
        f"{IS_UNSLICED} OR ({contains_target_rank}) AND NOT {IS_TIE_SLICE} AS _needs_sort",
    )


def _to_group_ranks(df: DataFrame) -> DataFrame:
    """Convert ranks within a slice to ranks within its group."""
    return df.withColumns(
        {
            "_through": F.expr("_slice_before + _through"),
            "_size": F.expr("coalesce(_key_size, _size)"),
        }
    )


def _rank_unsorted_slices(df: DataFrame) -> DataFrame:
    return df.filter("NOT _needs_sort").selectExpr(
        "*", "_slice_through AS _through", "_key_size AS _size"
    )


def _covers_lower_rank_sql(count_sql: str, fraction: Decimal) -> str:
    """Return SQL testing whether a group's smallest ``count_sql`` values cover the floor of the target rank."""
    numerator, denominator = fraction.as_integer_ratio()
    return f"({count_sql} * {denominator} > (_size - 1) * {numerator})"


def _covers_upper_rank_sql(count_sql: str, fraction: Decimal) -> str:
    """Return SQL testing whether a group's smallest ``count_sql`` values cover the ceiling of the target rank."""
    numerator, denominator = fraction.as_integer_ratio()
    return f"(({count_sql} - 1) * {denominator} >= (_size - 1) * {numerator})"


def _percentile_sql(value_sql: str, fraction: Decimal) -> str:
    lower = f"min({value_sql}) FILTER (WHERE {_covers_lower_rank_sql('_through', fraction)})"
    upper = f"min({value_sql}) FILTER (WHERE {_covers_upper_rank_sql('_through', fraction)})"
    interpolation_weight = f"((max(_size) - 1) * {fraction:f}BD % 1)"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {interpolation_weight})"
