"""Mix sources to target weights by upsampling and downsampling their documents.

Tokens are summed per source, and each source's share of the token budget determines its sampling rate. Each document
is emitted ``floor(rate)`` times, plus once more if a hash of its key falls below the rate's fractional part.
Documents are never shuffled unless the measured size of the sources table is too large to broadcast. Sampling is
deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import quoted_col, text_or_empty, row_as_struct
from tallystream.llm.words import NON_WHITESPACE_PATTERN
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.operators.running import (
    COUNT,
    RunningAggregate,
    with_running_aggregates,
)

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size`` with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(NON_WHITESPACE_PATTERN)).cast(
        "long"
    )


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, using ``default_weight`` for unlisted sources."""
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*weight_exprs, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.col("source").isNull())
        ranked_df = with_running_aggregates(
            flagged_df,
            [],
            ["unnamed", "source"],
            {"rank": RunningAggregate(COUNT, F.lit(1))},
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked_df.withColumn("weight", weight).drop("unnamed", "rank")

    return assign_weights


def compute_sampling_rates(
    docs_df: DataFrame,
    weighting: Weighting,
    *,
    source: str = "source",
    size: Column | None = None,
    budget: float = 1.0,
    max_rate: float = 2.0,
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight``, ``target`` token count and sampling ``rate`` for each source.

    ``budget`` times the total token count is allocated by weight. Each target is capped at ``max_rate`` times its
    source's size, and the excess is redistributed to the other sources by weight. ``size`` defaults to ``word_count()``.

    Null is treated as a separate source, and a null size as 0. A source with zero tokens or zero weight gets rate 0.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError(
            f"need a budget from 0 up and a positive max_rate, got {budget} and {max_rate}"
        )
    token_count = F.zeroifnull(F.sum(word_count() if size is None else size)).alias(
        "source_size"
    )
    sizes_df = materialize(
        docs_df.groupBy(quoted_col(source).alias("source")).agg(token_count),
        "source-sizes",
    )
    sources_df = materialize(weighting(sizes_df), "source-weights")
    uncapped_target = F.col("weight") * _solve_tokens_per_weight(
        sources_df, budget, max_rate
    )
    target = F.least(uncapped_target, F.col("source_size") * float(max_rate))
    return sources_df.withColumn("target", target).withColumn(
        "rate", F.zeroifnull(F.try_divide("target", "source_size"))
    )


def resample_documents(
    docs_df: DataFrame,
    rates_df: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample each row at its source's ``rate``, adding a zero-based ``copy_no``.

    Rows with equal keys, including null, get the same random value. Sources missing from ``rates_df`` are dropped.
    Texts are not truncated, and an existing ``copy_no`` column is replaced. Empty input returns no rows.
    """
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"mix:{seed}"), quoted_col(key)), 11)
        / 2.0**53
    )
    packed_df = docs_df.select(
        row_as_struct(docs_df, ["copy_no"]).alias("row"),
        quoted_col(source).alias("source"),
        random_value.alias("draw"),
    )
    joined_df = lookup_join(
        packed_df, rates_df.select("source", "rate"), ["source"], "inner"
    )
    num_copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("long")
    exploded_df = joined_df.select(
        "row",
        F.posexplode(F.array_repeat(F.lit(0), num_copies.cast("int"))).alias(
            "copy_no", "zero"
        ),
    )
    return exploded_df.select("row.*", "copy_no")


def _solve_tokens_per_weight(
    sources_df: DataFrame, budget: float, max_rate: float
) -> float:
    """Solve for tokens per unit weight by water-filling. Terminates because each iteration caps another source or stops."""
    total_tokens, min_weight = sources_df.agg(
        F.sum("source_size"), F.min(F.coalesce("weight", F.lit(-1)))
    ).first()
    if total_tokens and min_weight < 0:
        raise ValueError("every source needs a weight from 0 up")
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        capacity = F.col("source_size") * float(max_rate)
        is_capped = F.col("weight") * tokens_per_weight >= capacity
        sum_exprs = F.sum(F.when(is_capped, capacity).otherwise(0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        num_capped, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped), *sum_exprs
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (budget * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped
