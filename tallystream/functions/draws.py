"""Deterministic random values.

``rand(seed)`` depends on partitioning. Here each draw is a hash of the seed, the draw's name and
the row's key columns, so the generated rows are identical across clusters and task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform_random(seed: int, name: str, *key_cols: Column | str) -> Column:
    """Return a uniform random value in [0, 1). Draws with different names or keys are independent."""
    hash_value = F.xxhash64(F.lit(seed).cast("long"), F.lit(name), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return low + F.floor(draw * (high - low + 1))


def uniform_amount(draw: Column, low: float, high: float) -> Column:
    """Scale a uniform draw to the range from ``low`` to ``high``."""
    return low + draw * (high - low)


def exponential_amount(draw: Column, mean: float) -> Column:
    """Map a uniform draw to an exponential distribution with the given mean."""
    return F.abs(F.log1p(-draw)) * mean


def round_amount(amount: Column) -> Column:
    """Round to the nearest cent (half to even), avoiding the decimal conversion in ``round``."""
    return F.rint(amount * 100) / 100


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Sample a label with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative or all zero, got {dict(weights)}"
        )
    *labels, last_label = weights
    cutoffs = accumulate(weight / total for weight in weights.values())
    return F.coalesce(
        *(F.when(draw < cutoff, label) for label, cutoff in zip(labels, cutoffs)),
        F.lit(last_label),
    )


def uniform_choice(draw: Column, labels: Sequence[str]) -> Column:
    """Sample one of the labels with equal probability."""
    return weighted_choice(draw, dict.fromkeys(labels, 1.0))
