"""Deterministic synthetic transactions and events for load tests and demos."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import draws
from tallystream.functions.clock import MICROS_PER_SECOND, add_micros, from_instant
from tallystream.plans.pacing import DEFAULT_RATE, with_planned_offset
from tallystream.schemas import EVENT_TYPES
from tallystream.session import get_shuffle_partitions
from tallystream.sources.tables import DEFAULT_CHUNK_SIZE

DEFAULT_SEED = 42

# Base timestamp for generated data, and the ID range, amount range and burst probability of generated events.
CLOCK_START = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
EVENT_ID_RANGE = (10_000, 99_999)
EVENT_AMOUNT_RANGE = (5.0, 500.0)
BURST_PROBABILITY = 0.1

_EVENTS_PER_RUN = 10_000


@dataclass(frozen=True)
class TransactionProfile:
    """Distribution parameters for generated transactions. ``profiling.fit_generator`` fits them to real data."""

    user_ids: tuple[int, int] = (1_000, 9_998)
    mean_amount: float = 50.0
    category_weights: Mapping[str, float] = field(
        default_factory=lambda: {"A": 0.1, "B": 0.2, "C": 0.5, "D": 0.2}
    )


def transactions(
    spark: SparkSession,
    rows: int,
    seed: int = DEFAULT_SEED,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    profile: TransactionProfile = TransactionProfile(),
) -> DataFrame:
    """Generate transactions numbered by ``row_no``. Timestamps are one second apart and reset in each chunk."""
    if rows < 0 or chunk_size < 1:
        raise ValueError(
            f"need rows >= 0 and chunk_size >= 1, got {rows} and {chunk_size}"
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / max(chunk_size, DEFAULT_CHUNK_SIZE)),
    )

    def sample(name: str) -> Column:
        return draws.uniform_random(seed, name, "id")

    amount = draws.round_amount(
        draws.exponential_amount(sample("amount"), profile.mean_amount)
    )
    return spark.range(0, rows, 1, num_partitions).select(
        F.col("id").alias("row_no"),
        draws.uniform_int(sample("user"), *profile.user_ids).alias("user_id"),
        amount.alias("transaction_amount"),
        add_micros(
            F.expr(CLOCK_START), F.col("id") % chunk_size * MICROS_PER_SECOND
        ).alias("event_timestamp"),
        draws.weighted_choice(sample("category"), profile.category_weights).alias(
            "category_code"
        ),
    )


def events(
    feeds_df: DataFrame, rate: int = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``event_count`` events for each ``connection_id`` in ``feeds_df``, paced at ``rate`` with bursts."""
    key_cols = ("connection_id", "event_no")
    in_burst = draws.uniform_random(seed, "burst", *key_cols) < BURST_PROBABILITY
    paced_df = with_planned_offset(
        _explode_event_numbers(feeds_df), ["event_no"], in_burst, F.lit(rate)
    )
    offset_us = F.rint(F.col("planned_offset_s") * MICROS_PER_SECOND).cast("long")
    return paced_df.select(
        *key_cols,
        *_build_event_columns(
            add_micros(F.expr(CLOCK_START), offset_us), seed, *key_cols
        ),
    )


def generate_event_stream(
    spark: SparkSession, rate: int = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an unbounded stream of ``rate`` events per second with wall-clock timestamps."""
    if rate < 1:
        raise ValueError(f"rate must be positive, got {rate}")
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return rate_df.select(
        *_build_event_columns(from_instant(F.col("timestamp")), seed, "value")
    )


def _build_event_columns(event_time: Column, seed: int, *key_cols: str) -> list[Column]:
    def sample(name: str) -> Column:
        return draws.uniform_random(seed, name, *key_cols)

    return [
        draws.uniform_int(sample("id"), *EVENT_ID_RANGE).alias("event_id"),
        event_time.alias("event_time"),
        draws.round_amount(
            draws.uniform_amount(sample("amount"), *EVENT_AMOUNT_RANGE)
        ).alias("amount"),
        draws.uniform_choice(sample("type"), EVENT_TYPES).alias("event_type"),
    ]


def _explode_event_numbers(feeds_df: DataFrame) -> DataFrame:
    """Explode each feed into ``event_count`` numbered rows, in stages so that large feeds are spread across tasks."""

    def expand(df: DataFrame, span: Column | int, step: int) -> DataFrame:
        last_event_no = F.least(F.col("event_no") + span, F.col("event_count")) - 1
        return df.withColumn(
            "event_no", F.explode(F.sequence("event_no", last_event_no, F.lit(step)))
        )

    starts_df = feeds_df.filter("event_count > 0").withColumn(
        "event_no", F.lit(0).cast("long")
    )
    chunks_df = expand(
        expand(starts_df, F.col("event_count"), _EVENTS_PER_RUN**2),
        _EVENTS_PER_RUN**2,
        _EVENTS_PER_RUN,
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(feeds_df.sparkSession), "connection_id", "event_no"
    )
    return expand(repartitioned_df, _EVENTS_PER_RUN, 1).select(
        "connection_id", "event_no"
    )
