"""Streaming aggregations over received events: sessions, throughput, volumes and approximate percentiles.

Events should land in arrival order; late events are written to ``output/late_rows``. Each aggregate
keeps a fixed-size state row, and tasks partially aggregate before the shuffle, so a hot connection or
window causes no skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.clock import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    aligned_window_start,
)
from tallystream.functions.values import amount_for_event_type, purchase_amount
from tallystream.jobs.timing import timed
from tallystream.operators.reuse import cached
from tallystream.operators.running import SUM, RunningAggregate, with_running_aggregates
from tallystream.plans.connections import connection_targets
from tallystream.plans.metrics import PERCENTILES, WINDOW_SECONDS, measure
from tallystream.schemas import (
    CONNECTIONS_SCHEMA,
    LOAD_LEVELS_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
)
from tallystream.sources.commits import UpsertTable
from tallystream.sources.feeds import Feed
from tallystream.sources.tables import read_table
from tallystream.streaming.job import StreamJob, RunUntil, batch_label
from tallystream.streaming.watermark import (
    WATERMARK_COLUMN,
    WatermarkedInput,
    build_watermark_window,
    get_window_bound,
)

# Merges sessions within each partition before the shuffle by connection.
_MERGE_LOCAL_SESSIONS_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@timed
def activity_sessions(
    spark: SparkSession,
    source: Feed,
    output: str,
    gap_seconds: int = 5,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append each connection's sessions to ``output/sessions``. A gap longer than ``gap_seconds`` ends a session."""
    job = StreamJob(spark, output)
    job.spark.conf.set(_MERGE_LOCAL_SESSIONS_KEY, True)
    # Delay the watermark by one second, since an event exactly gap_seconds later still extends the session.
    sessions_df = (
        job.on_clock(
            source,
            WatermarkedInput(
                RECEIVED_EVENTS_SCHEMA, "arrival_time", gap_seconds=gap_seconds
            ),
            1,
            closable=True,
        )
        .groupBy(
            "connection_id",
            F.session_window(WATERMARK_COLUMN, f"{gap_seconds} seconds"),
        )
        .agg(
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.count("*").alias("event_count"),
            F.sum(purchase_amount()).alias("total_purchase_volume"),
        )
    )
    read_output = job.append("sessions", sessions_df.drop("session_window"))
    job.run(until)
    return read_output()


@timed
def throughput_against_target(
    spark: SparkSession,
    source: Feed,
    connections: str,
    load_levels: str,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append actual versus target throughput per connection and window to ``output/throughput``."""
    job = StreamJob(spark, output)
    targets_df = connection_targets(
        read_table(job.spark, connections, CONNECTIONS_SCHEMA),
        read_table(job.spark, load_levels, LOAD_LEVELS_SCHEMA),
    )
    windows_df = (
        job.on_clock(source, _build_arrival_time_input(window_seconds))
        .withColumn(
            "second", F.pmod(F.unix_seconds(WATERMARK_COLUMN), F.lit(window_seconds))
        )
        .groupBy("connection_id", build_watermark_window(window_seconds))
        .agg(
            (F.count("*") / window_seconds).alias("throughput"),
            F.array(
                *(
                    F.count_if(F.col("second") == second)
                    for second in range(window_seconds)
                )
            ).alias("per_second"),
        )
    )
    throughput_df = windows_df.join(targets_df, "connection_id", "left").select(
        "connection_id",
        get_window_bound("start"),
        "throughput",
        F.array_max("per_second").alias("peak_second_count"),
        "target_rate",
        F.when(
            F.col("target_rate") > 0, F.col("throughput") / F.col("target_rate")
        ).alias("attainment"),
    )
    read_output = job.append("throughput", throughput_df)
    job.run(until)
    return read_output()


@timed
def running_volumes(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append purchase and refund volumes per connection and window, with running totals, to ``output/volumes``."""
    job = StreamJob(spark, output)
    volumes_table = job.batch_table("volumes")
    totals_table = UpsertTable(spark, job.path("totals"), ["connection_id"])
    volumes = {
        "running_purchases": "purchase_volume",
        "running_refunds": "refund_volume",
    }
    running_aggs = {
        name: RunningAggregate(SUM, F.zeroifnull(volume))
        for name, volume in volumes.items()
    }
    sums = [F.sum(volume).alias(volume) for volume in volumes.values()]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as finalized_df, cached(
            finalized_df.groupBy("connection_id").agg(*sums)
        ) as deltas_df:
            # count() consumes the entire micro-batch, which Spark requires in order to update its state.
            if (not deltas_df.count() and totals_table.exists()) or batch_label(
                batch_id
            ) in totals_table:
                return
            # Prior totals get a null window_start, so they sort first and seed the running sums.
            prior_df = (
                totals_table.read_keys(deltas_df)
                if totals_table.exists()
                else deltas_df.limit(0)
            )
            combined_df = finalized_df.unionByName(prior_df, allowMissingColumns=True)
            running_df = with_running_aggregates(
                combined_df, ["connection_id"], ["window_start"], running_aggs
            )
            volumes_table.append(
                batch_label(batch_id), running_df.filter("window_start IS NOT NULL")
            )
            totals_table.put(
                batch_label(batch_id),
                deltas_df.unionByName(prior_df).groupBy("connection_id").agg(*sums),
            )

    windows_df = (
        job.on_clock(source, _build_arrival_time_input(window_seconds), closable=True)
        .groupBy("connection_id", build_watermark_window(window_seconds))
        .agg(
            F.sum("purchase").alias("purchase_volume"),
            F.sum(amount_for_event_type("refund")).alias("refund_volume"),
        )
    )
    job.each_batch(
        "volumes",
        windows_df.select(
            "connection_id", get_window_bound("start"), *volumes.values()
        ),
        write_batch,
    )
    job.run(until)
    return volumes_table.read()


@timed
def corrected_totals(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = 10,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Upsert totals per event-time window and event type into ``output/totals``, including late events.

    Late events are never dropped: all state lives in the output table, so no in-memory state is needed.
    """
    job = StreamJob(spark, output)
    key_cols = ["window_start", "event_type"]
    totals_table = UpsertTable(spark, job.path("totals"), key_cols)
    metrics = {
        "event_count": F.lit(1),
        "total_amount": F.col("amount"),
        "late_count": (F.col("latency_us") > lateness_seconds * MICROS_PER_SECOND).cast(
            "int"
        ),
    }
    aggs = [
        *(F.sum(name).alias(name) for name in metrics),
        F.max("last_arrival").alias("last_arrival"),
    ]
    event_metrics_df = measure(source.rows(job.spark, RECEIVED_EVENTS_SCHEMA)).select(
        aligned_window_start("event_time", window_seconds).alias("window_start"),
        "event_type",
        *(value.alias(name) for name, value in metrics.items()),
        F.col("arrival_time").alias("last_arrival"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(
            batch_label(batch_id), batch_df.groupBy(*key_cols).agg(*aggs), aggs
        )

    job.each_batch("totals", event_metrics_df, upsert_batch)
    job.run(until)
    return totals_table.read()


@timed
def estimated_percentiles(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = 60,
    accuracy: int = 2_000,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append approximate latency percentiles per window to ``output/percentiles``.

    Each window's state is a single quantile sketch with a relative rank error of at most 1 / ``accuracy``.
    """
    job = StreamJob(spark, output)
    approx_percentiles = F.percentile_approx(
        "latency_us", list(PERCENTILES.values()), accuracy
    )
    windows_df = (
        job.on_clock(source, _build_arrival_time_input(window_seconds))
        .groupBy(build_watermark_window(window_seconds))
        .agg(F.count("*").alias("event_count"), approx_percentiles.alias("estimates"))
    )
    percentiles_ms = (
        (F.col("estimates")[i] / MICROS_PER_MILLI).alias(name)
        for i, name in enumerate(PERCENTILES)
    )
    read_output = job.append(
        "percentiles",
        windows_df.select(get_window_bound("start"), "event_count", *percentiles_ms),
    )
    job.run(until)
    return read_output()


def _build_arrival_time_input(window_seconds: int) -> WatermarkedInput:
    return WatermarkedInput(
        RECEIVED_EVENTS_SCHEMA, "arrival_time", measure, window_seconds
    )
