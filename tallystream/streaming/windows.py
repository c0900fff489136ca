"""Metrics with exact percentiles over clock-aligned windows.

The state holds a count per window and distinct latency, not a list per window. Even a single hot
window is therefore distributed across all state partitions. When the watermark closes a window, its
counts are emitted together and the percentiles are computed from them. Sliding windows partition their
state by latency bucket and task instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.clock import MICROS_PER_SECOND, from_epoch_micros, seconds
from tallystream.functions.values import arrived_within
from tallystream.jobs.timing import timed
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import cached
from tallystream.plans import lines, report
from tallystream.plans.metrics import (
    METRICS,
    PERCENTILES,
    WINDOW_SECONDS,
    latency_histogram,
    measure,
    window_metrics,
)
from tallystream.schemas import EVENT_LINES_SCHEMA, RECEIVED_EVENTS_SCHEMA
from tallystream.session import run_concurrently
from tallystream.sources.commits import BatchTable
from tallystream.sources.feeds import Feed
from tallystream.sources.tables import overwrite_lines
from tallystream.streaming.event_closed import write_report
from tallystream.streaming.job import (
    CarryoverBuffer,
    StreamJob,
    TableReader,
    RunUntil,
    batch_label,
)
from tallystream.streaming.watermark import (
    WATERMARK_COLUMN,
    WATERMARK_SHIFT_SECONDS,
    WatermarkedInput,
    build_watermark_window,
    get_window_bound,
)

# Log-scale bucket index that increases monotonically with latency. Each bucket is about 5% wide.
_LATENCY_BUCKET_SQL = "int(20 * sign(latency_us) * log1p(abs(latency_us)))"


@timed
def tumbling_metrics(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    text_report: bool = False,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Read event lines and write one row per closed arrival-time window, across all connections, to ``output/metrics``.

    Invalid lines go to ``output/rejects``. With ``text_report``, a report entry per window is written to ``output/text``.
    """

    def parse_events(raw_df: DataFrame) -> DataFrame:
        return measure(lines.classify_lines(raw_df).filter(lines.is_event()))

    job = StreamJob(spark, output)
    job.append(
        "rejects",
        lines.rejects_of(
            lines.classify_lines(source.rows(job.spark, EVENT_LINES_SCHEMA))
        ),
    )
    events_df = job.on_clock(
        source,
        WatermarkedInput(
            EVENT_LINES_SCHEMA, "arrival_time", parse_events, window_seconds
        ),
    )
    read_metrics = _write_metrics(job, events_df, window_seconds, text_report)
    job.run(until)
    return read_metrics()


@timed
def sliding_metrics(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = 30,
    slide_seconds: int = WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Compute metrics for received events over a window of ``window_seconds`` that slides every ``slide_seconds``.

    The state stores an event's latency only under its earliest-closing window. Its other windows get a
    null-latency placeholder row, which only signals when they close, and reuse the stored latency.
    They aggregate it to a count per latency bucket, and sort only the few buckets that contain a percentile rank.

    Nearly all latencies are distinct, so one state row per latency would dominate the cost. Each state row instead
    collects the latencies that one task read for one bucket, so a hot bucket has one row per task that read it.
    """
    if slide_seconds < 1 or window_seconds % slide_seconds:
        raise ValueError(
            f"slide_seconds must divide window_seconds, got {slide_seconds} and {window_seconds}"
        )
    job = StreamJob(spark, output)
    metrics_table = job.batch_table("metrics")
    latency_buffer = CarryoverBuffer(job.path("recent_latencies"))
    overlap_seconds = window_seconds - slide_seconds

    def publish_metrics(
        latencies_df: DataFrame,
        first_start: int | None,
        last_start: int | None,
        label: str,
    ) -> None:
        panes_df = latencies_df.withColumnRenamed("second", "pane")
        histogram_df = panes_df.selectExpr(
            "bucket",
            "array_min(latencies) AS latency_us",
            "size(latencies) AS events",
            "purchase",
            "pane",
        ).withColumn(
            "second",
            F.expr(
                f"explode(sequence(pane, pane + {overlap_seconds}, {slide_seconds}))"
            ),
        )
        with cached(
            _flag_percentile_buckets(
                _bucket_latencies(
                    histogram_df.filter(
                        F.col("second").between(first_start, last_start)
                    )
                )
            )
        ) as buckets_df:
            window_panes_sql = f"explode(sequence(second - {overlap_seconds}, second, {slide_seconds})) AS pane"
            percentile_buckets_df = buckets_df.filter("is_wanted").selectExpr(
                window_panes_sql, "bucket", "second"
            )
            exact_latencies_df = lookup_join(
                panes_df, percentile_buckets_df, ["pane", "bucket"], "inner"
            ).selectExpr(
                "second",
                "explode(latencies) AS latency_us",
                "1L AS events",
                "double(NULL) AS purchase",
            )
            bucket_totals_df = buckets_df.selectExpr(
                "second",
                "if(is_wanted, NULL, latency_us)",
                "if(is_wanted, 0, events)",
                "purchase",
            )
            metrics_df = window_metrics(
                exact_latencies_df.union(bucket_totals_df),
                ["second"],
                window_seconds,
                weight="events",
            )
            window_start = from_epoch_micros(F.col("second") * MICROS_PER_SECOND)
            metrics_table.append(
                label, _with_window_bounds(metrics_df, window_start, window_seconds)
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        carryover_df = latency_buffer.load(spark, batch_id)
        with cached(batch_df) as closed_df:
            first_start, last_start = closed_df.agg(
                F.min("second"), F.max("second")
            ).first()
            latencies_df = (
                closed_df
                if carryover_df is None
                else closed_df.unionByName(carryover_df)
            ).filter("bucket IS NOT NULL")
            retained_df = (
                latencies_df
                if last_start is None
                else latencies_df.filter(F.col("second") + overlap_seconds > last_start)
            )
            run_concurrently(
                spark,
                lambda: publish_metrics(
                    latencies_df, first_start, last_start, batch_label(batch_id)
                ),
                lambda: latency_buffer.save(retained_df, batch_id),
            )

    events_df = job.on_clock(
        source,
        WatermarkedInput(
            RECEIVED_EVENTS_SCHEMA, "arrival_time", measure, slide_seconds
        ),
    )
    windowed_df = events_df.withColumn(
        "window", build_watermark_window(window_seconds, slide_seconds)
    )
    is_earliest_window = (
        F.unix_seconds(WATERMARK_COLUMN)
        >= F.unix_seconds("window.start") + overlap_seconds
    )
    masked_df = windowed_df.withColumn(
        "latency_us", F.when(is_earliest_window, F.col("latency_us"))
    )
    start_seconds = (F.unix_seconds("window.start") - WATERMARK_SHIFT_SECONDS).alias(
        "second"
    )
    grouped_latencies_df = (
        masked_df.withColumns(
            {"bucket": F.expr(_LATENCY_BUCKET_SQL), "task": F.spark_partition_id()}
        )
        .groupBy("window", "bucket", "task")
        .agg(
            F.collect_list("latency_us").alias("latencies"),
            F.sum("purchase").alias("purchase"),
        )
    )
    job.each_batch(
        "metrics",
        grouped_latencies_df.select(start_seconds, "bucket", "latencies", "purchase"),
        process_batch,
    )
    job.run(until)
    return metrics_table.read()


@timed
def event_time_metrics(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = 10,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Compute metrics per event-time window for events that arrive within ``lateness_seconds`` of their event time.

    Other events go to ``output/set_aside``. One accepted event can be ``lateness_seconds`` early and the next
    equally late, so a watermark delay of twice the lateness never drops an accepted event.
    """
    job = StreamJob(spark, output)
    is_on_time = arrived_within(lateness_seconds)
    job.append(
        "set_aside", source.rows(job.spark, RECEIVED_EVENTS_SCHEMA).filter(~is_on_time)
    )
    input_spec = WatermarkedInput(
        RECEIVED_EVENTS_SCHEMA,
        "event_time",
        lambda df: measure(df.filter(is_on_time)),
        window_seconds,
    )
    events_df = job.on_clock(source, input_spec, 2 * lateness_seconds, closable=True)
    read_metrics = _write_metrics(job, events_df, window_seconds)
    job.run(until)
    return read_metrics()


@timed
def window_report(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Write a text report entry per connection and closed window to ``output/text``.

    The same entries go to ``output/metrics`` as rows.
    """

    def publish_report(histogram_df: DataFrame, label: str, table: BatchTable) -> None:
        group_keys = ["connection_id", "window_start"]
        metrics_df = window_metrics(
            histogram_df,
            group_keys,
            window_seconds,
            weight="events",
            as_type=report.TWO_DECIMALS,
        )
        with cached(report.report_lines(metrics_df, window_seconds)) as entries_df:
            overwrite_lines(
                report.report_text(entries_df, window_seconds), f"{output}/text/{label}"
            )
            table.append(label, entries_df)

    job = StreamJob(spark, output)
    events_df = job.on_clock(
        source,
        WatermarkedInput(
            RECEIVED_EVENTS_SCHEMA, "arrival_time", measure, window_seconds
        ),
    )
    read_metrics = job.on_closed(
        "metrics",
        _build_window_histograms(events_df, window_seconds, "connection_id"),
        publish_report,
    )
    job.run(until)
    return read_metrics()


def compute_aligned_metrics(histogram_df: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the metrics and window bounds for each ``window_start`` in a ``latency_histogram``."""
    metrics_df = window_metrics(
        histogram_df, ["window_start"], window_seconds, weight="events"
    )
    return _with_window_bounds(metrics_df, F.col("window_start"), window_seconds)


def _write_metrics(
    job: StreamJob, events_df: DataFrame, window_seconds: int, text_report: bool = False
) -> TableReader:
    def publish_with_report(
        histogram_df: DataFrame, label: str, table: BatchTable
    ) -> None:
        with cached(
            compute_aligned_metrics(histogram_df, window_seconds)
        ) as metrics_df:
            write_report(job, label, metrics_df, window_seconds)
            table.append(label, metrics_df)

    def publish_metrics(histogram_df: DataFrame, label: str, table: BatchTable) -> None:
        table.append(label, compute_aligned_metrics(histogram_df, window_seconds))

    return job.on_closed(
        "metrics",
        _build_window_histograms(events_df, window_seconds),
        publish_with_report if text_report else publish_metrics,
    )


def _bucket_latencies(histogram_df: DataFrame) -> DataFrame:
    """Aggregate to one row per window and bucket, using the bucket's minimum latency to represent all its events."""
    sum_exprs = (F.sum(name).alias(name) for name in ("events", "purchase"))
    return histogram_df.groupBy("second", "bucket").agg(
        F.min("latency_us").alias("latency_us"), *sum_exprs
    )


def _flag_percentile_buckets(buckets_df: DataFrame) -> DataFrame:
    """Add ``is_wanted``, flagging buckets that may contain a percentile rank of the window starting at ``second``."""
    window_spec_prefix = (
        "PARTITION BY second ORDER BY bucket RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    ranked_df = buckets_df.selectExpr(
        "*",
        f"zeroifnull(sum(events) OVER ({window_spec_prefix} 1 PRECEDING)) AS below",
        f"sum(events) OVER ({window_spec_prefix} CURRENT ROW) AS through",
        f"sum(events) OVER ({window_spec_prefix} UNBOUNDED FOLLOWING) AS size",
    )
    rank_conditions = (
        f"(size - 1) * {fraction} BETWEEN below - 1 AND through"
        for fraction in PERCENTILES.values()
    )
    return ranked_df.withColumn("is_wanted", F.expr(" OR ".join(rank_conditions)))


def _build_window_histograms(
    events_df: DataFrame, window_seconds: int, *group_keys: str
) -> DataFrame:
    histogram_df = latency_histogram(
        events_df, *group_keys, build_watermark_window(window_seconds)
    )
    return histogram_df.select("*", get_window_bound("start")).drop("window")


def _with_window_bounds(
    metrics_df: DataFrame, start: Column, window_seconds: int
) -> DataFrame:
    return metrics_df.select(
        start.alias("window_start"),
        (start + seconds(window_seconds)).alias("window_end"),
        *METRICS,
    )
