"""Consumers of raw JSON lines that assign each line a wall-clock arrival time as it is parsed.

Every directory at or below the source is one connection. A directory named ``7`` or ``connection_id=7`` is connection 7,
and any other is identified by a hash of its path. Files that arrive together are parsed in parallel.

Timestamped lines are first written to ``output/lines`` with the ``event_lines`` columns, so other consumers can stream
from that directory. A batch that is retried after a crash reuses the stored timestamps instead of generating new ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.clock import (
    aligned_window_start,
    epoch_micros,
    from_epoch_micros,
)
from tallystream.jobs.timing import timed
from tallystream.operators.event_windows import assign_event_closed_windows
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import cached, materialize
from tallystream.plans import lines, metrics
from tallystream.sources.commits import BatchTable
from tallystream.sources.feeds import Feed
from tallystream.streaming.event_closed import EventClosedConsumer, write_report
from tallystream.streaming.follower import following
from tallystream.streaming.job import (
    CarryoverBuffer,
    InputAfterEndError,
    StreamJob,
    RunUntil,
    batch_label,
)
from tallystream.streaming.windows import compute_aligned_metrics

# Unlike ``current_timestamp()``, which is constant within a batch, this is evaluated per row.
_WALL_CLOCK_MICROS = (
    "unix_micros(CAST(reflect('java.time.Instant', 'now') AS timestamp_ltz))"
)
_END_OF_INPUT_LABEL = "end-of-input"
# Most connections produce small files. Spark's default 4 MB file open cost would create one task per 32 files and
# put all the large files in one task. Instead, each task parses 4 MB, and files below that size are never split.
_FILE_PARTITION_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.minPartitionNum": "1",
}


@timed
def consume_text(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = metrics.WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
    keep_events: bool = False,
) -> DataFrame:
    """Read raw JSON lines, one directory per connection, and write metrics per event-closed window to ``output/metrics``.

    A connection's first window starts when its first line is read. As windows close, their text report
    entries are written to ``output/text``. Invalid lines go to ``output/rejects``. Parsing runs concurrently with
    the windowing of earlier lines. If ``keep_events`` is set on the first run, each event is also stored with its
    window in ``output/events``, so that ``read_events_with_window_metrics`` need not recompute the assignments.
    """
    job = StreamJob(spark, output, _FILE_PARTITION_SETTINGS)
    lines_table = BatchTable(spark, job.path("lines"))
    origin_us = epoch_micros(F.col("first_line.arrival_time")).alias("origin_us")
    consumer = EventClosedConsumer(
        job,
        lambda new_connections_df: new_connections_df.select(
            "connection_id", origin_us
        ),
        window_seconds,
        True,
        keep_events,
    )

    def close_windows(batch_ids: range) -> None:
        consumer.take(
            batch_label(batch_ids[-1]),
            lines_table.read_batch(*map(batch_label, batch_ids)),
        )

    with following(job, "metrics", close_windows) as notify_batch_ready:

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _timestamp_and_store_batch(lines_table, batch_df, batch_id)
            notify_batch_ready(batch_id)

        job.each_batch("metrics", source.lines(job.spark), process_batch)
        job.run(until)
    return consumer.closed_windows()


def read_events_with_window_metrics(
    spark: SparkSession, output: str, window_seconds: int = metrics.WINDOW_SECONDS
) -> DataFrame:
    """Return each event ingested by ``consume_text`` with its window's metrics: published if closed, partial if open."""
    closed_metrics_df = BatchTable(spark, f"{output}/metrics").read()
    windowed_df = _read_windowed_events(spark, output, window_seconds)
    windowed_df = windowed_df.withColumn(
        "window_start", from_epoch_micros(F.col("start_us"))
    )

    join_keys = ["connection_id", "window_start"]
    open_metrics_df = metrics.event_closed_metrics(
        lookup_join(
            windowed_df, closed_metrics_df.select(*join_keys), join_keys, "anti"
        ),
        window_seconds,
    )
    return lookup_join(
        windowed_df,
        closed_metrics_df.unionByName(materialize(open_metrics_df, "open-windows")),
        join_keys,
    ).select(
        "connection_id",
        from_epoch_micros(F.col("arrival_us") - F.col("latency_us")).alias(
            "event_time"
        ),
        F.col("purchase").alias("purchase_amount"),
        from_epoch_micros(F.col("arrival_us")).alias("parsed_at"),
        "window_start",
        "window_end",
        *metrics.METRICS,
    )


@timed
def live_clock_metrics(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = metrics.WINDOW_SECONDS,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Read raw JSON lines and write one row per clock-aligned window, across all connections, to ``output/metrics``.

    A window closes once an event is parsed in a later window, and its text report entry is then written to
    ``output/text``. Invalid lines go to ``output/rejects``.
    """
    job = StreamJob(spark, output, _FILE_PARTITION_SETTINGS)
    lines_table = BatchTable(spark, job.path("lines"))
    open_window_buffer = CarryoverBuffer(job.path("open_window"))
    metrics_table = job.batch_table("metrics")
    rejects_table = job.batch_table("rejects")

    def publish_metrics(label: str, histogram_df: DataFrame) -> None:
        metrics_table.append(
            label, compute_aligned_metrics(histogram_df, window_seconds)
        )
        write_report(job, label, metrics_table.read_batch(label), window_seconds)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            _END_OF_INPUT_LABEL in metrics_table
            and batch_label(batch_id) not in lines_table
        ):
            raise InputAfterEndError(
                f"{source.path} has new lines, but the input was declared complete"
            )
        classified_df = _timestamp_and_store_batch(lines_table, batch_df, batch_id)
        rejects_table.append(batch_label(batch_id), lines.rejects_of(classified_df))
        window_start = aligned_window_start("arrival_time", window_seconds).alias(
            "window_start"
        )
        counts_df = metrics.latency_histogram(
            metrics.measure(classified_df.filter(lines.is_event())), window_start
        )
        carryover_df = open_window_buffer.load(spark, batch_id)
        with cached(
            counts_df if carryover_df is None else counts_df.unionByName(carryover_df)
        ) as histogram_df:
            start_us = epoch_micros(F.col("window_start"))
            latest_start_us = histogram_df.agg(F.max(start_us)).first()[0] or 0
            publish_metrics(
                batch_label(batch_id), histogram_df.filter(start_us < latest_start_us)
            )
            open_window_buffer.save(
                histogram_df.filter(start_us == latest_start_us), batch_id
            )

    job.each_batch("metrics", source.lines(job.spark), process_batch)
    job.run(until)
    if (
        until is RunUntil.END
        and (
            final_window_df := open_window_buffer.load(
                spark, job.batches_done("metrics")
            )
        )
        is not None
    ):
        publish_metrics(_END_OF_INPUT_LABEL, final_window_df)
    return metrics_table.read()


def _read_windowed_events(
    spark: SparkSession, output: str, window_seconds: int
) -> DataFrame:
    """Return every timestamped event with its window, recomputed from the lines unless the events table is up to date."""
    lines_table, events_table = (
        BatchTable(spark, f"{output}/{name}") for name in ("lines", "events")
    )
    if lines_table.latest_label in events_table:
        return events_table.read()
    classified_df = lines_table.read()
    origins_df = classified_df.groupBy("connection_id").agg(
        F.min(epoch_micros(F.col("arrival_time"))).alias("origin_us")
    )
    events_df = metrics.select_event_closed_inputs(
        metrics.measure(classified_df.filter(lines.is_event())), "line_id"
    )
    return materialize(
        assign_event_closed_windows(events_df, origins_df, "line_id", window_seconds),
        "assigned",
    )


def _timestamp_and_store_batch(
    lines_table: BatchTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Classify, timestamp and store a batch of lines unless it is already committed, and return the stored rows.

    Timestamps and line ids never fall below those of the previous batch, even if an executor's clock lags.
    """
    if batch_label(batch_id) not in lines_table:
        next_line_id = min_arrival_us = 0
        if batch_label(batch_id - 1) in lines_table:
            lower_bound_exprs = F.zeroifnull(F.max("line_id") + 1), F.zeroifnull(
                F.max(epoch_micros(F.col("arrival_time")))
            )
            previous_df = lines_table.read_batch(batch_label(batch_id - 1))
            next_line_id, min_arrival_us = (
                (lines_table.read() if previous_df.isEmpty() else previous_df)
                .agg(*lower_bound_exprs)
                .first()
            )
        parent_dir = F.regexp_replace("file", "/[^/]*+$", "")
        parsed_connection_id = F.regexp_extract(
            parent_dir, r"/(?:connection_id=)?(-?\d+)$", 1
        ).try_cast("long")
        index_in_partition = F.monotonically_increasing_id() % 2**33
        metadata_columns = {
            "line_id": next_line_id
            + index_in_partition * batch_df.rdd.getNumPartitions()
            + F.spark_partition_id(),
            "connection_id": F.coalesce(parsed_connection_id, F.xxhash64(parent_dir)),
            "arrival_time": from_epoch_micros(
                F.greatest(F.expr(_WALL_CLOCK_MICROS), F.lit(min_arrival_us))
            ),
        }
        lines_table.append(
            batch_label(batch_id),
            lines.classify_lines(batch_df).withColumns(metadata_columns).drop("file"),
        )
    return lines_table.read_batch(batch_label(batch_id))
