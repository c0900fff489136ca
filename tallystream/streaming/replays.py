"""Deduplication of at-least-once feeds and detection of undelivered events.

``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate within a batch, and a stream-stream join
produces the cross product of an event's duplicates. These jobs aggregate by event instead: the first occurrence
is always kept, and partial aggregation reduces the duplicates to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.clock import seconds
from tallystream.functions.values import arrived_within, purchase_amount
from tallystream.jobs.timing import timed
from tallystream.operators.lookup import salted_join
from tallystream.plans import lines
from tallystream.plans.delivery import EVENT_KEY, STREAM_ORDER
from tallystream.plans.metrics import WINDOW_SECONDS
from tallystream.schemas import (
    EVENT_LINES_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
    SENT_EVENTS_SCHEMA,
)
from tallystream.sources.commits import BatchTable
from tallystream.sources.feeds import Feed
from tallystream.streaming.event_closed import LINE_ORDER
from tallystream.streaming.job import StreamJob, RunUntil
from tallystream.streaming.watermark import (
    WATERMARK_COLUMN,
    WatermarkedInput,
    build_watermark_window,
    get_window_bound,
)

# Spark drops rows that are exactly at the watermark, so this margin is added to the watermark delay.
_MARGIN_SECONDS = 1
_BUCKET_SECONDS = 1


@timed
def drop_replays(
    spark: SparkSession,
    source: Feed,
    output: str,
    horizon_seconds: int = 600,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Deduplicate received events, appending each first occurrence to ``output/events`` as soon as it arrives.

    Rows whose event time is null, or more than ``horizon_seconds`` from their arrival time, go to
    ``output/set_aside``. This allows an event's state to be evicted after twice the horizon.
    """
    job = StreamJob(spark, output)
    is_within_horizon = arrived_within(horizon_seconds)
    job.append(
        "set_aside",
        source.rows(job.spark, RECEIVED_EVENTS_SCHEMA).filter(~is_within_horizon),
    )
    input_spec = WatermarkedInput(
        RECEIVED_EVENTS_SCHEMA, "event_time", lambda df: df.filter(is_within_horizon)
    )

    # Update mode emits every event in the batch. An event is new if it appeared in no earlier batch.
    deduplicated_df = (
        job.on_clock(source, input_spec, 2 * horizon_seconds + _MARGIN_SECONDS)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(WATERMARK_COLUMN, "event_id")
        .agg(
            F.min(
                F.struct(
                    *STREAM_ORDER, "connection_id", "event_time", "amount", "event_type"
                )
            ).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("event_id", "first.*")
    )
    read_events = job.commit(
        "events", deduplicated_df.select(*RECEIVED_EVENTS_SCHEMA.names), "update"
    )
    job.run(until)
    return read_events()


@timed
def exactly_once_totals(
    spark: SparkSession,
    source: Feed,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = 10,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Compute event counts and purchase totals per event-time window, counting each event exactly once across restarts.

    Only events that arrive within ``lateness_seconds`` of their event time are counted. The checkpoint stores
    the source offsets and the open windows, and Spark's file sink skips batches that it has already written.
    """

    def parse_on_time_events(raw_df: DataFrame) -> DataFrame:
        return lines.classify_lines(raw_df).filter(
            lines.is_event() & arrived_within(lateness_seconds)
        )

    job = StreamJob(spark, output)
    input_spec = WatermarkedInput(
        EVENT_LINES_SCHEMA, "event_time", parse_on_time_events, window_seconds
    )
    totals_df = (
        job.on_clock(source, input_spec, 2 * lateness_seconds, closable=True)
        .groupBy(build_watermark_window(window_seconds), *EVENT_KEY)
        .agg(F.min_by(purchase_amount(), F.struct(*LINE_ORDER)).alias("purchase"))
        .groupBy("window")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("purchase").alias("total_purchase_volume"),
        )
        .select(
            get_window_bound("start"),
            get_window_bound("end"),
            "event_count",
            "total_purchase_volume",
        )
    )
    read_totals = job.append("totals", totals_df)
    job.run(until)
    return read_totals()


@timed
def undelivered_alerts(
    spark: SparkSession,
    sent: Feed,
    received: Feed,
    output: str,
    deadline_seconds: int = 60,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append an alert to ``output/alerts`` for each sent event that no consumer received within ``deadline_seconds``.

    ``sent`` must arrive in event-time order and ``received`` in arrival-time order. Sends and receipts share
    one state store keyed by event time, and are evicted together once both feeds' watermarks have passed.

    Storing and evicting a state row costs far more than matching an event. Each state row therefore collects the
    events that one task read for a one-second bucket, so a hot bucket has one row per task that read it.
    """
    job = StreamJob(spark, output)
    send_columns = ["send_id", "connection_id", *EVENT_KEY, "amount", "event_type"]
    is_on_time = arrived_within(deadline_seconds)
    sent_spec = WatermarkedInput(
        SENT_EVENTS_SCHEMA,
        "event_time",
        window_seconds=_BUCKET_SECONDS,
        late_table="late_sends",
    )
    received_spec = WatermarkedInput(
        RECEIVED_EVENTS_SCHEMA,
        "event_time",
        lambda df: df.filter(is_on_time),
        _BUCKET_SECONDS,
    )
    sends_df = job.on_clock(sent, sent_spec, _MARGIN_SECONDS, closable=True).select(
        WATERMARK_COLUMN, *send_columns
    )
    # Double the delay: one on-time receipt can be a full deadline early, and the next a full deadline late.
    receipts_df = job.on_clock(
        received, received_spec, 2 * deadline_seconds + _MARGIN_SECONDS, closable=True
    )
    combined_df = sends_df.unionByName(
        receipts_df.select(WATERMARK_COLUMN, *EVENT_KEY), allowMissingColumns=True
    )
    is_send = F.col("send_id").isNotNull()
    buckets_df = (
        combined_df.withColumn("task", F.spark_partition_id())
        .groupBy(build_watermark_window(_BUCKET_SECONDS), "task")
        .agg(
            F.collect_set(F.when(is_send, F.struct(*send_columns))).alias("sends"),
            F.collect_set(F.when(~is_send, F.struct(*EVENT_KEY))).alias("receipts"),
        )
    )

    def publish_alerts(
        closed_df: DataFrame, label: str, alerts_table: BatchTable
    ) -> None:
        delivered_df = closed_df.select(F.inline("receipts"))
        undelivered_df = salted_join(
            closed_df.select(F.inline("sends")), delivered_df, EVENT_KEY, "anti"
        ).distinct()
        alerts_table.append(
            label,
            undelivered_df.withColumn(
                "deadline", F.col("event_time") + seconds(deadline_seconds)
            ),
        )

    read_alerts = job.on_closed(
        "alerts", buckets_df.select("sends", "receipts"), publish_alerts
    )
    job.run(until)
    return read_alerts()
