"""Streaming jobs that incrementally update features and the category summary as transaction files arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.jobs.timing import timed
from tallystream.operators.reuse import cached
from tallystream.plans import summaries
from tallystream.plans.features import (
    CATEGORY,
    TIME,
    USER,
    add_incremental_features,
    user_totals,
)
from tallystream.schemas import DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA
from tallystream.sources.commits import UpsertTable
from tallystream.sources.feeds import Feed
from tallystream.sources.tables import read_table
from tallystream.streaming.job import StreamJob, RunUntil, batch_label


@timed
def serve_features(
    spark: SparkSession,
    source: Feed,
    history: str,
    output: str,
    until: RunUntil = RunUntil.CAUGHT_UP,
) -> DataFrame:
    """Append each delivered transaction to ``output/features`` with its point-in-time features.

    A row's mean covers the history, earlier deliveries, and its own delivery up to its timestamp; it is
    never recomputed. Deliveries must arrive atomically (move each in as a directory) and in ``batch_no``
    order. A micro-batch may contain several deliveries. The state is a count and a sum per user.
    """
    if source.files_per_batch is not None:
        raise ValueError("a limit on files per batch could split a delivery")
    job = StreamJob(spark, output)
    features_table = job.batch_table("features")
    totals_table = UpsertTable(spark, job.path("user_totals"), [USER])
    totals_table.put(
        "history", user_totals(read_table(spark, history, TRANSACTIONS_SCHEMA))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in totals_table:
            return
        with cached(batch_df.select(USER).distinct()) as users_df, cached(
            totals_table.read_keys(users_df)
        ) as prior_totals_df:
            features_table.append(
                batch_label(batch_id),
                add_incremental_features(batch_df, prior_totals_df, ["batch_no", TIME]),
            )
            totals_table.put(
                batch_label(batch_id), user_totals(batch_df, prior_totals_df)
            )

    job.each_batch(
        "features",
        replace(source, bytes_per_core=None).rows(job.spark, DELIVERIES_SCHEMA),
        process_batch,
    )
    job.run(until)
    return features_table.read()


@timed
def live_category_summary(
    spark: SparkSession, source: Feed, output: str, until: RunUntil = RunUntil.CAUGHT_UP
) -> DataFrame:
    """Publish the category summary of all files ingested so far to ``output/summary`` after every batch."""
    job = StreamJob(spark, output)
    summary_df = (
        source.rows(job.spark, TRANSACTIONS_SCHEMA)
        .groupBy(CATEGORY)
        .agg(*summaries.totals(), F.max(TIME).alias("latest_event"))
    )
    read_summary = job.commit("summary", summary_df, "complete")
    job.run(until)
    return read_summary()
