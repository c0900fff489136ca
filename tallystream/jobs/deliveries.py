"""Jobs that incrementally update a table from numbered deliveries of transactions.

Each job initializes its table from the history, then applies the deliveries one ``batch_no`` at a time.
Committed batches are skipped, so jobs are idempotent and can be rerun after a crash or when new deliveries arrive.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.jobs.feature_table import FeatureTable
from tallystream.jobs.timing import timed
from tallystream.plans import summaries
from tallystream.plans.features import (
    AMOUNT,
    CATEGORY,
    TIME,
    USER,
    transaction_totals_columns,
    feature_columns,
)
from tallystream.schemas import DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA
from tallystream.sources.commits import UpsertTable
from tallystream.sources.tables import read_table


@timed
def refresh_features(
    spark: SparkSession, history: str, deliveries: str, output: str
) -> DataFrame:
    """Merge deliveries into the feature table, recomputing the means affected by late-arriving rows."""
    table = FeatureTable(spark, output)
    table.merge(dict(_batches(spark, history, deliveries)))
    return table.read()


@timed
def refresh_daily_summary(
    spark: SparkSession, history: str, deliveries: str, output: str
) -> DataFrame:
    """Upsert deliveries into the daily category summary. Late-arriving rows count toward their event date."""
    table = UpsertTable(spark, output, ["event_date", CATEGORY])
    merge_exprs = [
        *summaries.merged_totals(),
        F.max("last_batch_no").alias("last_batch_no"),
    ]
    for label, batch in _batches(spark, history, deliveries):
        updates = batch.groupBy(summaries.event_date(), CATEGORY).agg(
            *summaries.totals(), F.max("batch_no").alias("last_batch_no")
        )
        table.upsert(label, updates, merge_exprs)
    return table.read()


@timed
def refresh_user_snapshot(
    spark: SparkSession, history: str, deliveries: str, output: str
) -> DataFrame:
    """Upsert deliveries into the serving table of each user's latest features.

    The latest row is chosen by timestamp, with ties broken by the highest amount, so a late-arriving row
    never overwrites a newer one and the result is independent of delivery order.
    """
    table = UpsertTable(spark, output, [USER])
    latest = F.max(F.struct("last_timestamp", "last_amount"))
    agg_cols = {
        "transaction_count": F.sum("transaction_count"),
        "last_timestamp": latest["last_timestamp"],
        "last_amount": latest["last_amount"],
        **feature_columns(
            latest["last_amount"],
            F.try_divide(F.sum("amount_sum"), F.sum("amount_count")),
        ),
        "amount_count": F.sum("amount_count"),
        "amount_sum": F.sum("amount_sum"),
    }
    merge_exprs = [expr.alias(name) for name, expr in agg_cols.items()]
    row_cols = {
        "transaction_count": F.lit(1),
        "last_timestamp": F.col(TIME),
        "last_amount": F.col(AMOUNT),
        **transaction_totals_columns(),
    }
    for label, batch in _batches(spark, history, deliveries):
        updates = (
            batch.filter(F.col(USER).isNotNull())
            .withColumns(row_cols)
            .groupBy(USER)
            .agg(*merge_exprs)
        )
        table.upsert(label, updates, merge_exprs)
    return table.read().drop("amount_count", "amount_sum")


def _batches(
    spark: SparkSession, history: str, deliveries: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, batch)`` pairs: first the history, with a null ``batch_no``, then each delivery in order."""
    history_df = read_table(spark, history, TRANSACTIONS_SCHEMA).withColumn(
        "batch_no", F.lit(None).cast("int")
    )
    deliveries_df = read_table(spark, deliveries, DELIVERIES_SCHEMA).select(
        *DELIVERIES_SCHEMA.names
    )
    batch_numbers = [
        row.batch_no for row in deliveries_df.select("batch_no").distinct().collect()
    ]
    if None in batch_numbers:
        raise ValueError(f"{deliveries}: every delivered row needs a batch_no")
    yield "history", history_df.select(*DELIVERIES_SCHEMA.names)
    for batch_no in sorted(batch_numbers):
        yield f"delivery-{batch_no}", deliveries_df.filter(
            F.col("batch_no") == batch_no
        )
