"""Shared streaming job infrastructure: checkpoints under the output path, exactly-once sinks and graceful shutdown."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallystream.operators.reuse import cached
from tallystream.session import fork_session, is_local, get_shuffle_partitions
from tallystream.sources.commits import BatchTable
from tallystream.sources.feeds import Feed
from tallystream.sources.folders import Folder
from tallystream.sources.tables import create_empty_df
from tallystream.streaming.watermark import (
    WATERMARK_COLUMN,
    END_OF_TIME_SECONDS,
    WatermarkedInput,
    find_late_rows,
)

log = logging.getLogger(__name__)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CHECKPOINT_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
# On a local disk, Spark's default manager spawns a process for every rename. This one is equally atomic there.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

BatchHandler = Callable[[DataFrame, int], None]
Publisher = Callable[[DataFrame, str, BatchTable], None]
TableReader = Callable[[], DataFrame]


class RunUntil(Enum):
    """The stop condition of a job.

    ``CAUGHT_UP`` processes the available data and leaves windows open for the next run. ``END`` marks
    the input as complete: jobs that support it flush their final windows and fail on any further input.
    ``STOPPED`` reads the source continuously until the process is terminated.
    """

    CAUGHT_UP = "caught-up"
    END = "end"
    STOPPED = "stopped"


def batch_label(batch_id: int) -> str:
    """Return the commit label of a micro-batch. Spark reuses the batch id on retry."""
    return f"batch-{batch_id}"


class InputAfterEndError(RuntimeError):
    """Raised when rows arrive after a run with ``RunUntil.END`` has flushed the final windows."""


@dataclass(frozen=True)
class _Query:
    name: str
    writer: DataStreamWriter
    schema: StructType
    handler: BatchHandler | None = None


class StreamJob:
    """A group of streaming queries that share an output directory. Build streams on its ``spark`` session.

    That session applies ``defaults`` for any config keys that the caller's session has not set.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = fork_session(
            spark, _build_stream_settings(spark, output, defaults or {})
        )
        self._caller = spark
        self._output = output
        self._queries: list[_Query] = []
        self._end_marker: Folder | None = None
        self._clocked: list[WatermarkedInput | None] = []

    def path(self, name: str) -> str:
        """Return the output path of the table ``name``."""
        return f"{self._output}/{name}"

    def batch_table(self, name: str) -> BatchTable:
        """Return the output table ``name``, for a handler to commit its batches to."""
        return BatchTable(self._caller, self.path(name), merge_small=True)

    def on_clock(
        self,
        source: Feed,
        input_spec: WatermarkedInput,
        delay_seconds: int = 0,
        closable: bool = False,
    ) -> DataFrame:
        """Return the prepared ``source`` stream with a watermark on ``WATERMARK_COLUMN``. Late rows are quarantined.

        If ``closable``, ``RunUntil.END`` advances the watermark past every window using a sentinel row with
        a far-future timestamp. The sentinel's own window never closes, so it is never emitted. All watermarked
        streams must feed a single query, in the order in which they were created.
        """
        stream_df = input_spec.prepare(
            source.rows(self.spark, input_spec.schema)
        ).withColumn(WATERMARK_COLUMN, input_spec.clock())
        self._clocked.append(input_spec)
        if closable:
            self._end_marker = Folder(self.spark, self.path("end_of_input"))
            self._end_marker.create()
            sentinel_time = F.timestamp_seconds(F.lit(END_OF_TIME_SECONDS)).alias(
                WATERMARK_COLUMN
            )
            sentinel_df = self.spark.readStream.text(self._end_marker.uri).select(
                sentinel_time
            )
            stream_df = stream_df.unionByName(sentinel_df, allowMissingColumns=True)
            self._clocked.append(None)
        return stream_df.withWatermark(WATERMARK_COLUMN, f"{delay_seconds} seconds")

    def set_aside(self, name: str, label: str, late_df: DataFrame) -> int:
        """Quarantine any late rows in the table ``name`` with a logged warning, and return the row count."""
        with cached(late_df):
            if late_count := late_df.count():
                self.batch_table(name).append(label, late_df)
                log.warning(
                    "set aside %d rows that landed out of order in %s",
                    late_count,
                    self.path(name),
                )
        return late_count

    def append(self, name: str, stream_df: DataFrame) -> TableReader:
        """Append the stream to a Parquet table through Spark's file sink."""
        writer = stream_df.writeStream.format("parquet").option("path", self.path(name))
        self._queries.append(_Query(name, writer, stream_df.schema))
        return lambda: self._caller.read.schema(stream_df.schema).parquet(
            self.path(name)
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Pass every micro-batch to ``handler``, which must be idempotent for a given batch id."""
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        self._queries.append(_Query(name, writer, stream_df.schema, handler))

    def commit(self, name: str, stream_df: DataFrame, output_mode: str) -> TableReader:
        """Commit the changes (``update``) or the full result (``complete``) of an aggregation to a ``BatchTable``."""
        table = self.batch_table(name)
        write = table.replace if output_mode == "complete" else table.append

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_label(batch_id) in table:
                _force_state_update(batch_df)
            write(batch_label(batch_id), batch_df)

        self.each_batch(name, stream_df, process_batch, output_mode)
        return table.read

    def on_closed(
        self, name: str, stream_df: DataFrame, publish: Publisher
    ) -> TableReader:
        """Pass an aggregation's finalized rows to ``publish``, which commits its result under the batch label."""
        table = self.batch_table(name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_label(batch_id) in table:
                _force_state_update(batch_df)
                return
            with cached(batch_df) as closed_df:
                if not table.exists() or closed_df.count():
                    publish(closed_df, batch_label(batch_id), table)

        self.each_batch(name, stream_df, process_batch)
        return table.read

    def run(self, until: RunUntil) -> None:
        """Run the queries concurrently. If one fails, the others are stopped and its error is raised."""
        if (
            until is RunUntil.END
            and self._end_marker is not None
            and not self._end_marker.names()
        ):
            self._run_queries(until, flush=False)
            self._end_marker.add_file("reached", "end of input\n")
        self._run_queries(until, flush=True)
        for query in self._queries:
            if query.handler and not self.batches_done(query.name):
                # No input has arrived yet. Process an empty batch to initialize the output table schemas.
                query.handler(create_empty_df(self.spark, query.schema), -1)

    def batches_done(self, name: str) -> int:
        """Return the number of micro-batches that the query ``name`` has committed across all runs."""
        return (
            max(
                map(
                    int, Folder(self.spark, f"{self._checkpoint(name)}/commits").names()
                ),
                default=-1,
            )
            + 1
        )

    def _run_queries(self, until: RunUntil, flush: bool) -> None:
        """Start and await all queries. With ``flush``, a final no-data batch emits the windows closed by the last rows."""
        self.spark.conf.set(_NO_DATA_BATCHES_KEY, flush)
        trigger = (
            {"processingTime": "1 second"}
            if until is RunUntil.STOPPED
            else {"availableNow": True}
        )
        started_queries: list[StreamingQuery] = []
        try:
            for query in self._queries:
                writer = query.writer.queryName(query.name).option(
                    "checkpointLocation", self._checkpoint(query.name)
                )
                started_queries.append(writer.trigger(**trigger).start())
            active_queries = started_queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                for query in started_queries if self._clocked else ():
                    self._set_aside_late_rows(query)
        finally:
            for query in started_queries:
                query.stop()

    def _set_aside_late_rows(self, query: StreamingQuery) -> None:
        after_end_count = 0
        for report in find_late_rows(
            self._caller, query, self._checkpoint(query.name), self._clocked
        ):
            late_count = self.set_aside(
                report.table, batch_label(report.batch_id), report.rows
            )
            after_end_count += late_count * report.after_the_end
        if after_end_count:
            raise InputAfterEndError(
                f"{after_end_count} rows came after the end of input; they are kept in {self._output}"
            )

    def _checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")


class CarryoverBuffer:
    """Carries the last few seconds of rows between batches in Parquet, as they are too skewed for one state row per key.

    Batches alternate between two directories. A batch that is retried after a crash therefore finds
    the previous batch's state intact, and at most two copies exist at any time.
    """

    def __init__(self, path: str) -> None:
        self._path = path
        self._schema: StructType | None = None

    def load(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Return the state saved by the batch before ``batch_id``, or None for the first batch."""
        if batch_id <= 0:
            return None
        reader = spark.read if self._schema is None else spark.read.schema(self._schema)
        return reader.parquet(self._folder(batch_id - 1))

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save ``state_df`` for the next batch."""
        state_df.write.mode("overwrite").parquet(self._folder(batch_id))
        self._schema = state_df.schema

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{'odd' if batch_id % 2 else 'even'}"


def _force_state_update(batch_df: DataFrame) -> None:
    """Evaluate an already committed batch, because Spark only updates its state as rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


def _build_stream_settings(
    spark: SparkSession, output: str, defaults: Mapping[str, str]
) -> dict[str, str]:
    num_cores = spark.sparkContext.defaultParallelism
    # Without a cap, Spark launches one listing task per source directory, and one per file in every batch.
    default_settings = {_LISTING_PARALLELISM_KEY: str(2 * num_cores), **defaults}
    settings = {
        key: value
        for key, value in default_settings.items()
        if spark.conf.get(key, None) is None
    }
    if (
        Folder(spark, output).is_posix()
        and spark.conf.get(_CHECKPOINT_FILE_MANAGER_KEY, None) is None
    ):
        settings[_CHECKPOINT_FILE_MANAGER_KEY] = _LOCAL_CHECKPOINT_FILE_MANAGER
    if is_local(spark):
        # Every state partition writes files in every batch, and Spark never coalesces small partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            min(get_shuffle_partitions(spark), num_cores)
        )
    elif spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        settings[_STATE_STORE_PROVIDER_KEY] = _ROCKSDB_STATE_STORE_PROVIDER
    return settings
