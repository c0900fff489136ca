"""Watermark column helpers and late row detection.

Spark's stateful operators drop rows that are behind the watermark and report only their count. When a batch has dropped
rows, its source files are re-read and filtered by the watermark it used, both taken from the query's checkpoint.
In-order input therefore adds no overhead.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystream.functions.clock import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from tallystream.sources.folders import Folder

WATERMARK_COLUMN = "clock"
# The initial watermark is the Unix epoch. Shift timestamps forward 2,000 years so that none starts out behind it.
WATERMARK_SHIFT_SECONDS = 2_000 * 365 * 86_400
# Sentinel value for the watermark column, later than any real timestamp after shifting.
END_OF_TIME_SECONDS = 6 * WATERMARK_SHIFT_SECONDS

_WATERMARK_SHIFT_MICROS = WATERMARK_SHIFT_SECONDS * MICROS_PER_SECOND


def build_watermark_window(
    window_seconds: int, slide_seconds: int | None = None
) -> Column:
    """Build time windows over ``WATERMARK_COLUMN`` whose unshifted bounds are aligned to the Unix epoch."""
    slide = slide_seconds or window_seconds
    return F.window(
        WATERMARK_COLUMN,
        f"{window_seconds} seconds",
        f"{slide} seconds",
        f"{WATERMARK_SHIFT_SECONDS % slide} seconds",
    )


def get_window_bound(bound: str) -> Column:
    """Return ``window_start`` or ``window_end`` of a ``build_watermark_window`` as an unshifted, timezone-naive timestamp."""
    return from_epoch_micros(
        F.unix_micros(F.col("window")[bound]) - _WATERMARK_SHIFT_MICROS
    ).alias(f"window_{bound}")


@dataclass(frozen=True)
class WatermarkedInput:
    """Describes a file source with ``schema`` whose rows are transformed by ``prepare`` and watermarked on ``time``.

    A row expires from state at the end of its aligned window if ``window_seconds`` is set, or else after ``gap_seconds``.
    Rows that arrive once the watermark has reached their expiry go to ``late_table``.
    """

    schema: StructType
    time: str
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    window_seconds: int | None = None
    gap_seconds: int = 0
    late_table: str = "late_rows"

    def clock(self) -> Column:
        """Return the shifted timestamp to use as ``WATERMARK_COLUMN`` for a prepared row."""
        return F.timestamp_micros(
            epoch_micros(F.col(self.time)) + _WATERMARK_SHIFT_MICROS
        )

    def behind(
        self, spark: SparkSession, files: Sequence[str], watermark_millis: int
    ) -> DataFrame:
        """Return the rows in ``files`` that had expired at the given watermark."""
        time_us = epoch_micros(F.col(self.time))
        duration_us = (self.window_seconds or self.gap_seconds) * MICROS_PER_SECOND
        expiry_us = (
            time_us - F.pmod(time_us, F.lit(duration_us))
            if self.window_seconds
            else time_us
        ) + duration_us
        prepared_df = self.prepare(spark.read.schema(self.schema).parquet(*files))
        return prepared_df.filter(
            expiry_us + _WATERMARK_SHIFT_MICROS <= watermark_millis * MICROS_PER_MILLI
        ).select(*self.schema.names)


@dataclass(frozen=True)
class LateRowReport:
    """The late rows that one batch dropped from one source, and whether they arrived after the end of input."""

    table: str
    batch_id: int
    rows: DataFrame
    after_the_end: bool


def find_late_rows(
    spark: SparkSession,
    query: StreamingQuery,
    checkpoint_path: str,
    sources: Sequence[WatermarkedInput | None],
) -> Iterator[LateRowReport]:
    """Yield the late rows of committed batches that have not been audited yet. A crash only delays the audit.

    ``sources`` lists the query's sources in left-to-right plan order, with None for any that needs no auditing.
    """
    if "state" not in Folder(spark, checkpoint_path).names():
        return
    audit_dir = Folder(spark, f"{checkpoint_path}/audited")
    last_audited_id = max(map(int, audit_dir.names()), default=0)
    pending_ids = sorted(
        commit_id
        for commit_id in map(int, Folder(spark, f"{checkpoint_path}/commits").names())
        if commit_id > last_audited_id
    )
    if not pending_ids:
        return
    executed_batches = (
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    )
    ids_without_drops = {
        progress.batchId
        for progress in executed_batches
        if not any(op.numRowsDroppedByWatermark for op in progress.stateOperators)
    }
    for batch_id in (
        batch_id for batch_id in pending_ids if batch_id not in ids_without_drops
    ):
        # Spark filters late rows using the previous batch's watermark.
        (watermark_millis, start_offsets), (_, end_offsets) = (
            _read_batch_offsets(spark, checkpoint_path, batch_id - lag)
            for lag in (1, 0)
        )
        for index, source in enumerate(sources):
            if source and end_offsets[index] > start_offsets[index]:
                late_df = source.behind(
                    spark,
                    _list_source_files(
                        spark, f"{checkpoint_path}/sources/{index}", end_offsets[index]
                    ),
                    watermark_millis,
                )
                is_after_end = watermark_millis > 1_000 * (
                    END_OF_TIME_SECONDS - WATERMARK_SHIFT_SECONDS // 2
                )
                yield LateRowReport(source.late_table, batch_id, late_df, is_after_end)
    audit_dir.add_file(str(pending_ids[-1]), "")


def _read_batch_offsets(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> tuple[int, list[int]]:
    """Read a batch's watermark and each source's latest log offset from the checkpoint."""
    _, metadata_json, *source_offsets = (
        Folder(spark, f"{checkpoint_path}/offsets")
        .read_file(str(batch_id))
        .splitlines()
    )
    log_offsets = [
        -1 if offset == "-" else json.loads(offset)["logOffset"]
        for offset in source_offsets
    ]
    return json.loads(metadata_json)["batchWatermarkMs"], log_offsets


def _list_source_files(
    spark: SparkSession, source_log_path: str, log_offset: int
) -> list[str]:
    log_df = spark.read.schema("path string, batchId long").json(
        f"{source_log_path}/{{{log_offset},{log_offset}.compact}}"
    )
    return [
        unquote(row.path)
        for row in log_df.filter(F.col("batchId") == log_offset).collect()
    ]
