"""Streaming file sources over landing directories, and helpers to replay stored logs into them."""

import math
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallystream.sources.folders import Folder

ROWS_PER_FILE = 1_000_000
# For jobs that may keep one or more state rows per event in a micro-batch.
ROWS_PER_SMALL_FILE = 250_000

_MIN_ROWS_PER_TASK = 10_000
_MTIME_UPDATE_CONCURRENCY = 16


@dataclass(frozen=True)
class Feed:
    """A landing directory whose files are streamed oldest first, in bounded micro-batches.

    Each micro-batch is limited to ``files_per_batch`` files if set, otherwise to about ``bytes_per_core`` per
    cluster core. With neither limit, it includes all available files. Files of any age are read by default;
    ``max_file_age_days`` lets the stream stop tracking, and skip, files that much older than the newest file.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_core: int | None = 8 * 2**20
    max_file_age_days: int = 1_000_000

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory's Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self._pattern(spark))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream UTF-8 text files as ``raw_line`` and source ``file`` columns. LF is the only line separator."""
        text_df = self._reader(spark).text(self._pattern(spark), lineSep="\n")
        return text_df.selectExpr("value AS raw_line", "_metadata.file_path AS file")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=f"{self.max_file_age_days}d"
        )
        if self.files_per_batch is not None:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_core is not None:
            return reader.option(
                "maxBytesPerTrigger",
                self.bytes_per_core * spark.sparkContext.defaultParallelism,
            )
        return reader

    def _pattern(self, spark: SparkSession) -> str:
        """Return the source path, converted to a glob if it is a single file, which Spark cannot stream directly."""
        folder = Folder(spark, self.path)
        if not folder.is_file():
            return self.path
        parent, _, name = folder.uri.rpartition("/")
        return f"{parent}/{{{name}}}"


def replay(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    min_batches: int = 2,
    rows_per_file: int = ROWS_PER_FILE,
) -> Feed:
    """Write a stored log to a new subdirectory of ``path``, to be streamed after any earlier replays.

    Files are range-partitioned by ``order_by`` and published in that order. Without ``order_by``, the
    existing partitions are split into files with no shuffle. Files are capped at roughly ``rows_per_file``
    rows, so a larger log produces more micro-batches rather than larger ones.
    """
    spark = df.sparkSession
    row_count = df.count()
    max_tasks_per_batch = math.ceil(row_count / min_batches / _MIN_ROWS_PER_TASK)
    files_per_batch = max(
        1, min(max_tasks_per_batch, spark.sparkContext.defaultParallelism)
    )
    num_files = files_per_batch * max(
        min_batches, math.ceil(row_count / files_per_batch / rows_per_file)
    )

    staging_dir = f"_staging-{uuid.uuid4().hex}"
    if order_by:
        # Use the source partition ID as a tiebreaker so that heavily skewed keys are also split across files.
        ranged_df = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
            num_files, *order_by, "_source"
        )
        writer = ranged_df.drop("_source").write.option("maxRecordsPerFile", 0)
    else:
        writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / num_files))
    writer.parquet(f"{path}/{staging_dir}")

    num_published = _publish_staged_files(spark, path, staging_dir)
    return Feed(
        path,
        (
            files_per_batch
            if order_by
            else math.ceil(files_per_batch * num_published / num_files)
        ),
    )


def replay_as_text(df: DataFrame, path: str, order_by: Sequence[str]) -> Feed:
    """Write non-null ``raw_line`` values to a new directory, partitioned by connection and sorted by ``order_by``."""
    folder = Folder(df.sparkSession, path)
    order_by = ["connection_id", *order_by]
    if folder.names():
        raise FileExistsError(folder.uri)
    sorted_df = (
        df.filter("raw_line IS NOT NULL")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    if folder.is_posix():
        folder.create()
        _write_text_by_connection(sorted_df, Path(folder.uri.removeprefix("file:")))
    else:
        sorted_df.select("connection_id", "raw_line").write.partitionBy(
            "connection_id"
        ).text(path, lineSep="\n")
    return Feed(path)


def _write_text_by_connection(lines_df: DataFrame, root: Path) -> None:
    """Write the same output as ``partitionBy("connection_id").text``. A retried task overwrites its own files.

    On POSIX file systems, Spark's writer spawns three processes per directory, which the driver then moves serially.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        for connection_id, connection_rows in groupby(rows, lambda row: row[0]):
            temp_path = (
                root
                / f"connection_id={connection_id}"
                / f"_draft-{task_context.taskAttemptId()}"
            )
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(line + b"\n" for _, line in connection_rows)
            temp_path.replace(
                temp_path.with_name(f"part-{task_context.partitionId():05d}.txt")
            )
        return iter(())

    encoded_df = lines_df.selectExpr("string(connection_id)", "binary(raw_line)")
    encoded_df.mapInArrow(write_partition, "written long").write.format("noop").mode(
        "append"
    ).save()


def _publish_staged_files(spark: SparkSession, path: str, staging_dir: str) -> int:
    """Publish staged files with increasing modification times and return the file count.

    Times are one second apart because some file systems have no finer resolution. A single rename publishes
    all files atomically. Stores that assign modification times on publish fall back to one rename per file.
    """
    folder = Folder(spark, path)
    part_files = _list_part_files(spark, f"{path}/{staging_dir}")
    previous_replays = [name for name in folder.names() if name.startswith("replayed-")]
    start_seconds = int(time.time()) - len(part_files) - 1
    if previous_replays:
        latest_file = f"{previous_replays[-1]}/{_list_part_files(spark, f'{path}/{previous_replays[-1]}')[-1]}"
        start_seconds = max(
            start_seconds, folder.modified_millis(latest_file) // 1_000 + 1
        )

    staged_files = [f"{staging_dir}/{part_file}" for part_file in part_files]
    mtimes_ms = [(start_seconds + i) * 1_000 for i in range(len(part_files))]
    with ThreadPoolExecutor(_MTIME_UPDATE_CONCURRENCY) as pool:
        list(pool.map(folder.set_modified_millis, staged_files, mtimes_ms))

    name = f"replayed-{len(previous_replays):06d}"
    if all(folder.modified_millis(staged_files[i]) == mtimes_ms[i] for i in (0, -1)):
        folder.publish(staging_dir, name)
    else:
        Folder(spark, f"{path}/{name}").create()
        for staged_file, part_file in zip(staged_files, part_files):
            folder.publish(staged_file, f"{name}/{part_file}")
    return len(part_files)


def _list_part_files(spark: SparkSession, path: str) -> list[str]:
    """List the part files in a directory, sorted by partition ID."""
    return sorted(Folder(spark, path).names(), key=lambda name: int(name.split("-")[1]))
