"""Parquet tables with exactly-once batch commits.

Each batch is written to its own directory and becomes visible once its commit marker is written. A
crash between the two steps leaves an uncommitted directory that readers ignore and a retry overwrites.
The marker stores the schema, and its file name includes the batch label, which is used to detect
replayed batches. Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystream.operators.lookup import filter_by_keys
from tallystream.operators.reuse import cached
from tallystream.sources.folders import Folder

COMMIT_COLUMN = "commit_no"
MAX_LIVE_COMMITS = 16
# Commits above this size are efficient to read without compaction.
LARGE_COMMIT_BYTES = 128 * 2**20


@dataclass(frozen=True)
class _Commit:
    """A committed batch that supersedes earlier commits numbered ``replaces_from`` or higher."""

    number: int
    replaces_from: int
    label: str

    @classmethod
    def from_marker(cls, name: str) -> "_Commit":
        number, mode, label = name.split(".", 2)
        return cls(
            int(number),
            int({"append": number, "replace": 0}.get(mode, mode.removeprefix("from"))),
            label,
        )

    @property
    def marker(self) -> str:
        mode = {0: "replace", self.number: "append"}.get(
            self.replaces_from, f"from{self.replaces_from}"
        )
        return f"{self.number:012d}.{mode}.{self.label}"


class BatchTable:
    """A table of labelled batches. ``merge_small`` enables automatic compaction of small commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        merge_small: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)
        self._merge_small = merge_small
        self._markers = Folder(spark, f"{path}/_commits")
        self._numbers: dict[str, int] = {}
        self._live: list[int] = []
        markers = self._markers.names()
        for name in markers:
            self._note(_Commit.from_marker(name))
        self._schema = (
            StructType.fromJson(json.loads(self._markers.read_file(markers[-1])))
            if markers
            else None
        )

    def __contains__(self, label: str) -> bool:
        return label in self._numbers

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._live)

    @property
    def oldest_commit(self) -> int:
        """The ``COMMIT_COLUMN`` value of the oldest live commit."""
        return self._live[0]

    @property
    def latest_label(self) -> str | None:
        """The label of the most recently committed batch."""
        return next(reversed(self._numbers), None)

    def append(self, label: str, rows: DataFrame) -> None:
        """Append ``rows``, skipping the write if ``label`` is already committed."""
        self._commit(label, rows)
        if self._merge_small:
            self.merge_recent(
                lambda df: df.drop(COMMIT_COLUMN).hint("rebalance"), LARGE_COMMIT_BYTES
            )

    def replace(self, label: str, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``. Old directories are retained for in-flight readers."""
        self._commit(label, rows, replaces_from=0)

    def compact(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Overwrite the table with ``build_snapshot()`` if it has more than ``MAX_LIVE_COMMITS`` live commits."""
        if len(self._live) > MAX_LIVE_COMMITS:
            self.replace(f"compaction-{self._live[-1]}", build_snapshot())

    def merge_recent(
        self, merge_fn: Callable[[DataFrame], DataFrame], max_bytes: float = math.inf
    ) -> None:
        """Compact the most recent commits with ``merge_fn`` once more than ``MAX_LIVE_COMMITS`` are eligible.

        A commit is eligible only if it is at most ``max_bytes`` and any later commits total at least half its
        size. This skips large old commits and keeps write amplification logarithmic.
        """
        if len(self._live) <= MAX_LIVE_COMMITS:
            return
        eligible, total_bytes = [], 0
        for commit_no in reversed(self._live):
            size_bytes = Folder(self._spark, self._folder(commit_no)).size()
            if size_bytes > max_bytes or (eligible and size_bytes > 2 * total_bytes):
                break
            eligible.append(commit_no)
            total_bytes += size_bytes
        if len(eligible) > MAX_LIVE_COMMITS:
            self._commit(
                f"compaction-{eligible[0]}",
                merge_fn(self._read(eligible)),
                replaces_from=eligible[-1],
            )

    def read(self) -> DataFrame:
        """Read the committed rows."""
        return self.read_with_commit().drop(COMMIT_COLUMN)

    def read_batch(self, label: str, *extra_labels: str) -> DataFrame:
        """Read the rows committed under ``label`` and any ``extra_labels``."""
        return self._read(
            [self._numbers[batch_label] for batch_label in (label, *extra_labels)]
        ).drop(COMMIT_COLUMN)

    def read_with_commit(self) -> DataFrame:
        """Read the committed rows with ``COMMIT_COLUMN``, a monotonically increasing commit number."""
        if not self._live:
            raise FileNotFoundError(f"nothing has been committed to {self._path}")
        return self._read(self._live)

    def _read(self, commit_numbers: Sequence[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._schema]).add(COMMIT_COLUMN, "long")
        )
        return reader.option("basePath", self._path).parquet(
            *map(self._folder, commit_numbers)
        )

    def _commit(
        self, label: str, rows: DataFrame, replaces_from: int | None = None
    ) -> None:
        if label in self:
            return
        commit_no = self._live[-1] + 1 if self._live else 0
        commit = _Commit(
            commit_no, commit_no if replaces_from is None else replaces_from, label
        )
        rows.write.mode("overwrite").partitionBy(self._partition_by).parquet(
            self._folder(commit_no)
        )
        self._markers.add_file(commit.marker, rows.schema.json())
        self._schema = rows.schema
        self._note(commit)

    def _note(self, commit: _Commit) -> None:
        while self._live and self._live[-1] >= commit.replaces_from:
            self._live.pop()
        self._live.append(commit.number)
        self._numbers[commit.label] = commit.number

    def _folder(self, commit_no: int) -> str:
        return f"{self._path}/{COMMIT_COLUMN}={commit_no}"


class UpsertTable:
    """A merge-on-read table exposing the latest row per key. Each batch shuffles and writes only changed keys."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._batches = BatchTable(spark, path)
        self._keys = list(keys)

    def __contains__(self, label: str) -> bool:
        return label in self._batches

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._batches.exists()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest(self._batches.read_with_commit())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``keys_df``, which should be materialized or cached."""
        return self._newest(
            filter_by_keys(
                self._batches.read_with_commit(), keys_df.select(*self._keys)
            )
        )

    def put(self, label: str, rows: DataFrame) -> None:
        """Write ``rows`` as the latest versions of their keys, unless ``label`` is already committed."""
        self._batches.append(label, rows.sortWithinPartitions(*self._keys))
        self._batches.merge_recent(
            lambda df: self._newest(df.repartitionByRange(*self._keys))
        )

    def upsert(self, label: str, updates_df: DataFrame, aggs: Sequence[Column]) -> None:
        """Insert new keys and update existing ones, unless ``label`` is already committed.

        ``updates_df`` must have one row per key. ``aggs`` contains one aggregate per non-key column,
        aliased to that column's name, which merges the existing row with its update.
        """
        if label in self:
            return
        if not self.exists():
            self.put(label, updates_df)
            return
        with cached(updates_df):
            self.put(
                label,
                self.read_keys(updates_df)
                .unionByName(updates_df)
                .groupBy(*self._keys)
                .agg(*aggs),
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        max_commit = F.max(COMMIT_COLUMN).over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("_newest", max_commit)
            .filter(f"{COMMIT_COLUMN} = _newest")
            .drop(COMMIT_COLUMN, "_newest")
        )
