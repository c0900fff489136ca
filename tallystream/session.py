"""Library settings and SparkSession helpers for the CLI and for jobs that need their own configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Result = TypeVar("Result")


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer tuning setting that the Spark configuration can override. It never affects results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be positive, got {value}")
        return value


# Sorting this many rows in one task is faster than planning a split.
MIN_SLICE_ROWS = PositiveIntSetting("spark.tallystream.minSliceRows", 100_000)
SORT_TASK_ROWS = PositiveIntSetting("spark.tallystream.sortTaskRows", 1_000_000)
MAX_BROADCAST_BYTES = PositiveIntSetting(
    "spark.tallystream.maxBroadcastBytes", 32 * 2**20
)

_SESSION_SETTINGS = {
    # Capturing each column's Python call site costs about ten JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default 100 cache entries, a multi-step micro-batch evicts generated code that the next one needs.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallystream").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``settings``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            # A builder can leave application-wide configs in a session, and these cannot be set at runtime.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless it is already set in the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    All actions finish before this returns or raises. They inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
