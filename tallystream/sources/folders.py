"""File system operations that Spark's readers and writers don't provide.

These use Hadoop's ``FileSystem`` API, so they work for any path that Spark can read.
"""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallystream.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    def is_posix(self) -> bool:
        """Return whether the path is on a POSIX file system rather than a distributed store."""
        return self.uri.startswith("file:")

    def is_file(self) -> bool:
        """Return whether the path refers to a file."""
        return self._system.isFile(self._path)

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._system.exists(self._path):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J round trips per file.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a hidden temporary file or directory to its final name. Fails if the target exists."""
        target = self._child(name)
        if self._system.exists(target) or not self._system.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def read_file(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._child(name)).getModificationTime()

    def set_modified_millis(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time. Object stores ignore this and use the publish time."""
        self._system.setTimes(self._child(name), mtime_ms, -1)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared ``spark.checkpoint.dir`` directory.

    Data written there is readable by all executors and survives executor loss. The setting is
    optional only in local mode, which falls back to a temporary directory.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/tallystream-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="tallystream-")).as_uri()


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output_path`` would delete any of ``input_paths``."""
    output_dir = Folder(spark, output_path)
    for input_path in input_paths:
        if output_dir.holds(Folder(spark, input_path)):
            raise ValueError(
                f"the output {output_path} would replace the input {input_path}"
            )
