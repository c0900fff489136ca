"""Row numbering by file position, without sorting the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.operators.running import SUM, RunningAggregate, with_running_aggregates


def with_file_positions(df: DataFrame) -> DataFrame:
    """Return ``row`` (a struct), ``file`` and ``place`` (index in the file) for an untransformed Parquet table or stream."""
    return df.selectExpr(
        "struct(*) AS row",
        "_metadata.file_path AS file",
        "_metadata.row_index AS place",
    )


def number_rows(df: DataFrame) -> DataFrame:
    """Unpack the output of ``with_file_positions`` and prepend a 1-based ``row_no``, ordered by file name and position."""
    file_counts = materialize(df.groupBy("file").count(), "file-sizes")
    cumulative_counts = with_running_aggregates(
        file_counts, [], ["file"], {"through": RunningAggregate(SUM, F.col("count"))}
    )
    offsets = materialize(
        cumulative_counts.selectExpr("file", "through - count AS before"),
        "file-offsets",
    )
    return lookup_join(df, offsets, ["file"]).selectExpr(
        "before + place + 1 AS row_no", "row.*"
    )
