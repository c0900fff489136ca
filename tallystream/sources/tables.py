"""Batch readers and writers for Parquet tables and line-delimited text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystream.schemas import require_columns

DEFAULT_CHUNK_SIZE = 1_000_000


def read_table(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    *,
    any_type: bool = False,
) -> DataFrame:
    """Read Parquet and validate that its schema includes ``expected_schema``. ``any_type`` checks names only."""
    df = spark.read.parquet(path)
    require_columns(df.schema, expected_schema, path, any_type=any_type)
    return df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this launches no Python tasks."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def overwrite_table(
    df: DataFrame, path: str, chunk_size: int | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back.

    If set, ``chunk_size`` limits the number of rows per file.
    """
    writer = df.write.mode("overwrite")
    if chunk_size is not None:
        if chunk_size < 1:
            raise ValueError(f"chunk_size must be positive, got {chunk_size}")
        writer = writer.option("maxRecordsPerFile", chunk_size)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text into a ``raw_line`` column. LF is the only line separator."""
    return spark.read.text(path, lineSep="\n").toDF("raw_line")


def overwrite_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a single string column as UTF-8 lines and read them back."""
    lines_df.write.mode("overwrite").text(path, lineSep="\n")
    return read_lines(lines_df.sparkSession, path)
