"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallystream.operators.reuse import materialize
from tallystream.session import default_setting

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

# Texts are processed in slices of about this size, which keeps a task's arrays small enough for the CPU cache.
_SLICE_BYTES = 512 * 1024


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so results don't depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_as_struct(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the input columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(
        *(quoted_col(name) for name in df.columns if name.lower() not in without)
    )


def select_id_and_text(docs_df: DataFrame, key: str, text: str) -> DataFrame:
    """Select the key and text columns as ``id`` and ``text``, treating null text as empty."""
    return docs_df.select(
        quoted_col(key).alias("id"), text_or_empty(text).alias("text")
    )


def map_texts(
    df: DataFrame, batch_fn: Callable[[list[bytes]], Sequence], new_columns_ddl: str
) -> DataFrame:
    """Replace the ``text`` column, which must have no nulls, with the columns declared in ``new_columns_ddl``.

    ``batch_fn`` takes a batch of complete UTF-8 encoded texts and returns, for each new column, one value per text.
    """
    passthrough_df = df.drop("text")
    new_fields = StructType.fromDDL(new_columns_ddl).fields
    passthrough_cols = passthrough_df.columns
    new_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = batch_fn(batch["text"].to_pylist())
            columns = {name: batch[name] for name in passthrough_cols}
            for (name, arrow_type), values in zip(
                new_types.items(), results, strict=True
            ):
                columns[name] = pa.array(values, arrow_type)
            yield pa.record_batch(columns)

    encoded_df = df.withColumn("text", F.col("text").cast("binary"))
    return encoded_df.mapInArrow(
        map_batches, StructType([*passthrough_df.schema, *new_fields])
    )


def materialize_mapped_texts(mapped_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a plan that uses ``map_texts``, sending texts to Python in batches of about ``BATCH_BYTES``.

    Each task holds several copies of its batch off-heap, where they can't spill to disk.
    """
    with default_setting(
        mapped_df.sparkSession, BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)
    ):
        return materialize(mapped_df, purpose)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices that exceed ``_SLICE_BYTES`` by at most one text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[text]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
