"""Skew-tolerant joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallystream.operators.names import helper_name
from tallystream.operators.skew import SLICE_COUNT, find_hot_keys, null_safe_join
from tallystream.session import MAX_BROADCAST_BYTES

_SALT = helper_name("salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the measured size of ``lookup_df`` allows it, otherwise ``salted_join``.

    The join is null-safe. Measuring the size costs an extra scan, so ``lookup_df`` should be materialized or cached.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with each hot key salted across several tasks, replicating its lookup row for every salt value."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return null_safe_join(df, lookup_df, keys, how)
    # Salt by input partition ID: unlike a random number, it is stable across task retries.
    row_salt = F.expr(f"spark_partition_id() % (zeroifnull({SLICE_COUNT}) + 1)")
    all_salts = F.expr(f"explode(sequence(0L, zeroifnull({SLICE_COUNT})))")
    salted = (
        null_safe_join(df, hot_keys, keys, "left")
        .withColumn(_SALT, row_salt)
        .drop(SLICE_COUNT)
    )
    replicated = (
        null_safe_join(lookup_df, hot_keys, keys, "left")
        .withColumn(_SALT, all_salts)
        .drop(SLICE_COUNT)
    )
    return null_safe_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large stored table to ``keys_df``, which holds only the key columns and is read twice.

    A range filter on the first key is pushed down to the scan, which skips files outside the range. As long as
    ``keys_df`` is small enough to broadcast, ``df`` is not shuffled.
    """
    first_key = f"`{keys_df.columns[0]}`"
    key_type = keys_df.schema[0].dataType
    size_bytes, min_key, max_key, has_null = keys_df.selectExpr(
        _table_bytes_sql(keys_df),
        f"string(min({first_key}))",
        f"string(max({first_key}))",
        f"any({first_key} IS NULL)",
    ).first()
    in_range = F.col(first_key).between(
        F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)
    )
    pruned = df.filter(in_range | F.col(first_key).isNull() if has_null else in_range)
    if size_bytes <= MAX_BROADCAST_BYTES.of(keys_df.sparkSession):
        return null_safe_join(pruned, F.broadcast(keys_df), keys_df.columns, "semi")
    return salted_join(pruned, keys_df, keys_df.columns, "semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is at most ``spark.tallystream.maxBroadcastBytes``."""
    return df.selectExpr(_table_bytes_sql(df)).first()[0] <= MAX_BROADCAST_BYTES.of(
        df.sparkSession
    )


def _table_bytes_sql(df: DataFrame) -> str:
    return f"zeroifnull(sum({' + '.join(['16L', *map(_field_bytes_sql, df.schema)])}))"


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16 + zeroifnull(octet_length(to_json(`{field.name}`)))"
    return "8"
