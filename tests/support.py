"""Helpers for building test data and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 1, 1)
EPOCH = datetime(1970, 1, 1)


def timestamp_at(seconds: float) -> datetime:
    """Return ``START`` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def make_event_line(
    event_id: object,
    event_time: datetime,
    amount: object = 10.0,
    event_type: object = "purchase",
) -> str:
    """Serialize an event as a JSON line in the producer's format."""
    epoch_seconds = (event_time - EPOCH).total_seconds()
    return json.dumps(
        {
            "event_id": event_id,
            "timestamp": epoch_seconds,
            "amount": amount,
            "type": event_type,
        }
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    folder: Path, rows: Iterable[Sequence], schema: StructType
) -> str:
    """Add a Parquet file to ``folder`` with a later mtime than the previous files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    file_path = folder / f"file-{file_index:03d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), file_path)
    os.utime(file_path, (1_700_000_000 + file_index,) * 2)
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_parquet_files(folder: Path | str) -> list[pa.Table]:
    """Read the Parquet files in ``folder``, sorted by file name."""
    return [pq.read_table(file) for file in sorted(Path(folder).glob("*.parquet"))]


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input rows read by Spark tasks while running ``action``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance of 1e-9 for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(data) if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value + 1e-7 / 3, 6))
        return (1, value)

    return tuple(map(value_sort_key, row))
