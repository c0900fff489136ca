import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallystream.session import (
    MAX_BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    fork_session,
    get_spark_session,
)
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has DST and a half-hour UTC offset, to expose any time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = get_spark_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def skewed_spark(spark: SparkSession) -> SparkSession:
    """A session that simulates large inputs with a 12-row hot key threshold and broadcast joins disabled."""
    limits = {
        MIN_SLICE_ROWS.name: "12",
        MAX_BROADCAST_BYTES.name: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return fork_session(spark, limits)


@pytest.fixture(scope="session")
def wide_spark(skewed_spark: SparkSession) -> SparkSession:
    """A session with 32 shuffle partitions and AQE disabled, for checking row distribution across partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    return fork_session(skewed_spark, {**shuffle_conf, MIN_SLICE_ROWS.name: "1000"})


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_spark(
    request: pytest.FixtureRequest, spark: SparkSession, skewed_spark: SparkSession
) -> SparkSession:
    return spark if request.param == "whole keys" else skewed_spark


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), size=400)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), size=0)
