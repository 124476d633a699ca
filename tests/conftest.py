"""Shared fixtures: a local Spark session and directories of input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables
from trendlake.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, build_session

# Force small tables to use the query plans intended for large inputs.
LARGE_INPUT_CONF = {
    ROWS_PER_TASK_KEY: 20,
    BROADCAST_BYTES_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Tests are too short-lived to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local session, with a time zone far from UTC to catch results that depend on it."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_FAST_STARTUP_JVM_OPTIONS),
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of realistic tables with enough videos to evaluate a weak signal."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables: nearly every row has null, empty, duplicate or malformed data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def tables_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large inputs: disable broadcast joins and split all but the smallest groups."""
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
