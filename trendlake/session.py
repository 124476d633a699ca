"""Spark session helpers and the thresholds for splitting groups and broadcasting tables."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.trendlake.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.trendlake.broadcastBytes"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A cloned session must accept every setting of its parent. Clones add no artifacts, so they can all
# share generated code and Python workers.
_CLONED_SESSION_SETTINGS = {
    "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

Settings = Mapping[str, str | int | bool]


def build_session(settings: Settings | None = None) -> SparkSession:
    """Get or create a Spark session. The jobs also work with any caller-provided session."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("trendlake").config(map=options).getOrCreate()


def clone_session(
    spark: SparkSession,
    settings: Settings | None = None,
    defaults: Settings | None = None,
) -> SparkSession:
    """Clone the session, applying ``settings`` as overrides and ``defaults`` for unset keys.

    The original session is not modified.
    """
    clone = spark.newSession()
    parent_conf = spark.conf.getAll
    fallback_conf = {
        key: value for key, value in (defaults or {}).items() if key not in parent_conf
    }
    runtime_conf = dict(parent_conf.items() - clone.conf.getAll.items())
    for key, value in {
        **_CLONED_SESSION_SETTINGS,
        **fallback_conf,
        **runtime_conf,
        **(settings or {}),
    }.items():
        clone.conf.set(key, value)
    return clone


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(16 << 20)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first error."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
