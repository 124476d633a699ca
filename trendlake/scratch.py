"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage like a reliable checkpoint, so it survives executor loss. It also
supports column pruning and has a known size, which downstream joins check before broadcasting.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendlake.sources.location import Location, RunScopedFolder

# Disable dictionary encoding and statistics for temporary files: writes are twice as fast, and the
# on-disk size stays closer to the in-memory size. Check page sizes early because rows can be huge.
SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
}

# For full rows staged before a table write, which are mostly text and are never broadcast.
ZSTD_SCRATCH_WRITE_OPTIONS = {**SCRATCH_WRITE_OPTIONS, "compression": "zstd"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``; outside a scope, it lasts as long as the JVM."""
    folder = _scope.get() or _get_process_folder(spark, _get_shared_folder(spark))
    return f"{folder}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    options: Mapping[str, str] = SCRATCH_WRITE_OPTIONS,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``spark`` to avoid recomputation."""
    spark = spark or df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created inside the block to a new folder, and delete it on exit.

    Results may still read from scratch tables, so write or collect them before the block ends.
    """
    folder = RunScopedFolder(Location(spark, _get_shared_folder(spark)))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_process_folder(spark: SparkSession, shared_folder: str) -> str:
    if shared_folder not in _process_folders:
        folder = RunScopedFolder(Location(spark, shared_folder))
        folder.remove_at_exit()
        _process_folders[shared_folder] = folder.path
    return _process_folders[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_local_temp_folder().name
    return f"{root.rstrip('/')}/trendlake"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="trendlake-", ignore_cleanup_errors=True)
