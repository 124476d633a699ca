"""Compact the small files produced by daily appends."""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup, null_safe_join, union_all
from trendlake.operators.sizing import get_size_in_bytes, get_task_count
from trendlake.plans.warehouse.enrich import MAX_FILES_PER_PARTITION
from trendlake.scratch import materialize
from trendlake.session import get_broadcast_threshold, clone_session
from trendlake.sources.table import (
    ParquetTable,
    as_arranged,
    repartition_by_file_number,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_PARTITIONS_PER_BATCH = 128

# Spark would otherwise run a union of single-task scans as one task.
_UNION_SETTINGS = {"spark.sql.unionOutputPartitioning": False}


def compact(
    table: ParquetTable,
    max_files: int | None = MAX_FILES_PER_PARTITION,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact partitions that have too many files and return the number of rows rewritten.

    Each partition gets one file per ``target_bytes``, capped at ``max_files`` unless that is None.
    The plan is built from the file listing, so partitions that are already compact are never read.
    """
    table.recover()
    partition_cols = table.partition_by
    target_files = F.least(F.ceil(F.sum("length") / target_bytes), F.lit(max_files))
    file_counts = (
        table.files()
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("now"), target_files.alias("_files"))
    )
    plan = materialize(file_counts.filter("_files < now").drop("now"), "compaction")
    [n_files] = plan.agg(F.sum("_files")).first()
    if not n_files:
        return 0

    def repartition_for_write(df: DataFrame) -> DataFrame:
        # The rows come directly from a file scan, so their IDs are deterministic on task retry.
        temp_cols = {
            "_number": F.monotonically_increasing_id(),
            "_partition": table.partition,
        }
        file_targets = plan.select(table.partition.alias("_partition"), "_files")
        numbered = lookup(df.withColumns(temp_cols), file_targets, ["_partition"])
        file_number = F.pmod(F.hash("_number"), "_files")
        repartitioned = repartition_by_file_number(
            numbered,
            partition_cols,
            file_number,
            get_task_count(table.spark, n_files, 1),
        )
        return repartitioned.drop(*temp_cols, "_files")

    rows_to_compact = table.read_partitions_of(plan)
    parallelism = table.spark.sparkContext.defaultParallelism
    # For small inputs, a shuffle is faster than planning a separate scan for each partition.
    if get_size_in_bytes(rows_to_compact) <= parallelism * get_broadcast_threshold(
        table.spark
    ):
        row_count = table.rewrite_partitions(rows_to_compact, repartition_for_write)
    else:
        row_count = _merge_without_shuffle(table, plan)
    log.info("Compacted %d rows", row_count)
    return row_count


def profile_partitions(table: ParquetTable) -> DataFrame:
    """Return the row, distinct video, view and data file counts per partition of a fact table."""
    partition_cols = table.partition_by
    df = table.read()
    row_stats = df.groupBy(*partition_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("views").alias("total_views"),
    )
    file_counts = (
        table.files()
        .groupBy(*partition_cols)
        .agg(F.count("*").cast("int").alias("file_count"))
    )
    return null_safe_join(row_stats, file_counts, partition_cols)


def _merge_without_shuffle(table: ParquetTable, plan: DataFrame) -> int:
    """Coalesce each partition so that one task reads the input for each output file directly."""
    session = clone_session(
        table.spark, _UNION_SETTINGS, table.location.reading_defaults
    )
    source = ParquetTable(
        session, table.location.path, table.partition_by, table.schema
    )
    file_targets = plan.select(table.partition, "_files").toLocalIterator()
    row_count = 0
    while batch := list(itertools.islice(file_targets, _PARTITIONS_PER_BATCH)):
        coalesced = [
            source.read_partition(partition).coalesce(n_files)
            for partition, n_files in batch
        ]
        row_count += table.rewrite_partitions(union_all(*coalesced), as_arranged)
    return row_count
