"""Partitioned Parquet tables that can be rewritten one partition at a time."""

import logging
import random
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from trendlake.operators.joins import get_distinct_keys, lookup, union_all
from trendlake.operators.sieve import split_by_bloom_filter
from trendlake.operators.sizing import fits_broadcast
from trendlake.schemas import BINARY_FILE_SCHEMA
from trendlake.scratch import ZSTD_SCRATCH_WRITE_OPTIONS, materialize, scratch_path
from trendlake.session import clone_session
from trendlake.sources.location import Location, RunScopedFolder, escape_glob

log = logging.getLogger(__name__)

# Partition type inference is unreliable: these columns are integers, all others are strings.
_NUMERIC_PARTITIONS = ("year", "month", "day")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"

# Up to this many partitions are read by path; beyond that, a semi join filters the whole table.
_MAX_NAMED_PARTITIONS = 10_000
_MAX_DRIVER_LISTED_PATHS = 32

_READY, _PUBLISHED = "_READY", "_PUBLISHED"

# Read each staged file in a single task, which preserves its row order when copying.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.maxConcurrentOutputFileWriters": 16,
}

Layout = Callable[[DataFrame], DataFrame]


class ParquetTable:
    """A directory of Snappy-compressed Parquet files that supports one writer at a time.

    Every write returns its row count. Unless a ``layout`` function controls the repartitioning,
    Spark rebalances the data, coalescing small partitions and splitting large ones. If a ``schema``
    is given, the table reads as empty until the first write. Rows within a file are clustered by
    video.

    Columns prefixed with an underscore are internal and are excluded from the catalog. Spark writes
    empty-string partition values to the null partition, so other readers see them as null. An
    internal flag column marks these rows so that :meth:`read` can restore the empty string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = list(partition_by)
        self._schema = schema
        string_columns = [
            name for name in partition_by if name not in _NUMERIC_PARTITIONS
        ]
        self._empty_marks = {name: f"_{name}_is_empty" for name in string_columns}
        self._own_pending: dict[str, RunScopedFolder] = {}

    def exists(self) -> bool:
        """Return whether the table has been written, even with zero rows."""
        return bool(self.location.names())

    @property
    def schema(self) -> StructType:
        """The merged schema of all files. Columns missing from a file are read as null."""
        if self._schema is None:
            merged_schema = self.spark.read.parquet(
                self.location.path, mergeSchema=True
            ).schema
            excluded_columns = [*self.partition_by, *self._empty_marks.values()]
            data_fields = [
                field for field in merged_schema if field.name not in excluded_columns
            ]
            self._schema = StructType(data_fields + self._partition_fields())
        return self._schema

    @property
    def partition(self) -> Column:
        """A struct column of each row's partition values."""
        return partition_values(self.partition_by)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan([self.location] if self.location.exists() else [])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to.

        Other directories are not listed unless there are too many partitions to read by path.
        """
        affected_df = rows.select(self.partition.alias("_partition")).distinct()
        partitions = affected_df.coalesce(1).limit(_MAX_NAMED_PARTITIONS + 1).collect()
        if len(partitions) <= _MAX_NAMED_PARTITIONS:
            return self._scan(self._folders(partition for (partition,) in partitions))
        table_df = self.read().withColumn("_partition", self.partition)
        affected_df = materialize(affected_df, "partitions")
        return lookup(table_df, affected_df, ["_partition"], "left_semi").drop(
            "_partition"
        )

    def read_partition(self, partition: Row) -> DataFrame:
        """Read the partition identified by a value of :attr:`partition`."""
        return self._scan(self._folders([partition]))

    def files(self) -> DataFrame:
        """List the partition, ``path`` and ``length`` of every data file without reading it."""
        schema = StructType(
            StructType.fromDDL(BINARY_FILE_SCHEMA).fields + self._partition_fields()
        )
        files_df = (
            self.spark.read.format("binaryFile").schema(schema).load(self.location.path)
        )
        return files_df.drop("content")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema, keeping any new columns at the end."""
        new_fields = [
            field for field in rows.schema if field.name not in self.schema.names
        ]
        return rows.to(StructType(self.schema.fields + new_fields).toNullable())

    def arrange(self, rows: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Repartition and sort ``rows`` for writing."""
        repartitioned_df = layout(rows) if layout else self._rebalanced(rows)
        return cluster_by_video(repartitioned_df, *self.partition_by)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite the whole table with ``rows``, which must not be read from this table."""
        return self._write(self.arrange(rows, layout), "overwrite", "static")

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files."""
        self.recover()
        return self._write(self.arrange(rows), "append", "static")

    def replace_partitions(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite the partitions that ``rows`` belong to. A crash may lose their old data."""
        self.recover()
        typed_df = self._with_stored_types(rows) if self.exists() else rows
        return self._publish(self.arrange(typed_df, layout))

    def replace_with_nothing(self, partitions_df: DataFrame) -> None:
        """Truncate the given partitions by overwriting each with a zero-row file."""
        partitions = partitions_df.select(self.partition).distinct().toLocalIterator()
        for folder in self._folders(partition for (partition,) in partitions):
            self._scan([]).drop(*self.partition_by).write.mode("overwrite").parquet(
                folder.path
            )

    def rewrite_partitions(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite partitions with ``rows`` derived from those same partitions.

        Spark deletes an old partition just before moving the new one into place, so a crash in
        between would lose the only copy of the data. The rows are therefore staged under
        ``_pending`` first, which lets :meth:`recover` complete the rewrite.
        """
        self.recover()
        rows = self.arrange(rows, layout)
        if not (self.partition_by and self.exists()):
            return self._publish(rows)
        staging_dir = RunScopedFolder(self.location / "_pending")
        self._own_pending[staging_dir.path] = staging_dir
        rows.write.options(**ZSTD_SCRATCH_WRITE_OPTIONS).parquet(staging_dir.path)
        (staging_dir / _READY).create_text()
        reader = clone_session(self.spark, _ONE_FILE_PER_TASK_CONF).read.schema(
            rows.schema
        )
        row_count = self._publish(reader.parquet(staging_dir.path))
        self._own_pending.pop(staging_dir.path).remove(_READY)
        return row_count

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading rows that will be rewritten.

        Data staged by this run is deleted; data staged by another run is only marked as published.
        """
        staging_root = self.location / "_pending"
        for name in staging_root.names():
            staging_dir = staging_root / name
            if (staging_dir / _READY).exists() and not (
                staging_dir / _PUBLISHED
            ).exists():
                log.warning("Finishing the stopped rewrite in %s", staging_dir.path)
                self._publish(
                    clone_session(self.spark, _ONE_FILE_PER_TASK_CONF).read.parquet(
                        staging_dir.path
                    )
                )
                (staging_dir / _PUBLISHED).create_text()
            if staging_dir.path in self._own_pending:
                self._own_pending.pop(staging_dir.path).remove(_READY)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        layout: Layout | None = None,
    ) -> int:
        """Rewrite the partitions affected by ``incoming_df`` as ``merge_fn(existing rows)``.

        ``incoming_df`` is evaluated more than once, so it should be a plain scan.
        """
        self.recover()
        if not self.exists():
            return self._publish(self.arrange(merge_fn(incoming_df.limit(0)), layout))
        merged_df = merge_fn(self.read_partitions_of(incoming_df))
        return self.rewrite_partitions(self.conform(merged_df), layout)

    def upsert(
        self, incoming_df: DataFrame, keys: Sequence[str], layout: Layout | None = None
    ) -> int:
        """Upsert ``incoming_df``, matching existing rows on ``keys`` with null-safe equality.

        Small partitions are compacted in the process. In large ones, rows ruled out by a Bloom
        filter are copied without a shuffle. With a ``layout``, ``incoming_df`` is written to
        separate files instead of being shuffled together with the retained rows.
        """
        self.recover()
        if not self.exists():
            return self._publish(self.arrange(incoming_df, layout))
        if incoming_df.isEmpty():
            return 0
        existing_df = self.read_partitions_of(incoming_df)
        keys_df = get_distinct_keys(incoming_df, keys)

        def replace_matches(rows: DataFrame) -> DataFrame:
            retained_df = lookup(rows, keys_df, keys, "left_anti")
            if layout:
                return union_all(self._rebalanced(retained_df), layout(incoming_df))
            return self._rebalanced(union_all(retained_df, incoming_df))

        if fits_broadcast(existing_df):
            merged_df = replace_matches(existing_df)
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, keys_df, keys
            )
            merged_df = union_all(unmatched_df, replace_matches(candidates_df))
        return self.rewrite_partitions(self.conform(merged_df), as_arranged)

    def read_matches(self, incoming_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the existing rows that :meth:`upsert` would replace with ``incoming_df``.

        ``incoming_df`` should be a plain scan.
        """
        self.recover()
        if not self.exists():
            return incoming_df.limit(0)
        existing_df = self.read_partitions_of(incoming_df)
        keys_df = get_distinct_keys(incoming_df, keys)
        if not fits_broadcast(keys_df):
            existing_df = split_by_bloom_filter(existing_df, keys_df, keys).candidates
        return lookup(existing_df, keys_df, keys, "left_semi")

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return cluster_by_video(rows).hint("rebalance", *self.partition_by)

    def _publish(self, rows: DataFrame) -> int:
        if not self.partition_by:
            raise ValueError(f"{self.location.path} has no partitions to replace.")
        overwrite_mode = "dynamic" if self.location.exists() else "static"
        return self._write(rows, "overwrite", overwrite_mode)

    def _write(self, rows: DataFrame, mode: str, overwrite_mode: str) -> int:
        input_schema = rows.schema
        keeps_existing_files = self.exists() and (
            mode == "append" or overwrite_mode == "dynamic"
        )
        empty_flags = {
            flag: F.col(name) == "" for name, flag in self._empty_marks.items()
        }
        observation = Observation()
        writer = (
            rows.withColumns(empty_flags)
            .observe(observation, F.count("*").alias("rows"))
            .write
        )
        # Use a unique attempt ID to avoid committing files left behind by a killed write.
        writer.mode(mode).option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.options(
            partitionOverwriteMode=overwrite_mode,
            compression="snappy",
            maxRecordsPerFile=0,
        )
        writer.partitionBy(*self.partition_by).parquet(self.location.path)

        row_count = observation.get["rows"]
        all_columns_known = self._schema is not None and set(input_schema.names) <= set(
            self._schema.names
        )
        if not (keeps_existing_files and all_columns_known):
            self._schema = None if keeps_existing_files else input_schema
            if row_count == 0:
                self._write_columns_only(rows)
        return row_count

    def _with_stored_types(self, rows: DataFrame) -> DataFrame:
        """Cast to the table's types, since files with conflicting types cannot be read together."""
        common_fields = [field for field in self.schema if field.name in rows.columns]
        return rows.withColumns(
            {f.name: F.col(f.name).cast(f.dataType) for f in common_fields}
        )

    def _write_columns_only(self, rows: DataFrame) -> None:
        """Write a schema-only file, since an empty partitioned write produces no data files."""
        if self.exists() and set(rows.columns) <= set(self.schema.names):
            return
        partition_path = "/".join(
            f"{name}={_NULL_PARTITION}" for name in self.partition_by
        )
        empty_df = rows.drop(*self.partition_by).limit(0)
        empty_df.write.mode("append").parquet((self.location / partition_path).path)

    def _partition_fields(self) -> list[StructField]:
        return [
            StructField(
                name, IntegerType() if name in _NUMERIC_PARTITIONS else StringType()
            )
            for name in self.partition_by
        ]

    def _folders(self, partitions: Iterable[Row]) -> list[Location]:
        """Return the existing directories for ``partitions``, using Spark's path encoding."""
        to_path_segment = getattr(
            self.spark._jvm, _CATALOG_UTILS_CLASS
        ).getPartitionPathString
        paths = (
            "/".join(map(to_path_segment, self.partition_by, values))
            for values in partitions
        )
        return [folder for path in paths if (folder := self.location / path).exists()]

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        spark = self.spark
        if len(folders) > _MAX_DRIVER_LISTED_PATHS:
            spark = clone_session(spark, defaults=self.location.reading_defaults)
        flag_fields = [
            StructField(flag, BooleanType()) for flag in self._empty_marks.values()
        ]
        df = spark.read.schema(StructType(self.schema.fields + flag_fields)).load(
            [escape_glob(folder.path) for folder in folders],
            "parquet",
            basePath=self.location.path,
        )
        for name, flag in self._empty_marks.items():
            df = df.withColumn(name, F.coalesce(name, F.when(F.col(flag), ""))).drop(
                flag
            )
        return df


def partition_values(partition_by: Sequence[str]) -> Column:
    """Return a struct of the partition values as strings, with empty strings mapped to null."""
    values = [
        F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in partition_by
    ]
    return F.struct(*values)


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed columns, which the catalog does not expose."""
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def as_arranged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the layout for data already partitioned for writing."""
    return rows


def layout_for_scan(scan_df: DataFrame) -> Layout | None:
    """Choose the layout for copying a scan: large scans are written without a shuffle."""
    return None if fits_broadcast(scan_df) else as_arranged


def cluster_by_video(rows: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort within partitions by ``leading_columns`` and ``video_id``; a no-op without ``video_id``.

    A video's text columns are nearly identical on every chart day, so clustering its rows greatly
    improves compression in shuffles, spills and output files.
    """
    if "video_id" not in rows.columns:
        return rows
    sorted_df = rows.sortWithinPartitions(*leading_columns, "video_id")
    # The observation stops the optimizer from eliminating this sort when a later sort follows.
    return sorted_df.observe(f"sorted-{uuid.uuid4().hex}", F.count("*"))


def repartition_by_file_number(
    rows: DataFrame, partition_by: Sequence[str], file_number: Column, num_tasks: int
) -> DataFrame:
    """Repartition so that each table partition gets one file per distinct ``file_number``.

    A partition's files are assigned to consecutive tasks out of ``num_tasks``, because hash
    partitioning could send them all to the same task.
    """
    task_id = F.pmod(
        F.hash(partition_values(partition_by)).cast("long") + file_number, num_tasks
    )
    return cluster_by_video(rows).repartitionById(num_tasks, task_id.cast("int"))


def create_scratch_table(
    spark: SparkSession, name: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Create a table called ``name`` in a new scratch directory."""
    return ParquetTable(spark, f"{scratch_path(spark, 'tables')}/{name}", partition_by)
