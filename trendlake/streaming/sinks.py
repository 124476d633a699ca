"""Sinks for streaming aggregations in update mode, where each micro-batch emits changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators.top import keep_first
from trendlake.scratch import materialize, scratch_scope
from trendlake.sources.location import Location
from trendlake.sources.table import ParquetTable

BATCHES_PER_SNAPSHOT = 32


class ChangeLog:
    """A Parquet change log with each micro-batch's output in a ``batch_id=N`` partition.

    Write cost is proportional to the number of changed rows. Writes are idempotent because a
    retried batch overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame that reads it back from storage."""
        batch_path = f"{self.path}/batch_id={batch_id}"
        batch_df.write.mode("overwrite").parquet(batch_path)
        return self.spark.read.schema(batch_df.schema).parquet(batch_path)

    def read(self) -> DataFrame:
        """Read the full change log, including the ``batch_id`` column."""
        return self._scan([self.path])

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, from the last snapshot and subsequent batches."""
        return self._current(keys).drop("batch_id")

    def snapshot(self, keys: Sequence[str], batch_id: int) -> None:
        """Snapshot the latest rows as of this batch, so readers can skip the batches up to it."""
        snapshot_dir = Location(self.spark, f"{self.path}/_snapshots/{batch_id}")
        if not (snapshot_dir / "_SUCCESS").exists():
            self._current(keys).write.mode("overwrite").parquet(snapshot_dir.path)

    def _current(self, keys: Sequence[str]) -> DataFrame:
        root = Location(self.spark, self.path)
        snapshots_dir = root / "_snapshots"
        committed_ids = [
            name
            for name in snapshots_dir.names()
            if (snapshots_dir / name / "_SUCCESS").exists()
        ]
        if not committed_ids:
            return keep_first(self.read(), keys, [F.desc("batch_id")])
        snapshot_id = max(committed_ids, key=int)
        df = self.spark.read.parquet((snapshots_dir / snapshot_id).path)
        newer_batches = [
            name
            for name in root.names()
            if int(name.removeprefix("batch_id=")) > int(snapshot_id)
        ]
        if newer_batches:
            df = df.unionByName(
                self._scan([f"{self.path}/{name}" for name in newer_batches])
            )
        return keep_first(df, keys, [F.desc("batch_id")])

    def _scan(self, paths: list[str]) -> DataFrame:
        changes_df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return changes_df.withColumn("batch_id", F.col("batch_id").cast("long"))


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID, then clean up its scratch tables."""

    def run_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(run_in_scratch_scope)


def write_to_change_log(
    aggregated_df: DataFrame, change_log: ChangeLog, keys: Sequence[str]
) -> DataStreamWriter:
    """Write each micro-batch's changed rows to the change log, with periodic full snapshots."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.write(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            change_log.snapshot(keys, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)


def upsert_to_table(
    aggregated_df: DataFrame, table: ParquetTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert each micro-batch's changed rows into a table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(materialize(batch_df, "batch", table.spark), keys)

    return foreach_batch(aggregated_df, upsert_batch).outputMode("update")
