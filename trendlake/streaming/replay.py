"""Replay a full archived table through a streaming job, writing to a scratch directory."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.sizing import get_size_in_bytes
from trendlake.scratch import scratch_path
from trendlake.sources.inputs import read_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.objects import ObjectStore
from trendlake.streaming.jobs import Folders, Job
from trendlake.streaming.runner import Checkpoint

_INPUT_BYTES_PER_STATE_PARTITION = 8 << 30


def replay_table(
    spark: SparkSession, tables_dir: str, job: Job, raw_dir: str | None = None
) -> DataFrame:
    """Stream the job's input table in place, scaling the state partition count to its size."""
    input_bytes = get_size_in_bytes(read_input(spark, tables_dir, job.reads))
    min_partitions = math.ceil(input_bytes / _INPUT_BYTES_PER_STATE_PARTITION)
    state_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    checkpoint = Checkpoint(spark, scratch_path(spark, "checkpoint"), state_partitions)
    paths = Folders(spark, tables_dir, scratch_path(spark, "output"), raw_dir)
    checkpoint.catch_up(job.writer(paths, checkpoint))
    return job.result(paths)


def replay_announcements(spark: SparkSession, tables_dir: str, job: Job) -> DataFrame:
    """Restore all archived files to their original object keys, then stream the notifications."""
    zone = LandingZone(spark, scratch_path(spark, "raw"))
    ObjectStore(zone).restore(
        read_input(spark, tables_dir, "landed_videos"),
        read_input(spark, tables_dir, "landed_categories"),
    )
    return replay_table(spark, tables_dir, job, zone.root.path)


def replay_landings(
    spark: SparkSession, tables_dir: str, job: Job, num_batches: int = 3
) -> DataFrame:
    """Restore archived rows as landing files in batches, oldest first, running the job after each.

    The job stops between batches and resumes from its checkpoint, as it does on scheduled runs.
    """
    checkpoint = Checkpoint(spark, scratch_path(spark, "checkpoint"))
    paths = Folders(spark, scratch_path(spark, "raw"), scratch_path(spark, "output"))
    zone = paths.zone
    writer = job.writer(paths, checkpoint)
    records_df = read_input(spark, tables_dir, job.reads)
    for index, batch_df in enumerate(_split_by_landing_day(records_df, num_batches)):
        if job.reads == "landed_videos":
            zone.restore_records(batch_df, label=f"delivery{index}")
        else:
            zone.restore_documents(batch_df)
        checkpoint.catch_up(writer)
    return job.result(paths)


def _split_by_landing_day(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into similarly sized ingestion date ranges; null or invalid dates go first."""
    day = F.zeroifnull(F.unix_date(F.col("ingestion_date").try_cast("date")))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    [cutoff_days] = df.agg(F.percentile_approx(day, quantiles)).first()
    bounds = [-math.inf, *(cutoff_days or [])[:-1], math.inf]
    return [
        df.filter((day > start) & (day <= end))
        for start, end in itertools.pairwise(bounds)
    ]
