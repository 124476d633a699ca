"""Streaming queries: each replays a whole input table through a job and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.streaming.jobs import JOBS
from trendlake.streaming.replay import (
    replay_announcements,
    replay_landings,
    replay_table,
)


def stream_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each landed file to the fact table exactly once, and return totals per landing."""
    return replay_landings(spark, tables_dir, JOBS["append-facts"])


def stream_upsert_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed files batch by batch, and return the deduplicated fact table."""
    return replay_landings(spark, tables_dir, JOBS["upsert-facts"])


def stream_category_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge category documents as they land, and return the dimension and its global roll-up."""
    return replay_landings(spark, tables_dir, JOBS["categories"])


def stream_load_announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each announced file, and report which files are loaded, missing or unannounced."""
    return replay_announcements(spark, tables_dir, JOBS["load"])


def stream_route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request a job for each newly announced file, and return the file ledger."""
    return replay_table(spark, tables_dir, JOBS["route"])


def stream_region_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return when the CSV and JSON files were both ready for enrichment, per region and day."""
    return replay_table(spark, tables_dir, JOBS["readiness"])


def stream_arrival_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count landed files and bytes in sliding one-hour windows."""
    return replay_table(spark, tables_dir, JOBS["arrivals"])


def stream_delivery_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each region's arrivals into bursts that a single job run can process."""
    return replay_table(spark, tables_dir, JOBS["bursts"])


def stream_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily totals per region and category, and return the summary table."""
    return replay_table(spark, tables_dir, JOBS["category-summary"])


def stream_daily_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain and return each chart's top ten, accounting for late data and corrections."""
    return replay_table(spark, tables_dir, JOBS["daily-top"])


def stream_video_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain running aggregates per video, and return the latest state of each."""
    return replay_table(spark, tables_dir, JOBS["videos"])
