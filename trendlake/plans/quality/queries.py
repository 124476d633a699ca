"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.measures import with_measures
from trendlake.plans.chart_rows import read_categories, read_rows
from trendlake.plans.quality import coverage, drift, landed, loads
from trendlake.plans.warehouse.clean import clean_records
from trendlake.schemas import ENTRY_KEY
from trendlake.sources.inputs import read_input
from trendlake.sources.table import create_scratch_table


def rejected_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write invalid records to a quarantine table and return them with their rejection reason."""
    quarantine_table = create_scratch_table(spark, "quarantine")
    quarantine_table.overwrite(
        landed.find_rejected_records(read_input(spark, tables_dir, "landed_videos"))
    )
    return quarantine_table.read().select(
        *ENTRY_KEY, "ingestion_date", "views", "reason"
    )


def parse_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the landed values that parse to null, per region and field."""
    return landed.count_parse_failures(read_input(spark, tables_dir, "landed_videos"))


def row_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each region's landed row count as invalid, duplicate, stored and new records."""
    return landed.reconcile_row_counts(
        read_input(spark, tables_dir, "landed_videos"),
        read_input(spark, tables_dir, "chart_entries"),
    )


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the keys for which deduplication has to choose between conflicting records."""
    return landed.find_conflicting_keys(read_input(spark, tables_dir, "landed_videos"))


def unmatched_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find categories with no title in a region and suggest the title used in other regions."""
    return coverage.find_unmatched_categories(
        read_input(spark, tables_dir, "chart_entries"),
        read_categories(spark, tables_dir),
    )


def missing_chart_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the date ranges that need a backfill in each region."""
    return coverage.find_missing_days(read_input(spark, tables_dir, "chart_entries"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many days it takes for a chart to be fully loaded, per region."""
    return loads.compute_arrival_delays(read_input(spark, tables_dir, "chart_entries"))


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often and by how much later runs revised view counts, per region and month."""
    return loads.summarize_corrections(read_input(spark, tables_dir, "chart_entries"))


def chart_size_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag charts whose row count suggests a partial or duplicate load."""
    return loads.find_chart_size_anomalies(
        read_input(spark, tables_dir, "chart_entries")
    )
