"""Ingestion queries over a directory of input tables. Files land in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.ingest import chart_files, routing, runs, staging
from trendlake.scratch import scratch_path
from trendlake.sources.inputs import read_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.table import create_scratch_table


def ingest_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and land the staged chart files, and return the records from accepted files."""
    zone = LandingZone(spark, scratch_path(spark, "raw"))
    return runs.ingest_chart_files(read_input(spark, tables_dir, "staged_files"), zone)


def ingest_category_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and land the staged category files, and return the categories from accepted files."""
    zone = LandingZone(spark, scratch_path(spark, "raw"))
    return runs.ingest_category_files(
        read_input(spark, tables_dir, "staged_files"), zone
    )


def ingest_run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every run, and return a per-run manifest of accepted files and failed regions."""
    zone = LandingZone(spark, scratch_path(spark, "raw"))
    return runs.ingest_runs(read_input(spark, tables_dir, "staged_files"), zone)


def route_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue job requests from the file events, and return the route of every file."""
    routes_df = routing.route_events(read_input(spark, tables_dir, "file_events"))
    requests_table = create_scratch_table(spark, "job_requests")
    skipped_table = create_scratch_table(spark, "skipped_files")
    routing.dispatch(routes_df, requests_table, skipped_table)
    return routes_df.drop("sent_at")


def region_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report, per run, which regions delivered a chart file, a category file, both or neither."""
    return staging.build_inventory(read_input(spark, tables_dir, "staged_files"))


def region_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the region from each file name, and flag the files that ingestion would skip."""
    return staging.derive_staging_keys(read_input(spark, tables_dir, "staged_files"))


def csv_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the missing, unexpected and reordered columns of each staged CSV file."""
    return chart_files.audit_headers(read_input(spark, tables_dir, "staged_files"))


def rejected_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the staged files that fail validation and their errors, without landing any files."""
    return runs.find_rejected_files(read_input(spark, tables_dir, "staged_files"))
