"""Ingest jobs. An invalid file is logged with its error and never blocks other regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.utc import utc_date
from trendlake.operators.joins import lookup
from trendlake.plans.ingest import category_files, chart_files
from trendlake.schemas import REGIONS
from trendlake.scratch import materialize
from trendlake.session import run_concurrently
from trendlake.sources.landing import LandingZone
from trendlake.sources.table import ParquetTable
from trendlake.sources.text_files import write_text_files

_RUN_AND_REGION = ["run_at", "region"]
_MANIFEST_PATH_TEMPLATE = "manifests/%s/ingestion_manifest-%d.json"


def get_ingest_log(zone: LandingZone) -> ParquetTable:
    """Return the ingest log table: one row per file attempt, with its row count and any error."""
    return ParquetTable(zone.spark, (zone.root / "ingest_log").path)


def ingest_chart_files(staged_files: DataFrame, zone: LandingZone) -> DataFrame:
    """Land the valid chart files, log every validation result, and return the landed records."""
    chart_parts = chart_files.parse(staged_files)
    results = materialize(chart_files.verdicts(chart_parts), "verdicts")
    accepted = chart_files.accepted(chart_parts, results)
    chart_files.land(accepted, zone)
    _log_validation_results(results, zone)
    return chart_files.explode_records(accepted)


def ingest_category_files(staged_files: DataFrame, zone: LandingZone) -> DataFrame:
    """Land the valid category files, log every validation result, and return landed categories."""
    category_docs = category_files.parse_files(staged_files)
    accepted = category_files.filter_accepted(category_docs)
    category_files.land_files(accepted, zone)
    _log_validation_results(category_files.validate_files(category_docs), zone)
    return category_files.landed_categories(accepted)


def ingest_runs(staged_files: DataFrame, zone: LandingZone) -> DataFrame:
    """Ingest a batch of runs, write a manifest for each, and return one summary row per run.

    A region's category file is skipped if its chart file failed validation. Manifests are written
    last, so every file a manifest lists as processed has already been landed.
    """
    chart_parts, category_docs = run_concurrently(
        zone.spark,
        lambda: chart_files.parse(staged_files),
        lambda: category_files.parse_files(staged_files),
    )
    chart_results = materialize(chart_files.verdicts(chart_parts), "verdicts")
    failed_regions = chart_results.filter("error IS NOT NULL").select(*_RUN_AND_REGION)
    eligible_docs = lookup(category_docs, failed_regions, _RUN_AND_REGION, "left_anti")
    results = chart_results.unionByName(category_files.validate_files(eligible_docs))

    manifests, *_ = run_concurrently(
        zone.spark,
        lambda: materialize(_build_manifests(staged_files, results), "manifests"),
        lambda: chart_files.land(
            chart_files.accepted(chart_parts, chart_results), zone
        ),
        lambda: category_files.land_files(
            category_files.filter_accepted(eligible_docs), zone
        ),
    )
    run_concurrently(
        zone.spark,
        lambda: _log_validation_results(results, zone),
        lambda: _write_manifests(manifests, zone),
    )
    processed = F.transform(
        "details.processed", lambda f: F.concat_ws(":", f["region"], f["type"])
    )
    return manifests.select(
        "run_at",
        "ingestion_date",
        "regions_processed",
        "errors",
        F.array_join(processed, ",").alias("processed"),
        F.array_join("details.errors.region", ",").alias("failed_regions"),
    )


def find_rejected_files(staged_files: DataFrame) -> DataFrame:
    """Validate each file independently and return the failures and errors. Nothing is landed."""
    chart_parts, category_docs = run_concurrently(
        staged_files.sparkSession,
        lambda: chart_files.parse(staged_files),
        lambda: category_files.parse_files(staged_files),
    )
    results = chart_files.verdicts(chart_parts).unionByName(
        category_files.validate_files(category_docs)
    )
    return results.filter("error IS NOT NULL").drop("row_count", "ingestion_date")


def _log_validation_results(results: DataFrame, zone: LandingZone) -> None:
    get_ingest_log(zone).append(results.withColumn("logged_at", F.current_timestamp()))


def _build_manifests(
    staged_files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Build one manifest per run, including runs in which no file was attempted.

    Manifest lists are in processing order and hold at most one entry per region and file type.
    """
    is_valid = F.isnull("error")
    attempts = validation_results.groupBy(
        *_RUN_AND_REGION, F.col("file_type").alias("type")
    ).agg(
        F.sum(F.when(is_valid, F.col("row_count"))).alias("row_count"),
        F.min("error").alias("error"),
    )
    region_order = F.array_position(F.lit(REGIONS), F.col("region"))

    def collect_entries(result_col: str) -> Column:
        entry = F.struct(
            region_order, F.struct("region", "type", result_col).alias("file")
        )
        return F.sort_array(F.collect_list(F.when(F.isnotnull(result_col), entry)))[
            "file"
        ]

    return (
        staged_files.select("run_at")
        .distinct()
        .unionByName(attempts, allowMissingColumns=True)
        .groupBy("run_at")
        .agg(
            collect_entries("row_count").alias("processed"),
            collect_entries("error").alias("errors"),
        )
        .select(
            "run_at",
            utc_date("run_at").alias("ingestion_date"),
            F.size("processed").alias("regions_processed"),
            F.size("errors").alias("errors"),
            F.struct("processed", "errors").alias("details"),
        )
    )


def _write_manifests(manifests: DataFrame, zone: LandingZone) -> None:
    date_str = F.col("ingestion_date").cast("string")
    write_text_files(
        manifests,
        zone.root,
        path=F.format_string(
            _MANIFEST_PATH_TEMPLATE, date_str, F.unix_micros("run_at")
        ),
        text=F.to_json(F.struct("*"), {"pretty": "true", "timeZone": "UTC"}),
    )
