"""Warehouse queries over a directory of input tables. Each writes to a new scratch directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.measures import with_year_month
from trendlake.plans.chart_rows import (
    blank_region_to_null,
    read_categories,
    read_rows_with_category_title,
)
from trendlake.plans.ingest.runs import ingest_runs
from trendlake.plans.reports import saved
from trendlake.plans.warehouse import categories, clean
from trendlake.plans.warehouse.lake import Lake
from trendlake.scratch import scratch_path
from trendlake.session import run_concurrently
from trendlake.sources.inputs import read_input
from trendlake.sources.landing import LandingZone

_ENRICHED_COLUMNS = [
    "region",
    "trending_date",
    "trending_rank",
    "video_id",
    "processed_at",
    "channel_title",
    "category_id",
    "category_title",
    "views",
    "engagement_rate",
    "days_to_trend",
    "publish_hour",
    "publish_day_of_week",
    "views_per_day",
    "category_rank",
    "channel_trending_count",
    "views_percentile",
    "engagement_tier",
    "content_type",
]


def clean_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the clean job on the raw CSV files and return the resulting fact table."""
    landing_zone, lake = _create_scratch_zones(spark)
    landing_zone.restore_records(read_input(spark, tables_dir, "landed_videos"))
    clean.run_clean_job(landing_zone.read_records(), lake["trending_videos"])
    return lake["trending_videos"].read().select(*clean.FACT_COLUMNS)


def category_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the latest version of each region's categories."""
    _, lake = _create_scratch_zones(spark)
    categories.write_mapping(read_input(spark, tables_dir, "landed_categories"), lake)
    return lake["category_mapping"].read().select(*categories.MAPPING_COLUMNS)


def global_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the global category list, with the regions where each is available."""
    _, lake = _create_scratch_zones(spark)
    mapping_df = categories.get_latest_mapping(
        read_input(spark, tables_dir, "landed_categories")
    )
    categories.write_global_categories(mapping_df, lake)
    return lake["global_categories"].read().drop("processed_at")


def catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register the fact and category tables, then count rows per partition via SQL."""
    _, lake = _create_scratch_zones(spark)
    facts_df = with_year_month(read_input(spark, tables_dir, "chart_entries"))
    mapping_df = read_categories(spark, tables_dir)
    run_concurrently(
        spark,
        lambda: lake["trending_videos"].overwrite(blank_region_to_null(facts_df)),
        lambda: lake["category_mapping"].overwrite(blank_region_to_null(mapping_df)),
    )
    database = _scratch_database_name()
    lake.register(database)
    return spark.sql(f"""
        SELECT 'trending_videos' AS table_name, year, month, region, count(*) AS row_count
        FROM {database}.trending_videos GROUP BY year, month, region
        UNION ALL
        SELECT 'category_mapping', NULL, NULL, region, count(*)
        FROM {database}.category_mapping GROUP BY region""")


def _create_scratch_zones(spark: SparkSession) -> tuple[LandingZone, Lake]:
    root = scratch_path(spark, "lake")
    return LandingZone(spark, f"{root}/raw"), Lake(spark, f"{root}/processed")


def _scratch_database_name() -> str:
    return f"trendlake_{uuid.uuid4().hex}"
