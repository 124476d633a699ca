"""Maintenance queries over a directory of input tables, run on copies in a new scratch location."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.measures import with_fact_measures, with_year_month
from trendlake.operators.joins import null_safe_join
from trendlake.plans.chart_rows import blank_region_to_null, read_categories, read_rows
from trendlake.plans.maintenance import dimension
from trendlake.plans.warehouse import clean
from trendlake.plans.warehouse.lake import Lake
from trendlake.schemas import ENTRY_KEY, FACT_PARTITIONS
from trendlake.scratch import materialize, scratch_path
from trendlake.session import run_concurrently
from trendlake.sources.inputs import read_input
from trendlake.sources.table import ParquetTable, create_scratch_table, layout_for_scan

REFRESH_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def merge_category_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed documents into the category dimension and return each row's action."""
    return dimension.merge_mapping(
        read_categories(spark, tables_dir),
        read_input(spark, tables_dir, "landed_categories"),
        create_scratch_table(spark, "category_mapping", ["region"]),
    )


def category_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the validity periods of each category title (SCD Type 2)."""
    table = create_scratch_table(spark, "category_title_history")
    table.overwrite(
        dimension.build_title_history(
            read_input(spark, tables_dir, "landed_categories")
        )
    )
    return table.read()


def category_title_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each chart entry to the category title in effect on its trending date."""
    return dimension.join_titles_as_of(
        read_input(spark, tables_dir, "chart_entries"),
        read_input(spark, tables_dir, "landed_categories"),
    )


def _overwrite_table(df: DataFrame, table: ParquetTable) -> int:
    return table.overwrite(df, layout_for_scan(df))
