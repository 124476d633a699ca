"""Shared helpers for the three grains at which reports count chart data.

* A *row* is any stored record, including duplicates.
* An *entry* is the latest version of a video's row for one region and trending date.
* A *first appearance* (or *debut*) is a video's earliest row.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.measures import with_measures
from trendlake.operators.joins import lookup
from trendlake.operators.top import SortOrder, keep_first
from trendlake.schemas import CATEGORY_KEY, ENTRY_KEY
from trendlake.sources.inputs import read_input


def read_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the chart rows and add their row-level measures."""
    return with_measures(read_input(spark, tables_dir, "chart_entries"))


def read_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the category dimension table."""
    return read_input(spark, tables_dir, "region_categories")


def read_rows_with_category_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the chart rows and add their measures and category titles."""
    return with_category_title(
        read_rows(spark, tables_dir), read_categories(spark, tables_dir)
    )


def with_category_title(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the region-specific category title to each row. Null join keys never match."""
    titles = categories.dropna(subset=CATEGORY_KEY).select(
        *CATEGORY_KEY, "category_title"
    )
    return lookup(df, titles, CATEGORY_KEY)


def blank_region_to_null(df: DataFrame) -> DataFrame:
    """Replace an empty ``region`` with null so that it is treated as unknown."""
    return df.replace("", None, "region")


def filter_known_region_and_date(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null region and trending date."""
    return df.filter("region IS NOT NULL AND trending_date IS NOT NULL")


def get_latest_entries(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per video, region and date, taking ``columns`` from the latest version.

    Rows that tie on ``processed_at`` are exact duplicates, so each column can be selected
    independently, and partial aggregation can combine versions before the shuffle.
    """
    latest_values = [F.max_by(name, "processed_at").alias(name) for name in columns]
    return filter_known_region_and_date(df).groupBy(*ENTRY_KEY).agg(*latest_values)


def get_first_appearances(df: DataFrame) -> DataFrame:
    """Return each video's first row, ordered by trending date, region and processing time."""
    order_by = ["trending_date", F.asc_nulls_last("region"), "processed_at"]
    return keep_first(df.filter("trending_date IS NOT NULL"), ["video_id"], order_by)


def chart_order(*tiebreakers: str) -> SortOrder:
    """Return the chart sort order: views descending, then video ID, then any ``tiebreakers``."""
    return [F.desc("views"), "video_id", *tiebreakers]


def video_history_window(*extra_keys: str) -> WindowSpec:
    """Return a window over a video's entries in one region, ordered by date.

    There is at most one entry per day, which bounds the partition size.
    """
    return Window.partitionBy("video_id", "region", *extra_keys).orderBy(
        "trending_date"
    )
