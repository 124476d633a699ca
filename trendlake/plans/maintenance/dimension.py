"""Upserts, SCD Type 2 history and as-of joins for the category dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup, union_all
from trendlake.plans.chart_rows import get_latest_entries, filter_known_region_and_date
from trendlake.plans.warehouse.categories import (
    MAPPING_COLUMNS,
    explode_categories,
    get_latest_mapping,
)
from trendlake.schemas import CATEGORY_KEY
from trendlake.scratch import materialize
from trendlake.sources.table import ParquetTable


def merge_mapping(
    existing: DataFrame, documents: DataFrame, table: ParquetTable
) -> DataFrame:
    """Upsert documents into ``existing``, write to ``table``, and return each row with its action.

    Nothing is deleted, and only inserted and updated rows get a new ``processed_at`` timestamp.
    ``existing`` may be a scan of ``table`` itself.
    """
    attributes = F.struct("category_title", "is_assignable")
    combined = union_all(
        existing.select(*CATEGORY_KEY, attributes.alias("old"), "processed_at"),
        get_latest_mapping(documents).select(*CATEGORY_KEY, attributes.alias("new")),
    )
    paired = combined.groupBy(*CATEGORY_KEY).agg(
        *[F.max(name).alias(name) for name in ("old", "new", "processed_at")]
    )
    old_values = F.col("old")
    merged_values = F.coalesce("new", "old")
    action = (
        F.when(old_values.isNull(), "inserted")
        .when(F.isnull("new"), "kept")
        .when(merged_values == old_values, "unchanged")
        .otherwise("updated")
    )
    processed_at = F.when(merged_values == old_values, F.col("processed_at")).otherwise(
        F.current_timestamp()
    )
    changes = paired.select(
        *CATEGORY_KEY,
        merged_values["category_title"].alias("category_title"),
        merged_values["is_assignable"].alias("is_assignable"),
        old_values["category_title"].alias("previous_title"),
        action.alias("action"),
        processed_at.alias("processed_at"),
    )
    merged = materialize(changes, "dimension")
    table.rewrite_partitions(merged.select(*MAPPING_COLUMNS, "processed_at"))
    return merged.drop("processed_at")


def get_daily_titles(documents: DataFrame) -> DataFrame:
    """Return one title per region, category and ingestion date, taking the minimum on conflicts."""
    categories = explode_categories(documents).dropna(
        subset=[*CATEGORY_KEY, "category_title"]
    )
    by_day = categories.groupBy(
        *CATEGORY_KEY, F.col("ingestion_date").alias("title_date")
    )
    return by_day.agg(F.min("category_title").alias("category_title"))


def build_title_history(documents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 title history. ``valid_to`` is exclusive, and null for current rows."""
    category_window = Window.partitionBy(*CATEGORY_KEY).orderBy("title_date")
    return (
        get_daily_titles(documents)
        .withColumn("before", F.lag("category_title").over(category_window))
        .filter(~F.equal_null("category_title", "before"))
        .select(
            *CATEGORY_KEY,
            F.row_number().over(category_window).alias("version"),
            "category_title",
            F.col("title_date").alias("valid_from"),
            F.lead("title_date").over(category_window).alias("valid_to"),
        )
    )


def join_titles_as_of(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each entry to the latest category title ingested on or before its trending date.

    Titles are forward-filled once per category and date, so window size is bounded by the date
    range rather than the number of entries. The entries then need only an equi-join.
    """
    join_keys = [*CATEGORY_KEY, "trending_date"]
    entry_keys = filter_known_region_and_date(rows).select(*join_keys).distinct()
    daily_titles = get_daily_titles(documents).withColumn(
        "trending_date", F.col("title_date")
    )
    running_window = Window.partitionBy(*CATEGORY_KEY).orderBy("trending_date")
    forward_filled = union_all(entry_keys, daily_titles).select(
        *join_keys,
        F.last("category_title", ignorenulls=True)
        .over(running_window)
        .alias("category_title"),
        F.max("title_date").over(running_window).alias("title_date"),
    )
    effective_titles = materialize(forward_filled.distinct(), "titles")
    return lookup(
        get_latest_entries(rows, "category_id"),
        effective_titles,
        join_keys,
        key_source=rows,
    )
