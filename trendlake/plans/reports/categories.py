"""Category rankings and shares by region and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import percent, sum_if
from trendlake.functions.measures import with_year_month
from trendlake.operators.top import top_n
from trendlake.plans.chart_rows import (
    video_history_window,
    get_latest_entries,
    filter_known_region_and_date,
)
from trendlake.schemas import REGIONS

_REGION_MONTH = ["region", "year", "month"]
_DAYS_PER_WEEK = 7


def find_dominant_categories(categorized_df: DataFrame) -> DataFrame:
    """Return each region's most frequent category, its row share and its lead over the runner-up."""
    region_window = Window.partitionBy("region")
    rank_window = region_window.orderBy(F.desc("row_count"), "category_title")
    return (
        categorized_df.filter("region IS NOT NULL")
        .groupBy("region", "category_title")
        .agg(F.count("*").alias("row_count"), F.sum("views").alias("total_views"))
        .withColumn(
            "share_pct", percent("row_count", F.sum("row_count").over(region_window))
        )
        .filter("category_title IS NOT NULL")
        .withColumns(
            {
                "runner_up": F.lead("category_title").over(rank_window),
                "lead_rows": F.col("row_count") - F.lead("row_count").over(rank_window),
                "place": F.row_number().over(rank_window),
            }
        )
        .filter("place = 1")
        .drop("place")
    )


def find_cross_region_leaders(
    categorized_df: DataFrame, max_rank: int = 5, min_regions: int = 3
) -> DataFrame:
    """Find categories in a month's top ``max_rank`` in at least ``min_regions`` regions."""
    valid_df = filter_known_region_and_date(categorized_df).filter(
        "category_title IS NOT NULL"
    )
    counts_df = valid_df.groupBy(*_REGION_MONTH, "category_title").count()
    return (
        top_n(
            counts_df,
            _REGION_MONTH,
            [F.desc("count"), "category_title"],
            max_rank,
            "place",
        )
        .groupBy("year", "month", "category_title")
        .agg(
            F.count("*").cast("int").alias("region_count"),
            F.array_join(F.sort_array(F.collect_list("region")), ",").alias("regions"),
            F.min("place").alias("best_rank"),
            F.sum("count").alias("row_count"),
        )
        .filter(F.col("region_count") >= min_regions)
    )


def pivot_shares_by_region(categorized_df: DataFrame) -> DataFrame:
    """Pivot each category's share of a region's rows into one column per ingested region.

    A share is 0 where the category does not occur, and null where the region has no rows at all.
    """
    counts_df = (
        categorized_df.filter(F.col("region").isin(REGIONS))
        .groupBy("category_title", "region")
        .count()
    )
    pivoted_df = (
        counts_df.groupBy("category_title")
        .pivot("region", REGIONS)
        .sum("count")
        .fillna(0)
    )
    region_totals = pivoted_df.agg(
        F.struct([F.sum(region).alias(region) for region in REGIONS])
    ).scalar()
    return pivoted_df.withColumn("totals", region_totals).select(
        "category_title",
        sum(F.col(region) for region in REGIONS).alias("row_count"),
        *[
            percent(region, f"totals.{region}").alias(f"{region.lower()}_pct")
            for region in REGIONS
        ],
    )


def compute_share_shift(categorized_df: DataFrame) -> DataFrame:
    """Compare each category's share of a region's entries month over month."""
    month_start = F.trunc("trending_date", "month").alias("start")
    grouped = get_latest_entries(categorized_df, "category_title").groupBy(
        "region", month_start, "category_title"
    )
    zero = F.lit(0).cast("long")
    next_month = F.add_months("start", 1)
    stacked_months = F.stack(
        F.lit(2), "start", "count", zero, next_month, zero, "count"
    )
    month_window = Window.partitionBy("region", "start")
    comparison_df = (
        grouped.count()
        .select(
            "region", "category_title", stacked_months.alias("start", "now", "before")
        )
        .groupBy("region", "start", "category_title")
        .agg(F.sum("now").alias("entries"), F.sum("before").alias("previous_entries"))
        .withColumn("total", F.sum("entries").over(month_window))
        .withColumn("previous_total", F.sum("previous_entries").over(month_window))
        .filter("total > 0 AND previous_total > 0")
    )
    # Cross-multiply to compare the shares without rounding error.
    current = F.col("entries").cast("decimal(18)") * F.col("previous_total")
    previous = F.col("previous_entries").cast("decimal(18)") * F.col("total")
    return comparison_df.select(
        "region",
        F.year("start").alias("year"),
        F.month("start").alias("month"),
        "category_title",
        "entries",
        "previous_entries",
        percent("entries", "total").alias("share_pct"),
        percent("previous_entries", "previous_total").alias("previous_share_pct"),
        F.when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("same")
        .alias("direction"),
    )


def compute_rolling_week_stats(categorized_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day entries, distinct videos and mean views per region, category and date.

    Each entry represents its video until the video's next entry, for at most a week. This makes the
    distinct count additive, so only daily totals, not entries, are exploded over the seven days.
    """
    series_key = ["region", "category_title"]
    age = F.col("age")
    next_date = F.lead("trending_date").over(video_history_window("category_title"))
    daily_df = (
        get_latest_entries(categorized_df, "category_title", "views")
        .withColumn(
            "stands_for",
            F.least(F.datediff(next_date, "trending_date"), F.lit(_DAYS_PER_WEEK)),
        )
        .groupBy(*series_key, "trending_date", "stands_for")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("views").cast("double")).alias("views"),
        )
    )
    return (
        daily_df.withColumn("age", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(*series_key, F.date_add("trending_date", age).alias("trending_date"))
        .agg(
            sum_if(age == 0, "count").alias("entries"),
            F.sum("count").alias("entries_7d"),
            sum_if(age < F.col("stands_for"), "count").alias("videos_7d"),
            (F.sum("views") / F.sum("count")).alias("avg_views_7d"),
        )
        .filter("entries > 0")
    )


def get_top_videos(categorized_df: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top ``max_rank`` videos by peak views per region, month and category."""
    group_cols = [*_REGION_MONTH, "category_title"]
    entries_df = with_year_month(
        get_latest_entries(categorized_df, "category_title", "views")
    )
    peaks_df = entries_df.groupBy(*group_cols, "video_id").agg(
        F.max("views").alias("peak_views"),
        F.max_by("trending_date", _peak_views_sort_key()).alias("peak_date"),
        F.count("*").cast("int").alias("chart_days"),
    )
    top_df = top_n(
        peaks_df,
        group_cols,
        [F.desc("peak_views"), "video_id"],
        max_rank,
        "category_rank",
    )
    return top_df.select(
        *group_cols,
        "category_rank",
        "video_id",
        "peak_views",
        "peak_date",
        "chart_days",
    )


def _peak_views_sort_key() -> Column:
    return F.struct("views", -F.unix_date("trending_date"))
