"""Engagement rates, tiers and outliers, and their breakdown by publishing attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import percent
from trendlake.functions.measures import engagement_tier
from trendlake.operators.joins import lookup
from trendlake.operators.quantiles import exact_quantiles
from trendlake.plans.chart_rows import get_latest_entries
from trendlake.schemas import CATEGORY_KEY, ENTRY_KEY
from trendlake.scratch import materialize

# Fixed-point scale for the rounded rate, a percentage with four decimal places.
_UNITS_PER_PERCENT = 10_000

# Rates this close to the outlier fence are treated as equal to it, to allow for rounding error.
_FENCE_TOLERANCE = 1e-9


def compute_rounded_rates(df: DataFrame) -> DataFrame:
    """Compute the engagement rate to four decimal places and its tier using strict thresholds.

    Views are clamped to at least 1. Integer arithmetic detects exact ties for half-even rounding.
    """
    interactions = (
        F.col("likes").cast("decimal(20)") + F.col("dislikes") + F.col("comment_count")
    )
    dividend = interactions * (100 * _UNITS_PER_PERCENT)
    divisor = F.greatest("views", F.lit(1))
    remainder = F.col("rest")
    quotient = F.col("units")
    rounds_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (quotient % 2 != 0)
    )
    rate = (quotient + rounds_up.cast("int")).cast("double") / _UNITS_PER_PERCENT
    return (
        df.withColumn("rest", F.pmod(dividend, divisor))
        .withColumn("units", ((dividend - remainder) / divisor).cast("decimal(30)"))
        .select(*ENTRY_KEY, "processed_at", rate.alias("engagement_rate"))
        .withColumn(
            "strict_tier", engagement_tier(F.col("engagement_rate"), strict=True)
        )
    )


def summarize_by_publish_time(df: DataFrame) -> DataFrame:
    """Summarize views, engagement and time to trend by region, weekday (Sunday is 1) and UTC hour."""
    published_df = df.filter("published_at IS NOT NULL")
    return published_df.groupBy("region", "publish_day_of_week", "publish_hour").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.avg("views").alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
    )


def compute_tier_distribution(df: DataFrame) -> DataFrame:
    """Compute the engagement tier distribution per region and content type (description length)."""
    group_cols = ["region", "content_type"]
    tiers_df = df.groupBy(*group_cols, "engagement_tier").agg(
        F.count("*").alias("row_count"),
        F.avg("views").alias("avg_views"),
        F.count_if(F.col("comments_disabled") | F.col("ratings_disabled")).alias(
            "restricted_rows"
        ),
    )
    share = percent(
        "row_count", F.sum("row_count").over(Window.partitionBy(*group_cols))
    )
    return tiers_df.select(
        *group_cols,
        "engagement_tier",
        "row_count",
        "avg_views",
        share.alias("share_pct"),
        "restricted_rows",
    )


def summarize_by_title_length(
    categorized_first_entries_df: DataFrame, bucket_width: int = 10
) -> DataFrame:
    """Compute exact median first-day views and engagement per category and title length bucket."""
    group_cols = ["category_title", "length_from"]
    title_length = F.col("title_length")
    views = F.col("views").cast("double")
    stacked_measures = F.stack(
        F.lit(2), F.lit(True), views, F.lit(False), "engagement_rate"
    )
    values_df = categorized_first_entries_df.filter(title_length.isNotNull()).select(
        "category_title",
        (title_length - title_length % bucket_width).alias("length_from"),
        stacked_measures.alias("is_views", "value"),
    )
    medians_df = exact_quantiles(
        materialize(values_df, "debuts"),
        [*group_cols, "is_views"],
        "value",
        {"median": 0.5},
    )
    is_views = F.col("is_views")
    median = F.col("median")
    return medians_df.groupBy(*group_cols).agg(
        F.max("row_count").alias("videos"),
        F.max(F.when(is_views, median)).alias("median_views"),
        F.max(F.when(~is_views, median)).alias("median_engagement_rate"),
    )


def find_outliers(df: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find entries with engagement above Q3 + ``iqr_multiplier`` * IQR for their region and category."""
    entries_df = get_latest_entries(df, "category_id", "engagement_rate", "views")
    valid_df = entries_df.filter("views > 0 AND engagement_rate IS NOT NULL").drop(
        "views"
    )
    rates_df = materialize(valid_df, "rates")
    quartiles_df = exact_quantiles(
        rates_df, CATEGORY_KEY, "engagement_rate", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences_df = materialize(
        quartiles_df.select(*CATEGORY_KEY, upper_fence.alias("upper_fence")), "fences"
    )
    joined_df = lookup(rates_df, fences_df, CATEGORY_KEY, "inner")
    return joined_df.filter(
        F.col("engagement_rate") - F.col("upper_fence") > _FENCE_TOLERANCE
    )
