"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.chart_rows import (
    get_first_appearances,
    read_categories,
    read_rows,
    read_rows_with_category_title,
    with_category_title,
)
from trendlake.plans.reports import (
    categories,
    channels,
    correlation,
    dashboard,
    engagement,
    movement,
    regions,
    saved,
    views,
)
from trendlake.schemas import MONTH_PARTITIONS
from trendlake.sources.table import create_scratch_table


def top_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each chart's top ten rows by views for the last 30 days of data."""
    df = read_rows(spark, tables_dir)
    categorized_df = with_category_title(df, read_categories(spark, tables_dir))
    return saved.build_top_trending(
        categorized_df, as_of=saved.get_latest_chart_day(df)
    )


def engagement_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the view, engagement and metadata metrics per region and category since 2024."""
    return saved.build_engagement_analysis(
        read_rows_with_category_title(spark, tables_dir)
    )


def category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category's monthly volume, engagement and regional share."""
    return saved.build_category_trends(read_rows_with_category_title(spark, tables_dir))


def dominant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each region's top category and the size of its lead."""
    return categories.find_dominant_categories(
        read_rows_with_category_title(spark, tables_dir)
    )


def cross_region_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the categories in the monthly top five of at least three regions."""
    return categories.find_cross_region_leaders(
        read_rows_with_category_title(spark, tables_dir)
    )


def category_region_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot category shares into one column per region."""
    return categories.pivot_shares_by_region(
        read_rows_with_category_title(spark, tables_dir)
    )


def category_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the month-over-month change in each category's share."""
    return categories.compute_share_shift(
        read_rows_with_category_title(spark, tables_dir)
    )


def rolling_category_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling seven-day entries, videos and mean views per region, category and day."""
    return categories.compute_rolling_week_stats(
        read_rows_with_category_title(spark, tables_dir)
    )


def category_top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three videos by views per region, month and category."""
    return categories.get_top_videos(read_rows_with_category_title(spark, tables_dir))


def region_video_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of the trending videos for each pair of regions."""
    return regions.compute_video_overlap(read_rows(spark, tables_dir))


def cross_region_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the videos that trend in one region after another, and measure the lag in days."""
    return regions.compute_cross_region_spread(read_rows(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return totals and subtotals by region, month and category."""
    table = create_scratch_table(spark, "dashboard_cube")
    table.overwrite(dashboard.cube(read_rows_with_category_title(spark, tables_dir)))
    return table.read()


def approx_unique_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-chart sketches and estimate distinct channel and video counts from them."""
    table = create_scratch_table(spark, "daily_sketches", MONTH_PARTITIONS)
    table.overwrite(dashboard.build_daily_sketches(read_rows(spark, tables_dir)))
    return dashboard.estimate_distinct_counts(table.read())


def views_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of views across chart rows."""
    return views.compute_exact_p90(read_rows(spark, tables_dir))


def approx_views_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of views per region and category."""
    return views.estimate_percentiles(read_rows_with_category_title(spark, tables_dir))


def engagement_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rates to four decimals with views floored at 1, and tier by exclusive thresholds."""
    return engagement.compute_rounded_rates(read_rows(spark, tables_dir))


def publish_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize video performance by publish weekday and hour."""
    return engagement.summarize_by_publish_time(read_rows(spark, tables_dir))


def engagement_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the engagement tier distribution for long, standard and minimal descriptions."""
    return engagement.compute_tier_distribution(read_rows(spark, tables_dir))


def title_length_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare median first-day performance by title length within each category."""
    return engagement.summarize_by_title_length(
        get_first_appearances(read_rows_with_category_title(spark, tables_dir))
    )


def engagement_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the entries whose engagement is an outlier for their region and category."""
    return engagement.find_outliers(read_rows(spark, tables_dir))


def engagement_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate hour, title length and tag count with performance, overall and per region."""
    return correlation.compute_pearson(read_rows(spark, tables_dir))


def engagement_rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Spearman correlations on first appearances, so viral videos cannot dominate."""
    return correlation.compute_spearman(
        get_first_appearances(read_rows(spark, tables_dir))
    )


def channel_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the channels in each region by chart entry count."""
    return channels.build_leaderboard(read_rows(spark, tables_dir))


def channel_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how concentrated chart entries are among channels, per region and month."""
    return channels.compute_concentration(read_rows(spark, tables_dir))


def channel_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify renamed channels by grouping channel titles that share videos."""
    return channels.group_renamed_channels(read_rows(spark, tables_dir))


def video_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each video's chart history per region."""
    return movement.summarize_lifecycles(read_rows(spark, tables_dir))


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each video's consecutive trending streaks and the gaps between them."""
    return movement.find_streaks(read_rows(spark, tables_dir))


def daily_rank_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each entry's change in rank and views."""
    return movement.compute_rank_changes(read_rows(spark, tables_dir))


def chart_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the videos added and dropped between a region's consecutive charts."""
    return movement.compute_turnover(read_rows(spark, tables_dir))


def chart_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category's two-week retention curve."""
    return movement.compute_retention(read_rows_with_category_title(spark, tables_dir))


def time_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the days from publication to first chart appearance per region and category."""
    return movement.time_to_trend(read_rows_with_category_title(spark, tables_dir))


def top_ten_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the views needed to reach the daily top ten, per region and month."""
    return movement.compute_rank_thresholds(read_rows(spark, tables_dir))


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the videos retitled while trending, with their daily growth before and after."""
    return movement.find_title_changes(read_rows(spark, tables_dir))
