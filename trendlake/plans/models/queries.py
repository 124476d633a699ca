"""Model queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.chart_rows import get_first_appearances, read_rows
from trendlake.plans.models import first_day, outlook, segments, text, themes


def views_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress first-day views on title length, tag count and publishing time."""
    return first_day.fit_views_regression(
        get_first_appearances(read_rows(spark, tables_dir))
    )


def engagement_tier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the engagement tier of recent videos from features known at publish time."""
    return first_day.predict_tiers(get_first_appearances(read_rows(spark, tables_dir)))


def category_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a category for recent and uncategorised videos from their text and tags."""
    return text.suggest_categories(get_first_appearances(read_rows(spark, tables_dir)))


def next_day_views_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each recent entry's views from the preceding days."""
    return outlook.forecast_views(read_rows(spark, tables_dir))


def region_breakout_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict from first-day features how likely each recent video is to chart in more regions."""
    return outlook.predict_breakouts(read_rows(spark, tables_dir))


def channel_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster channels into five segments by video count, views and engagement."""
    return segments.cluster_channels(read_rows(spark, tables_dir))


def content_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover themes in video text and tags, and track their share by region and month."""
    return themes.compute_theme_trends(read_rows(spark, tables_dir))
