"""The three standard reports built from the enriched table."""

import functools
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import percent
from trendlake.operators.top import top_n
from trendlake.plans.chart_rows import chart_order
from trendlake.plans.warehouse.lake import Lake
from trendlake.plans.warehouse.summary import monthly_summary
from trendlake.schemas import CHART_KEY
from trendlake.session import run_concurrently

TOP_RANKS = 10
RECENT_DAYS = 30
MIN_YEAR = 2024

# Metrics averaged in the engagement report, mapped to their number of decimal places.
_ENGAGEMENT_DECIMALS = {
    "views": 0,
    "engagement_rate": 2,
    "like_ratio": 1,
    "days_to_trend": 1,
    "tag_count": 1,
    "title_length": 0,
}


def get_latest_chart_day(df: DataFrame) -> date | None:
    """Return the latest trending date, used as the as-of date for historical data."""
    return df.agg(F.max("trending_date")).first()[0]


def build_top_trending(
    df: DataFrame,
    as_of: date | None = None,
    lookback_days: int = RECENT_DAYS,
    max_rank: int = TOP_RANKS,
) -> DataFrame:
    """Return each chart's top rows since ``lookback_days`` before ``as_of`` (default: today).

    Uses the ``trending_rank`` column if present; otherwise ranks only the top ``max_rank`` rows.
    """
    start_date = (as_of or datetime.now(UTC).date()) - timedelta(days=lookback_days)
    # The year/month predicate is redundant with the date filter but enables partition pruning.
    partition_filter = (
        F.col("year") * 12 + F.col("month") >= start_date.year * 12 + start_date.month
    )
    recent_df = df.filter(partition_filter & (F.col("trending_date") >= start_date))
    if "trending_rank" in df.columns:
        top_df = recent_df.filter(F.col("trending_rank") <= max_rank)
    else:
        top_df = top_n(
            recent_df, CHART_KEY, chart_order("processed_at"), max_rank, "trending_rank"
        )
    return top_df.select(
        "region",
        "trending_rank",
        "title",
        "channel_title",
        "category_title",
        "views",
        "likes",
        "comment_count",
        "engagement_rate",
        "like_ratio",
        "days_to_trend",
        "trending_date",
    ).orderBy(F.asc_nulls_last("region"), F.desc("trending_date"), "trending_rank")


def build_engagement_analysis(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Average the view, engagement and metadata metrics per region and category.

    Rows are sorted by region, then by descending engagement rate.
    """
    avg_exprs = [
        F.round(F.avg(metric), decimals).alias(f"avg_{metric}")
        for metric, decimals in _ENGAGEMENT_DECIMALS.items()
    ]
    return (
        df.filter(F.col("year") >= min_year)
        .groupBy("region", "category_title")
        .agg(F.count("*").alias("video_count"), *avg_exprs)
        .orderBy(F.asc_nulls_last("region"), F.desc("avg_engagement_rate"))
    )


def build_category_trends(df: DataFrame) -> DataFrame:
    """Compute each category's monthly volume, engagement and regional share, latest month first."""
    region_month_total = F.sum("video_count").over(
        Window.partitionBy("year", "month", "region")
    )
    report_df = monthly_summary(df).select(
        "year",
        "month",
        "region",
        "category_title",
        F.col("video_count").alias("trending_video_count"),
        "total_views",
        F.round("avg_engagement_rate", 2).alias("avg_engagement"),
        "unique_channels",
        F.round(percent("video_count", region_month_total), 1).alias(
            "category_share_pct"
        ),
    )
    return report_df.orderBy(
        F.desc("year"),
        F.desc("month"),
        F.asc_nulls_last("region"),
        F.desc("trending_video_count"),
    )


def save_reports(
    enriched_df: DataFrame,
    lake: Lake,
    as_of: date | None = None,
    min_year: int = MIN_YEAR,
) -> dict[str, DataFrame]:
    """Overwrite the three reports under ``reports/`` and return them read back from storage."""
    reports = {
        "top_trending": build_top_trending(enriched_df, as_of),
        "engagement_analysis": build_engagement_analysis(enriched_df, min_year),
        "category_trends": build_category_trends(enriched_df),
    }

    def save_report(name: str) -> DataFrame:
        path = (lake.root / "reports" / name).path
        reports[name].write.mode("overwrite").parquet(path)
        return lake.spark.read.schema(reports[name].schema).parquet(path)

    saved_dfs = run_concurrently(
        lake.spark, *[functools.partial(save_report, name) for name in reports]
    )
    return dict(zip(reports, saved_dfs, strict=True))
