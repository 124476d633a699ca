"""Row-level derived columns for chart data."""

import functools
from collections.abc import Callable, Mapping

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.utc import utc_date, utc_hour

# Minimum engagement rate (percent, inclusive by default) per tier; anything lower is "low".
ENGAGEMENT_TIERS = {"viral": 10, "high": 5, "medium": 2}

# Description length threshold (exclusive) per content type; anything else is "minimal".
CONTENT_TYPES = {"long_form": 1000, "standard": 200}

MeasureSet = Callable[[], dict[str, Column]]


def classify(
    value: Column, thresholds: Mapping[str, int], default: str, strict: bool
) -> Column:
    """Return the first label whose threshold is met (exceeded if ``strict``), else ``default``."""
    cases = [
        F.when(value > threshold if strict else value >= threshold, label)
        for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def engagement_tier(rate: Column, strict: bool = False) -> Column:
    """Map an engagement rate to its tier; a null rate maps to "low"."""
    return classify(rate, ENGAGEMENT_TIERS, "low", strict)


def with_year_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``trending_date``."""
    return _with_missing_measures(df, _year_month_columns)


def with_fact_measures(df: DataFrame) -> DataFrame:
    """Add the fact table's measures: lengths, engagement rate, like ratio, year and month."""
    return _with_missing_measures(df, _fact_measures)


def with_measures(df: DataFrame) -> DataFrame:
    """Add the fact and enrichment measures. Spark prunes any that a query does not use."""
    return _with_missing_measures(with_fact_measures(df), _enriched_measures)


def _with_missing_measures(df: DataFrame, build: MeasureSet) -> DataFrame:
    """Add only missing measures, so filters on stored ``year`` and ``month`` prune partitions."""
    existing_columns = set(df.columns)
    measures = _get_cached_measures(build, df.sparkSession.sparkContext)
    missing_measures = {
        name: expr for name, expr in measures.items() if name not in existing_columns
    }
    return df.withColumns(missing_measures) if missing_measures else df


@functools.lru_cache(maxsize=8)
def _get_cached_measures(
    build: MeasureSet, _context: SparkContext
) -> dict[str, Column]:
    """Build the measure expressions once per SparkContext, since nearly every query uses them."""
    return build()


def _year_month_columns() -> dict[str, Column]:
    return {"year": F.year("trending_date"), "month": F.month("trending_date")}


def _fact_measures() -> dict[str, Column]:
    views, likes = F.col("views"), F.col("likes")
    # Add the counts as doubles so that very large source values cannot overflow and fail the job.
    votes = likes.cast("double") + F.col("dislikes")
    engagements = votes + F.col("comment_count")
    return {
        "tag_count": F.array_size("tags_array"),
        "title_length": F.length("title"),
        "description_length": F.length("description"),
        "engagement_rate": F.when(views > 0, engagements / views * 100).otherwise(0.0),
        "like_ratio": F.when(votes > 0, likes / votes * 100).otherwise(0.0),
        **_year_month_columns(),
    }


def _enriched_measures() -> dict[str, Column]:
    publish_date = utc_date("published_at")
    days_to_trend = F.datediff("trending_date", publish_date)
    description_length = F.col("description_length")
    return {
        "days_to_trend": days_to_trend,
        "publish_hour": utc_hour("published_at"),
        "publish_day_of_week": F.dayofweek(publish_date),
        "views_per_day": F.col("views") / F.greatest(days_to_trend, F.lit(1)),
        "engagement_tier": engagement_tier(F.col("engagement_rate")),
        "content_type": classify(
            description_length, CONTENT_TYPES, "minimal", strict=True
        ),
    }
