"""Chart movement reports: video lifecycles, rank changes, streaks, turnover and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import sum_if
from trendlake.functions.measures import with_year_month
from trendlake.operators.quantiles import exact_quantiles
from trendlake.operators.ranking import SkewSafeWindow
from trendlake.operators.sizing import measure_group_sizes
from trendlake.operators.top import top_n
from trendlake.plans.chart_rows import (
    chart_order,
    video_history_window,
    get_latest_entries,
    filter_known_region_and_date,
)
from trendlake.schemas import CHART_KEY, ENTRY_KEY
from trendlake.scratch import materialize


def rank_entries(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest entries with their views, ``extra_cols`` and rank within their chart."""
    entries_df = get_latest_entries(df, "views", *extra_cols)
    chart_sizes = measure_group_sizes(filter_known_region_and_date(df), CHART_KEY)
    chart_window = SkewSafeWindow(entries_df, CHART_KEY, chart_order(), chart_sizes)
    return chart_window.row_number("trending_rank").result()


def summarize_lifecycles(df: DataFrame) -> DataFrame:
    """Summarize first and last chart dates, best rank and views gained per video and region."""
    trending_date = F.col("trending_date")
    first_views = F.min_by("views", trending_date)
    ranked_df = rank_entries(df, "days_to_trend", "title")
    return ranked_df.groupBy("video_id", "region").agg(
        F.min(trending_date).alias("first_date"),
        F.max(trending_date).alias("last_date"),
        F.count("*").cast("int").alias("chart_days"),
        F.min("trending_rank").alias("best_rank"),
        F.min_by(trending_date, F.struct("trending_rank", trending_date)).alias(
            "best_rank_date"
        ),
        first_views.alias("first_views"),
        (F.max_by("views", trending_date) - first_views).alias("views_gained"),
        F.min_by("days_to_trend", trending_date).alias("days_to_trend"),
        F.size(F.collect_set("title")).alias("titles"),
    )


def compute_rank_changes(df: DataFrame) -> DataFrame:
    """Compute each entry's change in rank and views since the video's previous entry in the region."""
    history_window = video_history_window()
    days_elapsed = F.col("days")
    changes_df = rank_entries(df).withColumns(
        {
            "days": F.datediff(
                "trending_date", F.lag("trending_date").over(history_window)
            ),
            "rank_change": F.lag("trending_rank").over(history_window)
            - F.col("trending_rank"),
            "views_gained": F.col("views") - F.lag("views").over(history_window),
        }
    )
    status = (
        F.when(days_elapsed.isNull(), "new")
        .when(days_elapsed == 1, "stayed")
        .otherwise("returned")
    )
    return changes_df.select(
        *ENTRY_KEY,
        "trending_rank",
        status.alias("status"),
        "rank_change",
        "views_gained",
        (F.col("views_gained") / days_elapsed).alias("gain_per_day"),
    )


def find_streaks(df: DataFrame) -> DataFrame:
    """Find each run of consecutive chart days per video and region, with the gap preceding it."""
    is_streak_start = ~F.col("away").eqNullSafe(0)
    return (
        _get_appearances(df)
        .withColumn("away", F.datediff("trending_date", "last_seen") - 1)
        .withColumn(
            "streak_number",
            F.count_if(is_streak_start).over(video_history_window()).cast("int"),
        )
        .groupBy("video_id", "region", "streak_number")
        .agg(
            F.min("trending_date").alias("start_date"),
            F.max("trending_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max(F.nullifzero("away")).alias("days_away"),
        )
    )


def compute_turnover(df: DataFrame) -> DataFrame:
    """Count the videos that stayed, entered and dropped out since the region's previous chart."""
    region_window = Window.partitionBy("region").orderBy(F.unix_date("trending_date"))
    preceding_window = region_window.rangeBetween(Window.unboundedPreceding, -1)
    stayed = F.col("stayed")
    return (
        _get_appearances(df)
        .groupBy(*CHART_KEY, "last_seen")
        .count()
        .withColumn("previous_date", F.max("trending_date").over(preceding_window))
        .groupBy(*CHART_KEY, "previous_date")
        .agg(
            F.sum("count").alias("videos"),
            sum_if(F.col("last_seen") == F.col("previous_date"), "count").alias(
                "stayed"
            ),
        )
        .withColumn("entered", F.col("videos") - stayed)
        .withColumn("dropped", F.lag("videos", default=0).over(region_window) - stayed)
    )


def compute_retention(categorized_df: DataFrame, max_days: int = 14) -> DataFrame:
    """Compute cohort retention per category, 1 to ``max_days`` days after a video first charts.

    A video counts toward a day offset only if the data extends to that date.
    """
    history_window = video_history_window()
    age = F.col("age")
    cohorts_df = (
        get_latest_entries(categorized_df, "category_title")
        .withColumn("category_title", F.first("category_title").over(history_window))
        .withColumn("start", F.first("trending_date").over(history_window))
        .withColumn("age", F.datediff("trending_date", "start"))
        .filter(age <= max_days)
        .groupBy("category_title", "start", "age")
        .count()
    )
    # A first entry is in the denominator of every offset; a later entry counts only for its own.
    offsets = F.when(age == 0, F.sequence(F.lit(1), F.lit(max_days))).otherwise(
        F.array(age)
    )
    max_date = (
        filter_known_region_and_date(categorized_df)
        .agg(F.max("trending_date"))
        .scalar()
    )
    return (
        cohorts_df.withColumn("day_offset", F.explode(offsets))
        .filter(F.date_add("start", "day_offset") <= max_date)
        .groupBy("category_title", "day_offset")
        .agg(
            sum_if(age == 0, "count").alias("starts"),
            sum_if(age > 0, "count").alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("starts"))
    )


def time_to_trend(categorized_df: DataFrame) -> DataFrame:
    """Compute exact quantiles of days from publication to first chart entry per region and category.

    Each video counts once per region, under the category of its first entry there. A mean over all
    rows would be skewed by long chart runs and by rare videos that trend years after publication.
    """
    first_entries_df = (
        get_latest_entries(categorized_df, "category_title", "days_to_trend")
        .groupBy("video_id", "region")
        .agg(
            F.min_by("category_title", "trending_date").alias("category_title"),
            F.min_by("days_to_trend", "trending_date").alias("days"),
        )
        .drop("video_id")
    )
    probabilities = {"median_days": 0.5, "p90_days": 0.9}
    group_cols = ["region", "category_title"]
    quantiles_df = exact_quantiles(
        materialize(first_entries_df, "starts"), group_cols, "days", probabilities
    )
    return quantiles_df.withColumnRenamed("row_count", "videos")


def compute_rank_thresholds(df: DataFrame, rank: int = 10) -> DataFrame:
    """Summarize the views at ``rank`` per region and month, skipping charts with fewer entries."""
    top_entries_df = top_n(
        get_latest_entries(df, "views"), CHART_KEY, chart_order(), rank, "place"
    )
    cutoff_entries_df = with_year_month(top_entries_df.filter(F.col("place") == rank))
    return cutoff_entries_df.groupBy("region", "year", "month").agg(
        F.count("*").alias("charts"),
        F.min("views").alias("lowest_views"),
        F.median("views").alias("median_views"),
        F.max("views").alias("highest_views"),
    )


def find_title_changes(df: DataFrame) -> DataFrame:
    """Find each title change per video and region, with the daily view gain before and after.

    The interval in which the title changed is excluded from both gains. Null titles are skipped
    when detecting changes.
    """
    history_window = video_history_window()
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    days_elapsed = F.datediff(
        "trending_date", F.lag("trending_date").over(history_window)
    )
    return (
        get_latest_entries(df, "title", "views")
        .withColumn(
            "gain",
            (F.col("views") - F.lag("views").over(history_window)) / days_elapsed,
        )
        .select(
            *ENTRY_KEY,
            F.last("title", ignorenulls=True).over(preceding_window).alias("old_title"),
            F.col("title").alias("new_title"),
            F.lag("gain").over(history_window).alias("gain_before"),
            F.lead("gain").over(history_window).alias("gain_after"),
        )
        .filter("old_title != new_title")
    )


def _get_appearances(df: DataFrame) -> DataFrame:
    """Return each video's distinct chart dates per region, with the previous one as ``last_seen``."""
    entry_keys_df = filter_known_region_and_date(df).select(*ENTRY_KEY).distinct()
    return entry_keys_df.withColumn(
        "last_seen", F.lag("trending_date").over(video_history_window())
    )
