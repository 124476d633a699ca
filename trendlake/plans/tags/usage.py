"""Frequency and performance metrics for individual tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.functions.terms import distinct_tags
from trendlake.operators.joins import lookup
from trendlake.operators.top import top_n
from trendlake.plans.chart_rows import get_latest_entries
from trendlake.scratch import materialize

# This many counters keep the frequent-items sketch's error below 0.03% of all tag occurrences.
_MAX_TRACKED_TAGS = 10_000
_DAYS_PER_WEEK = 7


def extract_unquoted_tags(raw_df: DataFrame) -> DataFrame:
    """Extract each video's tags from raw records, stripping only the surrounding quotes."""
    exploded_tags = F.posexplode(parsing.tag_list(F.col("tags"))).alias(
        "offset", "piece"
    )
    return (
        raw_df.filter("video_id != '' AND tags != ''")
        .groupBy("video_id", "tags")
        .count()
        .select("video_id", "count", exploded_tags)
        .groupBy("video_id", F.btrim("piece", F.lit('"')).alias("tag"))
        .agg(
            F.sum("count").alias("occurrences"),
            (F.min("offset") + 1).alias("first_position"),
        )
    )


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode ``tags_array`` into one row per distinct, normalized ``tag``.

    A video repeats its tags every day, so callers should deduplicate first to limit the fan-out.
    """
    return df.withColumn("tag", F.explode(distinct_tags())).drop("tags_array")


def summarize_tag_performance(df: DataFrame) -> DataFrame:
    """Compute entry, video and channel counts and mean views and engagement per region and tag.

    A video is counted only in its earliest version that has the tag. This turns the distinct video
    count into a sum and avoids the 3x row expansion that two distinct aggregates would cause.
    """
    agg_exprs = {
        "entries": F.count("*"),
        "views": F.sum(F.col("views").cast("double")),
        "rate_sum": F.sum("engagement_rate"),
        "rated": F.count("engagement_rate"),
    }
    # A version groups a video's entries in one region with the same channel title and tag list.
    versions_df = (
        get_latest_entries(
            df, "channel_title", "tags_array", "views", "engagement_rate"
        )
        .repartition("video_id", "region")
        .groupBy("video_id", "region", "channel_title", "tags_array")
        .agg(
            F.min("trending_date").alias("start"),
            *[c.alias(name) for name, c in agg_exprs.items()],
        )
        .withColumn("tags", F.coalesce(distinct_tags(), F.array()))
    )
    video_window = Window.partitionBy("video_id", "region").orderBy("start")
    previous_tags = F.collect_list("tags").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions_df.withColumn(
            "new_tags", F.array_except("tags", F.flatten(previous_tags))
        )
        .withColumn("new_count", F.size("new_tags"))
        .select(
            "*",
            F.posexplode(F.array_union("new_tags", "tags")).alias("position", "tag"),
        )
        .groupBy("region", "tag")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_if(F.col("position") < F.col("new_count")).alias("videos"),
            F.count_distinct("channel_title").alias("channels"),
            (F.sum("views") / F.sum("entries")).alias("avg_views"),
            F.try_divide(F.sum("rate_sum"), F.sum("rated")).alias(
                "avg_engagement_rate"
            ),
        )
    )


def find_rising_tags(df: DataFrame, max_rank: int = 20) -> DataFrame:
    """Rank each week's tags by week-over-week increase in video count. Weeks start on Monday."""
    weekly_df = df.filter("trending_date IS NOT NULL").select(
        F.trunc("trending_date", "week").alias("week_start"),
        "video_id",
        "region",
        "tags_array",
    )
    tag_window = Window.partitionBy("tag").orderBy(F.unix_date("week_start"))
    previous_week_videos = F.sum("videos").over(
        tag_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    increase = F.col("videos") - F.col("previous_videos")
    rising_df = (
        explode_tags(weekly_df.distinct())
        .groupBy("week_start", "tag")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("region").cast("int").alias("regions"),
        )
        .withColumn("previous_videos", F.zeroifnull(previous_week_videos))
        .filter(
            (increase > 0)
            & (F.col("week_start") > weekly_df.agg(F.min("week_start")).scalar())
        )
    )
    ranked_df = top_n(
        rising_df, ["week_start"], [increase.desc(), "tag"], max_rank, "rise_rank"
    )
    return ranked_df.select(
        "week_start", "rise_rank", "tag", "videos", "previous_videos", "regions"
    )


def find_distinctive_tags(
    df: DataFrame, max_rank: int = 20, min_videos: int = 3
) -> DataFrame:
    """Find the tags most overrepresented in each region relative to all regions.

    Expected counts assume that a tag has the same share of occurrences in every region. Tags are
    ranked by Pearson residual, which unlike a plain ratio does not favor rare tags.
    """
    tag_lists_df = df.filter("region IS NOT NULL").select(
        "region", "video_id", "tags_array"
    )
    tag_counts = explode_tags(tag_lists_df.distinct()).groupBy("region", "tag")
    tag_counts = materialize(
        tag_counts.agg(F.count_distinct("video_id").alias("videos")), "regional-tags"
    )
    region_totals_df = tag_counts.groupBy("region").agg(
        F.sum("videos").alias("region_uses")
    )
    region_totals_df = materialize(region_totals_df, "regional-uses")

    observed = F.col("videos")
    expected = F.col("expected_videos")
    tag_total = F.sum(observed).over(Window.partitionBy("tag"))
    region_share = (
        F.col("region_uses") / region_totals_df.agg(F.sum("region_uses")).scalar()
    )
    overrepresented_df = (
        lookup(tag_counts, region_totals_df, ["region"])
        .withColumn("expected_videos", tag_total * region_share)
        .filter((observed >= min_videos) & (observed > expected))
    )
    order_by = [F.round((observed - expected) / F.sqrt(expected), 9).desc(), "tag"]
    ranked_df = top_n(overrepresented_df, ["region"], order_by, max_rank, "place")
    return ranked_df.select("region", "place", "tag", "videos", "expected_videos")


def find_heavy_hitters(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find tags with at least ``min_share`` of a region's occurrences, using a fixed-size sketch.

    The threshold is 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = 2 * int(1 / threshold)
    max_items_tracked = max(_MAX_TRACKED_TAGS, 20 * top_k)
    top_tags = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        explode_tags(df.filter("region IS NOT NULL"))
        .groupBy("region")
        .agg(top_tags.alias("top"), F.count("*").alias("total_uses"))
        .select("region", F.inline("top").alias("tag", "estimated_count"), "total_uses")
        .filter(F.col("estimated_count") >= threshold * F.col("total_uses"))
    )
