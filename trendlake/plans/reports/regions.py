"""Cross-region overlap and spread of trending videos.

Videos are pre-aggregated into counts per region pattern. Region pairs are generated only within
each pattern, so the fan-out is bounded by the small number of regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.plans.chart_rows import filter_known_region_and_date


def compute_video_overlap(df: DataFrame) -> DataFrame:
    """Compute the shared video count and Jaccard similarity for each pair of regions."""
    known_region_df = df.filter("region IS NOT NULL")
    region_set = F.sort_array(F.collect_set("region")).alias("regions")
    set_counts_df = (
        known_region_df.groupBy("video_id").agg(region_set).groupBy("regions").count()
    )
    # Add a zero-count row listing every region so that pairs with no shared videos are included.
    all_regions_df = (
        known_region_df.select("region")
        .distinct()
        .agg(region_set, F.lit(0).alias("count"))
    )
    shared_videos = F.col("shared_videos")

    def region_video_count(region_col: str) -> Column:
        """Return the region's video count: its self-overlap, which is always the maximum."""
        return F.max(shared_videos).over(Window.partitionBy(region_col))

    return (
        set_counts_df.unionByName(all_regions_df)
        .withColumn("region_a", F.explode("regions"))
        .withColumn("region_b", F.explode("regions"))
        .groupBy("region_a", "region_b")
        .agg(F.sum("count").alias("shared_videos"))
        .select(
            "region_a",
            "region_b",
            region_video_count("region_a").alias("videos_a"),
            region_video_count("region_b").alias("videos_b"),
            shared_videos,
        )
        .filter("region_a < region_b")
        .withColumn(
            "jaccard",
            shared_videos / (F.col("videos_a") + F.col("videos_b") - shared_videos),
        )
    )


def compute_cross_region_spread(df: DataFrame) -> DataFrame:
    """Count the videos that trend in one region after another, and measure the lag in days."""
    first_day = F.get("stops", 0)["day"]

    def to_day_offset(appearance: Column) -> Column:
        return appearance.withField("day", F.datediff(appearance["day"], first_day))

    spread_patterns_df = (
        filter_known_region_and_date(df)
        .groupBy("video_id", "region")
        .agg(F.min("trending_date").alias("day"))
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "region"))).alias("stops"))
        .groupBy(F.transform("stops", to_day_offset).alias("stops"))
        .count()
    )
    region_pairs_df = (
        spread_patterns_df.select(
            "*", F.inline("stops").alias("from_day", "from_region")
        )
        .select("*", F.inline("stops").alias("to_day", "to_region"))
        .withColumn("lag", F.col("to_day") - F.col("from_day"))
        .filter("lag > 0 OR from_region = to_region")
        .groupBy("from_region", "to_region")
        .agg(
            F.sum("count").alias("videos"),
            (F.sum(F.col("count") * F.col("lag")) / F.sum("count")).alias(
                "avg_lag_days"
            ),
            F.max("lag").alias("max_lag_days"),
        )
    )
    # A region's self-pair counts all videos that trended there, so the maximum is its total.
    total_videos = F.max("videos").over(Window.partitionBy("from_region"))
    return region_pairs_df.withColumn("share", F.col("videos") / total_videos).filter(
        "from_region != to_region"
    )
