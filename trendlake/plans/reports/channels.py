"""Channel rankings, concentration metrics and rename detection.

Rankings sort the distinct entry counts rather than the channels themselves. A region with n entries
has fewer than sqrt(2n) distinct counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import sum_if
from trendlake.functions.measures import with_year_month
from trendlake.operators.components import connected_components
from trendlake.operators.joins import lookup
from trendlake.plans.chart_rows import get_latest_entries
from trendlake.schemas import CHANNEL_KEY
from trendlake.scratch import materialize

_TOP_CHANNEL_COUNT = 10


def build_leaderboard(df: DataFrame) -> DataFrame:
    """Rank each region's channels by entry count. Each video's views count once, at their peak."""
    video_key = [*CHANNEL_KEY, "video_id"]
    date_key = [*CHANNEL_KEY, "trending_date"]
    is_video_group = F.isnull("trending_date")
    channels_df = (
        _get_channel_entries(df, "views")
        .groupingSets([video_key, date_key], *video_key, "trending_date")
        .agg(F.count("*").alias("entries"), F.max("views").alias("peak"))
        .groupBy(*CHANNEL_KEY)
        .agg(
            sum_if(is_video_group, "entries").alias("entries"),
            F.count("video_id").alias("videos"),
            F.count("trending_date").cast("int").alias("chart_days"),
            sum_if(is_video_group, "peak").alias("total_peak_views"),
        )
    )
    channels_df = materialize(channels_df, "channels")
    histogram_df = channels_df.groupBy("region", "entries").count()
    rank = (_count_larger_channels(["region"], "entries") + 1).cast("int")
    ranks_df = histogram_df.select("region", "entries", rank.alias("channel_rank"))
    return lookup(channels_df, materialize(ranks_df, "ranks"), ["region", "entries"])


def compute_concentration(df: DataFrame) -> DataFrame:
    """Compute the top-10 channel share, Herfindahl index and Gini index per region and month."""
    group_cols = ["region", "year", "month"]
    histogram_df = (
        with_year_month(_get_channel_entries(df))
        .groupBy(*group_cols, "channel_title")
        .agg(F.count("*").alias("size"))
        .groupBy(*group_cols, "size")
        .count()
        .withColumn("larger", _count_larger_channels(group_cols, "size"))
    )
    count = F.col("count")
    size = F.col("size")
    larger_count = F.col("larger")
    total_entries = F.sum(count * size)
    total_channels = F.sum(count)
    top_count = F.least(count, F.greatest(_TOP_CHANNEL_COUNT - larger_count, F.lit(0)))
    # One minus twice the area under the Lorenz curve, summed from the largest channel down.
    gini = (
        1
        - F.sum(count.cast("double") * size * (count + 2 * larger_count))
        / total_channels
        / total_entries
    )
    return histogram_df.groupBy(*group_cols).agg(
        total_entries.alias("entries"),
        total_channels.alias("channels"),
        (F.sum(top_count * size) / total_entries).alias("top10_share"),
        (F.sum(count * F.pow(size, 2)) / F.pow(total_entries, 2)).alias("hhi"),
        gini.alias("gini"),
    )


def group_renamed_channels(df: DataFrame) -> DataFrame:
    """Group the titles of renamed channels, linking two titles if a video appeared under both.

    Each of a video's channel titles gets an edge only to the lexicographically smallest one, which
    yields the same connected components as linking every pair.
    """
    video_channels_df = (
        df.filter("channel_title IS NOT NULL")
        .select("video_id", "channel_title")
        .distinct()
    )
    video_channels_df = materialize(video_channels_df, "video-titles")
    min_titles_df = video_channels_df.groupBy("video_id").agg(
        F.min("channel_title").alias("smallest")
    )
    edges_df = (
        lookup(video_channels_df, min_titles_df, ["video_id"])
        .groupBy("channel_title", "smallest")
        .count()
    )
    edges_df = materialize(edges_df.toDF("a", "b", "videos"), "links")

    # Count each video once, under its smallest channel title.
    is_self_loop = F.col("a") == F.col("b")
    titles_df = (
        edges_df.groupBy(F.col("a").alias("vertex"))
        .agg(sum_if(is_self_loop, "videos").alias("videos"))
        .join(connected_components(edges_df.filter(~is_self_loop)), "vertex", "left")
        .withColumn("component", F.coalesce("component", "vertex"))
        .withColumnRenamed("vertex", "channel_title")
    )
    titles_df = materialize(titles_df, "titles")
    components_df = titles_df.groupBy("component").agg(
        F.min("channel_title").alias("group_title"),
        F.count("*").alias("group_titles"),
        F.sum("videos").alias("group_videos"),
    )
    return lookup(titles_df, components_df, ["component"]).drop("component", "videos")


def _get_channel_entries(df: DataFrame, *extra_cols: str) -> DataFrame:
    return get_latest_entries(df, "channel_title", *extra_cols).filter(
        "channel_title IS NOT NULL"
    )


def _count_larger_channels(partition_cols: list[str], size_col: str) -> Column:
    """Count the larger channels in the partition, given a ``count`` of channels for each size."""
    size_desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(size_col))
    return F.sum("count").over(size_desc_window) - F.col("count")
