"""Tag co-occurrence graph analysis. A video's tag set is the union of the tags on all its rows."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators import baskets
from trendlake.operators.components import symmetrize_edges, connected_components
from trendlake.operators.joins import lookup
from trendlake.operators.pagerank import pagerank
from trendlake.plans.tags.usage import explode_tags
from trendlake.scratch import materialize

MIN_SHARED_VIDEOS = 3


def build_tag_baskets(df: DataFrame) -> DataFrame:
    """Materialize the distinct (video, tag) pairs as ``basket`` and ``item`` columns."""
    tag_lists_df = df.select("video_id", "tags_array").distinct()
    return materialize(
        explode_tags(tag_lists_df).distinct().toDF("basket", "item"), "video-tags"
    )


def compute_cooccurrence(
    df: DataFrame, min_videos: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_videos`` videos, with their lift."""
    column_renames = {
        "a": "tag_a",
        "b": "tag_b",
        "shared": "shared_videos",
        "baskets_a": "videos_a",
        "baskets_b": "videos_b",
    }
    return baskets.find_frequent_pairs(
        build_tag_baskets(df), min_videos
    ).withColumnsRenamed(column_renames)


def cluster_tags(
    df: DataFrame, min_videos: int = MIN_SHARED_VIDEOS, min_jaccard: float = 0.25
) -> DataFrame:
    """Cluster tags into connected components over pairs with Jaccard index >= ``min_jaccard``."""
    intersection_size = F.col("shared")
    union_size = F.col("baskets_a") + F.col("baskets_b") - intersection_size
    pairs_df = baskets.find_frequent_pairs(build_tag_baskets(df), min_videos)
    edges_df = materialize(
        pairs_df.filter(intersection_size >= min_jaccard * union_size).select("a", "b"),
        "links",
    )

    degrees_df = symmetrize_edges(edges_df).groupBy("a").count().toDF("vertex", "links")
    vertices_df = materialize(
        connected_components(edges_df).join(degrees_df, "vertex"), "tags"
    )
    clusters_df = vertices_df.groupBy("component").agg(
        F.min("vertex").alias("group_tag"), F.count("*").alias("group_size")
    )
    return (
        lookup(vertices_df, clusters_df, ["component"])
        .drop("component")
        .withColumnRenamed("vertex", "tag")
    )


def compute_centrality(df: DataFrame, min_videos: int = MIN_SHARED_VIDEOS) -> DataFrame:
    """Compute each tag's PageRank, with edges weighted by shared video count."""
    pairs_df = baskets.find_frequent_pairs(build_tag_baskets(df), min_videos)
    scores_df = pagerank(pairs_df.select("a", "b", F.col("shared").alias("weight")))
    return scores_df.withColumnRenamed("vertex", "tag")


def frequent_sets(
    df: DataFrame,
    min_videos: int = 5,
    min_share: Fraction = Fraction(1, 200),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent tag itemsets and the average peak views of their videos.

    An itemset must appear in at least ``min_videos`` videos and ``min_share`` of all tagged videos.
    ``min_share`` bounds the number of frequent tags, and therefore the size of each basket.
    """
    baskets_df = build_tag_baskets(df)
    min_support = max(
        min_videos,
        math.ceil(min_share * baskets_df.select("basket").distinct().count()),
    )
    peak_views_df = (
        df.groupBy("video_id")
        .agg(F.max("views").cast("double"))
        .toDF("basket", "value")
    )
    return baskets.find_frequent_itemsets(
        baskets_df, peak_views_df, min_support, max_size
    ).select(
        F.array_join("items", "|").alias("tags"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("videos"),
        (F.col("value") / F.col("baskets")).alias("avg_peak_views"),
    )
