"""Tag queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.sizing import repartition_small_scan
from trendlake.plans.chart_rows import read_rows
from trendlake.plans.tags import network, usage
from trendlake.sources.inputs import read_input


def parse_tags_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw tag strings into one row per video and unquoted tag."""
    return usage.extract_unquoted_tags(read_input(spark, tables_dir, "landed_videos"))


def tag_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize views and engagement per region and tag."""
    return usage.summarize_tag_performance(read_rows(spark, tables_dir))


def rising_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each week's top 20 tags by week-over-week increase in video count."""
    return usage.find_rising_tags(read_input(spark, tables_dir, "chart_entries"))


def distinctive_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the 20 most overrepresented tags in each region."""
    return usage.find_distinctive_tags(read_input(spark, tables_dir, "chart_entries"))


def approx_frequent_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each region's most frequent tags using a fixed-size sketch."""
    return usage.find_heavy_hitters(
        repartition_small_scan(read_input(spark, tables_dir, "chart_entries"))
    )


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur in several videos, with their lift."""
    return network.compute_cooccurrence(read_input(spark, tables_dir, "chart_entries"))


def tag_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags into topics."""
    return network.cluster_tags(read_input(spark, tables_dir, "chart_entries"))


def tag_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each tag's weighted PageRank in the co-occurrence graph."""
    return network.compute_centrality(read_input(spark, tables_dir, "chart_entries"))


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags and the average peak views of their videos."""
    return network.frequent_sets(read_input(spark, tables_dir, "chart_entries"))
