"""Coverage checks on stored data: categories without a title and days without a chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.operators.top import keep_first
from trendlake.schemas import CATEGORY_KEY, CHART_KEY, REGIONS


def find_unmatched_categories(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Find used categories missing from a region's dimension and suggest their most common title."""
    unmatched_df = lookup(
        df, categories_df.select(*CATEGORY_KEY).dropna(), CATEGORY_KEY, "left_anti"
    )
    usage_df = unmatched_df.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("views").alias("total_views"),
    )
    titles_df = categories_df.select(
        "category_id", F.col("category_title").alias("suggested_title")
    )
    title_counts_df = titles_df.dropna().groupBy(*titles_df.columns).count()
    suggestions_df = keep_first(
        title_counts_df, ["category_id"], [F.desc("count"), "suggested_title"]
    )
    return usage_df.join(suggestions_df, "category_id", "left").select(
        *usage_df.columns, "suggested_title"
    )


def find_missing_days(df: DataFrame) -> DataFrame:
    """Find the gaps within the overall date range where an ingested region has no chart."""
    trending_date = F.col("trending_date")
    charts_df = df.filter(trending_date.isNotNull()).select(*CHART_KEY).distinct()
    # Add sentinel dates just outside the range so leading and trailing gaps need no special case.
    sentinels_df = (
        charts_df.agg(
            F.array(F.min(trending_date) - 1, F.max(trending_date) + 1).alias("ends")
        )
        .withColumn("region", F.explode(F.lit(REGIONS)))
        .select("region", F.explode("ends").alias("trending_date"))
    )
    previous_date = F.lag(trending_date).over(
        Window.partitionBy("region").orderBy(trending_date)
    )
    return (
        charts_df.filter(F.col("region").isin(REGIONS))
        .unionByName(sentinels_df)
        .select(
            "region",
            (previous_date + 1).alias("gap_start"),
            (trending_date - 1).alias("gap_end"),
        )
        .withColumn("days", F.datediff("gap_end", "gap_start") + 1)
        .filter("days > 0")
    )
