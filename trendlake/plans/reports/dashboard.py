"""Precomputed aggregates that dashboards can query instead of scanning the charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.measures import with_year_month
from trendlake.operators.joins import union_all
from trendlake.plans.chart_rows import filter_known_region_and_date
from trendlake.schemas import CHART_KEY
from trendlake.scratch import materialize

# Maps each cube dimension to the grouping flag that marks it as rolled up.
_DIMENSIONS = {
    "region": "all_regions",
    "month_start": "all_months",
    "category_title": "all_categories",
}

# Maps each distinct count's name to the column it counts.
_DISTINCT_COUNT_COLUMNS = {"channels": "channel_title", "videos": "video_id"}

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def cube(categorized_df: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of region, month and category.

    A single cube with two distinct counts would expand each row 24 times. Instead, each video's
    daily rows are aggregated first, and then the sums, videos and channels are pre-aggregated
    separately before being cubed.
    """
    additive_aggs = {
        "row_count": F.count("*"),
        "total_views": F.sum("views"),
        "rate_sum": F.sum("engagement_rate"),
        "rated_rows": F.count("engagement_rate"),
    }
    video_totals_df = (
        categorized_df.withColumn("month_start", F.trunc("trending_date", "month"))
        .groupBy(*_DIMENSIONS, *_DISTINCT_COUNT_COLUMNS.values())
        .agg(*[agg.alias(name) for name, agg in additive_aggs.items()])
    )
    video_totals_df = materialize(video_totals_df, "cube-cells")
    grouping_flags = [
        (F.grouping(name) == 1).alias(flag) for name, flag in _DIMENSIONS.items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in additive_aggs]

    def cube_distinct_count(name: str, column: str) -> DataFrame:
        distinct_df = video_totals_df.select(*_DIMENSIONS, column).distinct()
        return distinct_df.cube(*_DIMENSIONS).agg(
            *grouping_flags, F.count_distinct(column).alias(name)
        )

    sums_df = (
        video_totals_df.groupBy(*_DIMENSIONS)
        .agg(*sum_aggs)
        .cube(*_DIMENSIONS)
        .agg(*grouping_flags, *sum_aggs)
    )
    cubes_df = union_all(
        sums_df,
        *[cube_distinct_count(*item) for item in _DISTINCT_COUNT_COLUMNS.items()],
    )
    return cubes_df.groupBy(*_DIMENSIONS.values(), *_DIMENSIONS).agg(
        *[
            F.max(name).alias(name)
            for name in ("row_count", "videos", "channels", "total_views")
        ],
        F.try_divide(F.max("rate_sum"), F.max("rated_rows")).alias(
            "avg_engagement_rate"
        ),
    )


def build_daily_sketches(df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of channels and videos per region and day."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    sketch_aggs = [
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return with_year_month(
        filter_known_region_and_date(df).groupBy(*CHART_KEY).agg(*sketch_aggs)
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct channels and videos per region and month, per region and overall."""
    union_aggs = [F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS]
    monthly_df = sketches_df.groupBy("region", "year", "month").agg(*union_aggs)
    scoped_df = union_all(
        monthly_df.withColumn("scope", F.lit("month")),
        monthly_df.groupBy("region")
        .agg(*union_aggs)
        .withColumn("scope", F.lit("region")),
        monthly_df.agg(*union_aggs).withColumn("scope", F.lit("all")),
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"unique_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return scoped_df.select("scope", "region", "year", "month", *estimates)
