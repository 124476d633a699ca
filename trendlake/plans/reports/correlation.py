"""Correlations between publishing features and performance metrics."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import explode_overall_and_region_scopes
from trendlake.operators.joins import union_all
from trendlake.operators.ranking import SkewSafeWindow
from trendlake.operators.sizing import measure_group_sizes
from trendlake.scratch import materialize

FEATURES = ["publish_hour", "title_length", "tag_count"]
METRICS = ["views", "likes", "comment_count", "engagement_rate"]

_FEATURE_METRIC_PAIRS = list(itertools.product(FEATURES, METRICS))


def compute_pearson(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature-metric pair, overall and per region.

    The rows are aggregated once, per region; the overall result pools the regional moments.
    """
    agg_funcs = {"mean": F.avg, "var": F.var_pop, "min": F.min, "max": F.max}
    region_stats_df = (
        _explode_observations(df, "region")
        .groupBy("region", "pair")
        .agg(
            F.count("x").alias("n"),
            F.covar_pop("x", "y").alias("covariance"),
            *[
                func(axis).alias(f"{name}_{axis}")
                for name, func in agg_funcs.items()
                for axis in "xy"
            ],
        )
    )
    scoped_df = region_stats_df.select(
        explode_overall_and_region_scopes(), *region_stats_df.drop("region").columns
    )
    group_cols = ["scope", "region", "pair"]
    n = F.col("n")
    group_window = Window.partitionBy(*group_cols)

    def center_mean(mean: Column) -> Column:
        return mean - F.try_divide(
            F.sum(n * mean).over(group_window), F.sum(n).over(group_window)
        )

    def pool_moment(moment_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(n * (F.col(moment_col) + F.col(left_col) * F.col(right_col)))

    denominator = F.sqrt(
        pool_moment("var_x", "dx", "dx") * pool_moment("var_y", "dy", "dy")
    )
    # Detect constant columns by their range, because rounding can leave them a tiny variance.
    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    coefficient = F.when(
        both_vary, F.try_divide(pool_moment("covariance", "dx", "dy"), denominator)
    )
    return (
        union_all(
            scoped_df, _build_placeholder_rows(df).withColumn("scope", F.lit("all"))
        )
        .withColumns(
            {"dx": center_mean(F.col("mean_x")), "dy": center_mean(F.col("mean_y"))}
        )
        .groupBy(*group_cols)
        .agg(F.sum(n).alias("pairs"), coefficient.alias("correlation"))
        .select("scope", "region", *_pair_name_columns(), "pairs", "correlation")
    )


def compute_spearman(first_entries_df: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each feature-metric pair from one row per video.

    Only distinct values are ranked. A metric's cardinality can equal the number of videos, so its
    ranks are computed in slices; features are hours or lengths and have low cardinality.
    """
    observations_df = _explode_observations(first_entries_df).filter("x IS NOT NULL")
    joint_counts_df = materialize(
        observations_df.groupBy("pair", "x", "y").count(), "value-pairs"
    )
    metric_counts_df = joint_counts_df.groupBy("pair", "y").agg(
        F.sum("count").alias("n")
    )
    metric_ranks_df = (
        SkewSafeWindow(
            metric_counts_df,
            ["pair"],
            ["y"],
            measure_group_sizes(joint_counts_df, ["pair"]),
        )
        .running_total("reached", "n")
        .total("size", "n")
        .result()
        .select(
            "pair", "y", _centred_rank(F.col("reached"), F.col("size")).alias("rank_y")
        )
    )
    count = F.col("count")
    rank_x = F.col("rank_x")
    rank_y = F.col("rank_y")
    pair_window = Window.partitionBy("pair")
    cumulative_count = F.sum("n").over(pair_window.orderBy("x"))
    total_count = F.sum("n").over(pair_window)
    feature_ranks_df = (
        joint_counts_df.join(metric_ranks_df, ["pair", "y"])
        .groupBy("pair", "x")
        .agg(
            F.sum(count).alias("n"),
            F.sum(count * rank_y).alias("sum_y"),
            F.sum(count * rank_y * rank_y).alias("squares_y"),
        )
        .withColumn("rank_x", _centred_rank(cumulative_count, total_count))
    )
    denominator = F.sqrt(F.sum(F.col("n") * rank_x * rank_x) * F.sum("squares_y"))
    coefficient = F.try_divide(F.sum(rank_x * F.col("sum_y")), denominator)
    return (
        union_all(feature_ranks_df, _build_placeholder_rows(first_entries_df))
        .groupBy("pair")
        .agg(F.sum("n").alias("videos"), coefficient.alias("correlation"))
        .select(*_pair_name_columns(), "videos", "correlation")
    )


def _explode_observations(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit one row per ``pair`` with feature ``x`` and metric ``y``, both null if either is null."""
    doubles = {name: F.col(name).cast("double") for name in [*FEATURES, *METRICS]}
    stack_args = [
        arg
        for i, (x, y) in enumerate(_FEATURE_METRIC_PAIRS)
        for arg in (F.lit(i), doubles[x], doubles[y])
    ]
    stacked_df = df.select(
        *extra_cols,
        F.stack(F.lit(len(_FEATURE_METRIC_PAIRS)), *stack_args).alias("pair", "x", "y"),
    )
    both_present = F.isnotnull("x") & F.isnotnull("y")
    return stacked_df.withColumns(
        {axis: F.when(both_present, F.col(axis)) for axis in "xy"}
    )


def _build_placeholder_rows(df: DataFrame) -> DataFrame:
    """Build a zero-count row per pair so that pairs without observations are still reported."""
    pair_ids_df = df.sparkSession.range(len(_FEATURE_METRIC_PAIRS), numPartitions=1)
    return pair_ids_df.select(
        F.col("id").cast("int").alias("pair"), F.lit(0).alias("n")
    )


def _pair_name_columns() -> list[Column]:
    features, metrics = (
        F.lit(list(names)) for names in zip(*_FEATURE_METRIC_PAIRS, strict=True)
    )
    return [
        F.get(features, "pair").alias("feature"),
        F.get(metrics, "pair").alias("metric"),
    ]


def _centred_rank(cumulative_count: Column, total_count: Column) -> Column:
    """Return the mean rank of ``n`` tied values minus the mean rank of all values."""
    return cumulative_count - (F.col("n") + total_count) / 2
