"""Exact and approximate percentiles of view counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.aggregates import explode_overall_and_region_scopes
from trendlake.operators.quantiles import exact_quantiles

# The rank error of an approximate percentile is at most 1 / accuracy of the group's row count.
_PERCENTILE_ACCURACY = 2_000


def compute_exact_p90(df: DataFrame) -> DataFrame:
    """Compute the exact, interpolated 90th percentile of views, overall and per region."""
    scoped_df = df.select(explode_overall_and_region_scopes(), "views")
    return exact_quantiles(scoped_df, ["scope", "region"], "views", {"p90_views": 0.9})


def estimate_percentiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate view percentiles per region and category in one pass using mergeable sketches."""
    estimates = F.percentile_approx(
        "views", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        df.groupBy("region", "category_title")
        .agg(
            F.count("*").alias("row_count"), estimates_by_percentile.alias("estimates")
        )
        .select("*", F.explode("estimates").alias("percentile", "views"))
        .select("region", "category_title", "percentile", "row_count", "views")
    )
