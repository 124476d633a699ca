"""Compute exact quantiles without loading all values of a large group into one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.operators.ranking import SkewSafeWindow
from trendlake.operators.sizing import measure_group_sizes
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task

# At this accuracy the sketch has a rank error of at most n / 10,000. Brackets extend ten times
# that far on each side, which in groups of at least 5,000 rows also covers the two adjacent
# values used to interpolate a quantile.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 0.001
_MIN_ROWS_TO_BRACKET = 5_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``row_count`` and one column per named quantile for each group.

    Rows with a null ``value_col`` are ignored. The quantile for probability p is at zero-based
    position p * (n - 1) of the n sorted values, with linear interpolation. Spark's ``percentile``
    holds a whole group in memory, so it is only used after checking that every group fits in one
    task. ``df`` is read more than once, so it should be a scan.
    """
    values_df = df.dropna(subset=value_col).select(
        *keys, F.col(value_col).cast("double").alias("_value")
    )
    if measure_group_sizes(values_df, keys).largest <= get_rows_per_task(
        df.sparkSession
    ):
        return values_df.groupBy(*keys).agg(
            F.count("*").alias("row_count"),
            *[
                F.percentile("_value", p).alias(name)
                for name, p in probabilities.items()
            ],
        )

    collapsed_df = _collapse_values_outside_brackets(
        values_df, keys, probabilities.values()
    )
    histogram = materialize(collapsed_df.groupBy(*keys, "_value").count(), "histogram")
    cumulative_df = (
        SkewSafeWindow(histogram, keys, ["_value"])
        .running_total("_reached", "count")
        .total("_size", "count")
        .result()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max("_size").alias("row_count"),
        *[_interpolated_quantile(p).alias(name) for name, p in probabilities.items()],
    )


def _interpolated_quantile(probability: float) -> Column:
    """Build an aggregate expression that computes a quantile from a group's cumulative histogram."""
    position = probability * (F.col("_size") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_reached") > index, F.col("_value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _collapse_values_outside_brackets(
    values_df: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Reduce cardinality by collapsing values that are far from every requested quantile.

    An approximate percentile sketch gives a bracket (lower and upper bound) around each quantile.
    Values inside a bracket are kept; the rest are replaced with the upper bound of the nearest
    bracket below, or with negative infinity. Order and counts are preserved, so the quantiles are
    unchanged, and partial aggregation can combine nearly all rows before the shuffle.
    """
    intervals = [
        (max(p - _BRACKET_MARGIN, 0.0), min(p + _BRACKET_MARGIN, 1.0))
        for p in probabilities
    ]
    endpoints = [endpoint for interval in intervals for endpoint in interval]
    brackets = (
        values_df.groupBy(*keys)
        .agg(
            F.percentile_approx("_value", endpoints, _SKETCH_ACCURACY).alias("_ends"),
            F.count("*").alias("_size"),
        )
        .filter(F.col("_size") >= _MIN_ROWS_TO_BRACKET)
        .drop("_size")
    )
    value, bounds = F.col("_value"), F.col("_ends")
    clamped = [
        F.when(value >= bounds[2 * i], F.least(value, bounds[2 * i + 1]))
        for i in range(len(intervals))
    ]
    collapsed_value = F.when(bounds.isNull(), value).otherwise(
        F.greatest(F.lit(float("-inf")), *clamped)
    )
    bracketed_df = lookup(values_df, materialize(brackets, "brackets"), keys)
    return bracketed_df.select(*keys, collapsed_value.alias("_value"))
