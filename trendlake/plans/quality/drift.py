"""Distribution drift between an incoming batch's measures and the stored history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import union_all
from trendlake.operators.ranking import SkewSafeWindow
from trendlake.scratch import materialize

_COUNT_MEASURES = ["views", "days_to_trend", "tag_count", "title_length"]
_RATE_MEASURES = ["engagement_rate", "like_ratio"]
_SIDES = ["stored", "delivered"]
_SERIES_KEY = ["region", "measure"]


def compute_drift(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and value and null counts per region and measure.

    The distance is exact. Equal values are pre-aggregated before the shuffle, and a series with too
    many distinct values for one task has its cumulative sums computed in slices.
    """
    values_df = union_all(*map(_unpivot_measures, (stored_df, incoming_df), _SIDES))
    side_counts = [F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    histogram_df = materialize(
        values_df.groupBy(*_SERIES_KEY, "count", "rate").agg(*side_counts), "histogram"
    )

    has_value = F.isnotnull("count") | F.isnotnull("rate")
    non_null_counts = {
        f"{side}_known": F.when(has_value, F.col(side)).otherwise(0) for side in _SIDES
    }
    series_window = SkewSafeWindow(
        histogram_df.withColumns(non_null_counts), _SERIES_KEY, ["count", "rate"]
    )
    count_aggs, cdfs = [], []
    for side in _SIDES:
        weight_col = f"{side}_known"
        series_window.running_total(f"{side}_so_far", weight_col).total(
            f"{side}_total", weight_col
        )
        cdfs.append(F.try_divide(f"{side}_so_far", f"{side}_total"))
        count_aggs.append(F.sum(weight_col).alias(f"{side}_values"))
        count_aggs.append((F.sum(side) - F.sum(weight_col)).alias(f"{side}_nulls"))
    ks_distance = F.max(F.abs(cdfs[0] - cdfs[1])).alias("distance")
    return series_window.result().groupBy(*_SERIES_KEY).agg(*count_aggs, ks_distance)


def _unpivot_measures(rows: DataFrame, side: str) -> DataFrame:
    """Unpivot to one row per measure. Counts stay integers, as large ones would tie as doubles."""

    def build_measure_struct(name: str) -> Column:
        count, rate = (
            F.col(name) if name in names else F.lit(None)
            for names in (_COUNT_MEASURES, _RATE_MEASURES)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            count.cast("long").alias("count"),
            rate.cast("double").alias("rate"),
        )

    measures = F.inline(
        F.array(*map(build_measure_struct, _COUNT_MEASURES + _RATE_MEASURES))
    )
    return rows.select("region", F.lit(side).alias("side"), measures)
