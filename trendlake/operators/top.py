"""Select the top N rows per group.

Filtering on ``row_number`` lets Spark apply the per-group limit in each map task, before the
shuffle, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group according to ``order_by``."""
    return top_n(df, keys, order_by, 1, "_position").drop("_position")
