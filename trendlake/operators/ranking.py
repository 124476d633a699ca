"""Exact ranks and running totals over groups of any size."""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.operators.joins import union_all
from trendlake.operators.sizing import GroupSizes, measure_group_sizes
from trendlake.operators.top import SortOrder
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


class SkewSafeWindow:
    """Window functions that avoid sorting a skewed group in a single task.

    If every group fits in one task, regular windows are used. Otherwise the rows are
    range-partitioned into consecutive slices of similar size, and each window is evaluated within
    a slice. Values that depend on the rest of the group, such as the row count of earlier slices,
    are aggregated separately and unioned into the window's input as extra "carry" rows, so no join
    or broadcast is needed.

        SkewSafeWindow(df, ["region"], [F.desc("views")]).row_number("rank").result()

    Ties on the full sort order are broken consistently across all output columns. Pass ``sizes``,
    which may be any upper bound, to skip the pass that measures the group sizes.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: SortOrder,
        sizes: GroupSizes | None = None,
    ):
        spark = df.sparkSession
        sizes = sizes or measure_group_sizes(df, keys)
        rows_per_task = get_rows_per_task(spark)
        self._keys = list(keys)
        self._order = list(order_by)
        self._sliced = sizes.largest > rows_per_task
        self._slices = max(
            math.ceil(sizes.total / rows_per_task),
            spark.sparkContext.defaultParallelism,
        )
        # ``_row`` is 1 for data rows and null for carry rows.
        self._rows = (self._slice(df) if self._sliced else df).withColumn(
            "_row", F.lit(1)
        )
        self._columns: dict[str, Column] = {}
        self._carries: dict[str, DataFrame] = {}

    def row_number(self, output_col: str, within: Sequence[str] = ()) -> Self:
        """Add a 1-based row number per group, further partitioned by the ``within`` columns."""
        self._columns[output_col] = self._running("_row", within).cast("int")
        return self

    def running_total(self, output_col: str, value_col: str) -> Self:
        """Add the cumulative sum of ``value_col`` within the group, including the current row."""
        self._columns[output_col] = self._running(value_col)
        return self

    def total(self, output_col: str, value_col: str) -> Self:
        """Add the sum of ``value_col`` over the whole group."""
        self._columns[output_col] = self._total(value_col)
        return self

    def share_behind(self, output_col: str, value_col: str) -> Self:
        """Add the fraction of the group's other rows that sort strictly later on ``value_col``.

        ``value_col`` must be the first column of the sort order. A single-row group gets 0.
        """
        range_window = (
            self._window().orderBy(self._order[0]).rangeBetween(_START, _HERE)
        )
        cumulative_count = F.sum("_row").over(range_window)
        if self._sliced:
            later_ties_col = self._carry("_row", [value_col], F.desc("_slice"), last=-1)
            cumulative_count += self._before("_row") + F.zeroifnull(
                F.sum(later_ties_col).over(range_window)
            )
        group_size = self._total("_row")
        self._columns[output_col] = (group_size - cumulative_count) / F.greatest(
            group_size - 1, F.lit(1)
        )
        return self

    def result(self) -> DataFrame:
        """Return the input rows with the requested window columns added."""
        df = union_all(self._rows, *self._carries.values())
        if self._sliced:
            df = df.repartitionById(self._slices, "_slice")
        return (
            df.withColumn("_place", F.row_number().over(self._window()))
            .withColumns(self._columns)
            .filter("_row IS NOT NULL")
            .drop("_row", "_place", "_slice", *self._carries)
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID, materializing the result because range bounds are sampled."""
        # Including the source partition ID lets duplicate rows be split across slices.
        partitioned_df = df.withColumn(
            "_origin", F.spark_partition_id()
        ).repartitionByRange(self._slices, *self._keys, *self._order, "_origin")
        sliced_df = partitioned_df.drop("_origin").withColumn(
            "_slice", F.spark_partition_id()
        )
        return materialize(sliced_df, "slices")

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        partition_cols = [*self._keys, "_slice"] if self._sliced else self._keys
        return Window.partitionBy(*partition_cols, *within).orderBy(
            ["_place"] if within else self._order
        )

    def _running(self, value_col: str, within: Sequence[str] = ()) -> Column:
        running_window = self._window(within).rowsBetween(_START, _HERE)
        local_sum = F.sum(F.col(value_col) * F.col("_row")).over(running_window)
        return (
            local_sum + self._before(value_col, within) if self._sliced else local_sum
        )

    def _total(self, value_col: str) -> Column:
        source_col = (
            self._carry(value_col, (), "_slice", last=_END)
            if self._sliced
            else value_col
        )
        return F.sum(source_col).over(self._window().rowsBetween(_START, _END))

    def _before(self, value_col: str, within: Sequence[str] = ()) -> Column:
        """Return the sum of ``value_col`` over the group's earlier slices."""
        carry_col = self._carry(value_col, within, "_slice", last=-1)
        return F.zeroifnull(
            F.sum(carry_col).over(self._window(within).rowsBetween(_START, _END))
        )

    def _carry(
        self, value_col: str, within: Sequence[str], order_by: Column | str, last: int
    ) -> str:
        """Add carry rows that sum ``value_col`` over a frame of slices, and return the column name."""
        carry_col = f"_carry_{len(self._carries)}"
        group_cols = [*self._keys, *within]
        window = (
            Window.partitionBy(*group_cols).orderBy(order_by).rowsBetween(_START, last)
        )
        slice_totals = self._rows.groupBy(*group_cols, "_slice").agg(
            F.sum(value_col).alias(carry_col)
        )
        carry_df = slice_totals.withColumn(carry_col, F.sum(carry_col).over(window))
        self._carries[carry_col] = carry_df.dropna(subset=carry_col)
        return carry_col
