"""Size estimates used to choose join and partitioning strategies."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import get_broadcast_threshold

# Below this many on-disk bytes per core, a scan may have too few row groups to use all cores.
_SCAN_BYTES_PER_CORE = 32 << 20


class GroupSizes(NamedTuple):
    """The total row count, the row count of the largest group, and the number of groups."""

    total: int
    largest: int
    groups: int


def measure_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group sizes in one pass over the key columns, using partial aggregation."""
    group_counts = df.select(*keys).groupBy(*keys).count()
    total_rows, max_group_size, num_groups = group_counts.agg(
        F.sum("count"), F.max("count"), F.count("*")
    ).first()
    return GroupSizes(total_rows or 0, max_group_size or 0, num_groups)


def get_task_count(spark: SparkSession, row_count: int, rows_per_task: float) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the source file size of a scan, or of a filter, projection or aggregate of one.

    This does not trigger a job, because Spark gets the size from the file listing.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table is within the broadcast threshold."""
    return get_size_in_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; larger tables use a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_small_scan(
    df: DataFrame, bytes_per_core: int = _SCAN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = get_size_in_bytes(df) < num_cores * bytes_per_core
    return df.repartition(num_cores) if is_small else df
