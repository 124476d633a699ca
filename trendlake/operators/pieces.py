"""Split groups into chunks with a bounded row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.operators.sizing import (
    fits_broadcast,
    measure_group_sizes,
    get_task_count,
)
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task

# Shuffle if the average chunk would otherwise hold less than this fraction of the row limit.
_MIN_FILL_RATIO = 0.01


def chunk_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Split each group into chunks of about ``limit`` rows and co-locate the rows of each chunk.

    The chunk ID is added as ``piece``. Spark's own rebalancing uses compressed size, so it misses
    large groups of duplicate rows. ``df`` should be a scan, so that a retried task reads the rows
    in the same order.
    """
    sizes = measure_group_sizes(df, keys)
    if sizes.largest <= limit:
        chunked_df = df.withColumn("piece", F.lit(0))
    else:
        chunk_counts = df.groupBy(*keys).agg(
            F.ceil(F.count("*") / limit).alias("_pieces")
        )
        indexed_df = df.withColumn("piece", F.monotonically_increasing_id())
        chunked_df = (
            lookup(indexed_df, materialize(chunk_counts, "pieces"), keys)
            .withColumn("piece", F.pmod(F.hash("piece"), "_pieces"))
            .drop("_pieces")
        )
    num_partitions = get_task_count(
        df.sparkSession, sizes.total, max(limit, get_rows_per_task(df.sparkSession))
    )
    return chunked_df.repartition(num_partitions, *keys, "piece").sortWithinPartitions(
        *keys, "piece"
    )


def chunk_groups_locally(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Like :func:`chunk_groups`, but chunk a large scan within its existing partitions.

    Chunk IDs are then not consecutive. A large scan is only shuffled if its groups have so few
    rows per partition that the chunks would be tiny.
    """
    if fits_broadcast(df):
        return chunk_groups(df, keys, limit)
    local_sizes = measure_group_sizes(
        df.withColumn("_origin", F.spark_partition_id()), [*keys, "_origin"]
    )
    if local_sizes.total < local_sizes.groups * limit * _MIN_FILL_RATIO:
        return chunk_groups(df, keys, limit)
    # Break sort ties by row ID so that a retried task produces the same chunks.
    row_id = F.monotonically_increasing_id()
    sorted_df = df.withColumn("piece", row_id).sortWithinPartitions(*keys, "piece")
    return sorted_df.withColumn("piece", F.call_function("div", row_id, F.lit(limit)))
