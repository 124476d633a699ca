"""Null-safe and skew-aware joins."""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.sizing import fits_broadcast
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task

# Cap the number of hot keys to bound the size of their broadcast. Each remaining key then accounts
# for less than 1 / _MAX_HOT_KEYS of the rows and goes through the regular shuffle join.
_MAX_HOT_KEYS = 50_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    ``never_null`` lists additional join keys that are compared with plain equality, which preserves
    any existing partitioning on them.
    """
    right_aliases = {key: f"_right_{key}" for key in [*never_null, *keys]}
    predicates = [F.col(key) == F.col(right_aliases[key]) for key in never_null]
    predicates += [F.equal_null(key, right_aliases[key]) for key in keys]
    condition = functools.reduce(operator.and_, predicates)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join ``df`` to a materialized ``lookup_df`` that has one or a few rows per key.

    A small lookup table is broadcast. Otherwise a shuffle join is used: rows with hot keys are
    salted across several tasks, and the matching lookup rows are replicated for each salt.
    Detecting hot keys scans the keys of ``df``; pass ``key_source`` if that is cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    hot_keys = _find_hot_keys(df if key_source is None else key_source, keys)
    if hot_keys.isEmpty():
        return null_safe_join(df, lookup_df, keys, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return null_safe_join(side, F.broadcast(hot_keys), keys, "left").fillna(
            {"_salts": 1}
        )

    # Salting by partition id also spreads identical rows and is stable across task retries.
    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), "_salts") + 1
    )
    replicated = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), "_salts"))
    )
    joined = null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def lookup_in_tasks(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    key_source: DataFrame,
) -> DataFrame:
    """Partition ``df`` by ``_task`` and null-safe left-join a materialized ``lookup_df`` to it.

    ``df`` is shuffled only once. If the lookup table is too large to broadcast, each task receives
    the subset it needs and holds it in memory. ``key_source`` must contain the join keys and
    ``_task`` values of ``df``.
    """
    partitioned_df = df.repartitionById(num_partitions, "_task")
    if fits_broadcast(lookup_df):
        return lookup(partitioned_df, lookup_df, keys)
    lookup_by_task = null_safe_join(
        key_source.select("_task", *keys).distinct(), lookup_df, keys
    )
    build_side = lookup_by_task.repartitionById(num_partitions, "_task").hint(
        "shuffle_hash"
    )
    return null_safe_join(
        partitioned_df, build_side, keys, "left", never_null=["_task"]
    )


def get_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of a materialized table.

    If the table is too large to broadcast, the keys are materialized too, as they may be few.
    """
    distinct_keys = df.select(*keys).distinct()
    return distinct_keys if fits_broadcast(df) else materialize(distinct_keys, "keys")


def derive_columns_and_rejoin(
    df: DataFrame,
    input_cols: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    cluster_col: str,
    num_partitions: int,
    assign_tasks: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the columns ``derive`` computes from ``input_cols``, shuffling other columns only once.

    The derived columns are joined back on each row's file and row index, which is unique even for
    duplicate rows. Input that is not a direct file scan is materialized first. Rows from the same
    range of a file with the same ``cluster_col`` value are shuffled contiguously to one partition,
    so they compress well. ``assign_tasks`` may override each row's ``_task``, which determines its
    output partition.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return derive_columns_and_rejoin(
            materialize(df, "rows"),
            input_cols,
            derive,
            cluster_col,
            num_partitions,
            assign_tasks,
        )
    row_id_cols = {
        "_in": F.xxhash64(file_metadata["file_path"]),
        "_at": file_metadata["row_index"],
    }
    row_range = F.floor(F.col("_at") / get_rows_per_task(df.sparkSession))
    partition_id = F.pmod(F.hash(cluster_col, "_in", row_range), F.lit(num_partitions))

    def sort_and_repartition(side: DataFrame, *leading_sort_cols: str) -> DataFrame:
        return side.sortWithinPartitions(
            *leading_sort_cols, *row_id_cols
        ).repartitionById(num_partitions, "_task")

    keyed_df = df.withColumns(row_id_cols).withColumn("_task", partition_id)
    keyed_df = assign_tasks(keyed_df) if assign_tasks else keyed_df
    derived_df = derive(keyed_df.select("_task", *row_id_cols, *input_cols)).drop(
        *input_cols
    )
    return (
        sort_and_repartition(keyed_df, cluster_col)
        .join(sort_and_repartition(derived_df), ["_task", *row_id_cols])
        .drop("_task", *row_id_cols)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of salts each needs."""
    num_salts = F.ceil(F.count("*") / get_rows_per_task(df.sparkSession)).cast("int")
    hot_keys = df.groupBy(*keys).agg(num_salts.alias("_salts")).filter("_salts > 1")
    return materialize(
        hot_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS), "hot-keys"
    )
