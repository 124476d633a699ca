"""Tests that broadcast and salted lookups return the same rows and that hot keys are distributed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_query_plan
from trendlake.operators.joins import lookup
from trendlake.operators.pieces import chunk_groups
from trendlake.scratch import materialize
from trendlake.session import clone_session

SKEWED_KEYS = ["hot"] * 400 + [None] * 50 + ["cold", "absent", ""]
LOOKUP_TABLE = {"hot": 1, None: 2, "cold": 3, "unused": 4}

EXPECTED_BY_JOIN_TYPE = {
    "left": [(key, LOOKUP_TABLE.get(key)) for key in SKEWED_KEYS],
    "inner": [(key, LOOKUP_TABLE[key]) for key in SKEWED_KEYS if key in LOOKUP_TABLE],
    "left_semi": [(key,) for key in SKEWED_KEYS if key in LOOKUP_TABLE],
    "left_anti": [(key,) for key in SKEWED_KEYS if key not in LOOKUP_TABLE],
}


def run_lookup_join(spark, how="left"):
    skewed_df = make_df(spark, "key string", [(key,) for key in SKEWED_KEYS])
    lookup_df = materialize(
        make_df(spark, "key string, value int", LOOKUP_TABLE.items()), "table"
    )
    return lookup(skewed_df, lookup_df, ["key"], how)


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_lookup_returns_expected_rows_for_join_type(spark, either_size, how):
    assert_same_rows(run_lookup_join(spark, how), EXPECTED_BY_JOIN_TYPE[how])


def test_small_table_uses_broadcast_join(spark):
    assert "BroadcastHashJoin" in get_query_plan(run_lookup_join(spark))


def test_large_table_uses_sort_merge_join_and_salts_hot_key(spark, as_if_large):
    joined_df = run_lookup_join(
        clone_session(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False})
    )
    assert "SortMergeJoin" in get_query_plan(joined_df)
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_chunk_groups_splits_group_of_duplicate_rows(spark):
    skewed_df = materialize(
        make_df(spark, "key string", [(key,) for key in SKEWED_KEYS]), "rows"
    )
    chunked_df = chunk_groups(skewed_df, ["key"], limit=100)
    assert_same_rows(chunked_df.drop("piece"), skewed_df)
    chunks_per_key = Counter(key for key, _ in chunked_df.distinct().collect())
    assert chunks_per_key == dict.fromkeys(SKEWED_KEYS, 1) | {"hot": 4}
