"""Test that the shard lookup table is balanced, stable on resharding and applied without a shuffle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, records
from tests.support.compare import assert_same_rows
from tests.support.frames import count_files_per_partition, get_query_plan
from trendlake.llm.queries import SHARDS, document_shards
from trendlake.llm.sharding import ShardTable

SHARD_NAMES = [f"s{number}" for number in range(20)]


def test_slot_assignment_is_balanced_and_order_independent():
    table = ShardTable(SHARD_NAMES, 5003)
    assert set(Counter(table.owners).values()) == {250, 251}
    assert ShardTable(reversed(SHARD_NAMES), 5003).owners == table.owners


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(ShardTable({"a": 1, "b": 3}, 4001).owners)
    assert slot_counts == {"a": 1000, "b": 3001}


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable(SHARD_NAMES).owners
    after = ShardTable(SHARD_NAMES[1:]).owners
    n_extra_moves = sum(
        old not in (new, SHARD_NAMES[0]) for old, new in zip(before, after, strict=True)
    )
    assert n_extra_moves < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (SHARD_NAMES, 7), (SHARD_NAMES, 100), ({"a": 0}, 7)]
)
def test_rejects_invalid_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_edge_case_rows_are_sharded_by_key_only(spark):
    table = ShardTable(SHARD_NAMES, 101)
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (1, "again"), (None, "a"), (None, "b")]
    )
    sharded_df = table.place(
        docs.withColumns({"slot": F.lit("old"), "shard": F.lit(0)})
    )
    assert_same_rows(sharded_df.drop("slot", "shard"), docs)
    rows = records(sharded_df)
    assert all(row["shard"] == table.owners[row["slot"]] for row in rows)
    assert (
        len({(row["doc_id"], row["slot"]) for row in rows}) == len(EDGE_CASE_TEXTS) + 1
    )
    assert table.place(docs.limit(0)).isEmpty()


def test_hot_key_is_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    docs = make_documents_df(spark, [(min(i, 100), "text") for i in range(300)])
    ShardTable(SHARD_NAMES[:3], 101).write(docs, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")).drop("shard"), docs)
    file_counts = count_files_per_partition(tmp_path / "shards")
    assert len(file_counts) == 3 and max(file_counts.values()) > 3


def test_query_shards_all_documents_without_shuffle(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    assert "hashpartitioning" not in get_query_plan(sharded_df)
    shard_counts = Counter(row["shard"] for row in records(sharded_df.select("shard")))
    assert (
        shard_counts.total() == 1000
        and set(shard_counts) <= set(SHARDS)
        and max(shard_counts.values()) < 16
    )
