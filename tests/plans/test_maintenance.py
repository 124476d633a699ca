"""Tests that maintenance jobs are idempotent and rewrite only the affected partitions."""

import shutil
from datetime import date, timedelta

import pytest

from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import (
    list_data_files,
    count_files_per_partition,
    make_input_df,
)
from tests.support.tables import (
    RUN_AT,
    make_category_row,
    make_category_document,
    make_chart_row,
)
from trendlake.functions.measures import with_fact_measures
from trendlake.plans.maintenance import compaction, dimension, queries
from trendlake.schemas import FACT_PARTITIONS
from trendlake.sources.table import ParquetTable, create_scratch_table

NEXT_RUN_AT = RUN_AT + timedelta(days=1)
MARCH_US, MARCH_GB = (f"year=2024/month=3/region={region}" for region in ("US", "GB"))


def make_chart_entries_df(spark, *rows: dict):
    return make_input_df(spark, "chart_entries", list(rows))


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    """Return a fact table with two US videos and one GB video."""
    fact_table = ParquetTable(spark, str(tmp_path), FACT_PARTITIONS)
    entries_df = make_chart_entries_df(
        spark,
        make_chart_row(),
        make_chart_row(video_id="v2"),
        make_chart_row(region="GB"),
    )
    fact_table.overwrite(with_fact_measures(entries_df))
    return fact_table


@pytest.fixture
def gb_stays_untouched(table, tmp_path):
    files_before = list_data_files(tmp_path / MARCH_GB)
    yield
    assert files_before and list_data_files(tmp_path / MARCH_GB) == files_before


def test_compaction_preserves_rows(spark, table, tmp_path, gb_stays_untouched):
    for _ in range(3):
        table.append(
            with_fact_measures(make_chart_entries_df(spark, *[make_chart_row()] * 5))
        )
    rows_before = to_tuples(table.read())

    assert compaction.compact(table, max_files=2, target_bytes=1) == 17
    assert count_files_per_partition(tmp_path)[MARCH_US] <= 2
    assert_same_rows(table.read(), rows_before)
    assert compaction.compact(table, max_files=2, target_bytes=1) == 0


def test_interrupted_compaction_recovers_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    def fail_during_publish(*_):
        shutil.rmtree(tmp_path / MARCH_US)
        raise OSError("stopped")

    table.append(
        with_fact_measures(make_chart_entries_df(spark, make_chart_row(video_id="v3")))
    )
    rows_before = to_tuples(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "_publish", fail_during_publish)
        compaction.compact(table)
    compaction.compact(ParquetTable(spark, str(tmp_path), FACT_PARTITIONS))
    assert_same_rows(table.read(), rows_before)
    assert count_files_per_partition(tmp_path)[MARCH_US] == 1


def test_compaction_preserves_columns_across_schema_versions(spark, table, tmp_path):
    new_entries_df = with_fact_measures(
        make_chart_entries_df(spark, make_chart_row(video_id="v3"))
    )
    table.append(new_entries_df.withColumnRenamed("dislikes", "shares"))
    compaction.compact(table)
    compacted_df = (
        ParquetTable(spark, str(tmp_path), FACT_PARTITIONS)
        .read()
        .filter("region = 'US'")
    )
    assert_same_rows(
        compacted_df.select("video_id", "dislikes", "shares"),
        [("v1", 200, None), ("v2", 200, None), ("v3", None, 200)],
    )


def test_merge_mapping_is_idempotent(spark):
    table = create_scratch_table(spark, "category_mapping", ["region"])
    existing_rows = [
        make_category_row(1, "US", "Old"),
        make_category_row(2, "GB", "Kept"),
        make_category_row(None, None, None),
    ]
    table.overwrite(make_input_df(spark, "region_categories", existing_rows))
    document = make_category_document(
        1, "US", date(2024, 3, 1), (1, "New", None), (3, "Added", True)
    )
    documents_df = make_input_df(spark, "landed_categories", [document])

    dimension.merge_mapping(table.read(), documents_df, table)
    merged_rows = to_tuples(table.read())
    changes_df = dimension.merge_mapping(table.read(), documents_df, table)

    assert (
        sorted(row.action for row in changes_df.collect())
        == ["kept"] * 2 + ["unchanged"] * 2
    )
    assert_same_rows(table.read(), merged_rows)
