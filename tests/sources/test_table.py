"""Test that partitioned tables preserve edge-case partition values and recover from crashes."""

import shutil

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import list_data_files, make_df
from trendlake.sources.table import ParquetTable

SCHEMA = "id int, value string, region string"
ROWS = [(1, "old", "US"), (2, "old", "US"), (3, "old", "GB"), (None, "old", None)]


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    parquet_table = ParquetTable(spark, str(tmp_path), ["region"])
    parquet_table.overwrite(make_df(spark, SCHEMA, ROWS))
    return parquet_table


def test_partition_values_round_trip(spark, tmp_path):
    regions = ("US", "us", "01", "1", "", None, "__EMPTY__", "a/b c%=", "[*}")
    rows = [(0, "x", region) for region in regions]
    ParquetTable(spark, str(tmp_path), ["region"]).overwrite(
        make_df(spark, SCHEMA, rows)
    )
    reopened = ParquetTable(spark, str(tmp_path), ["region"])
    assert_same_rows(reopened.read(), rows)
    assert_same_rows(reopened.read_partitions_of(make_df(spark, SCHEMA, rows)), rows)
    reopened.upsert(make_df(spark, SCHEMA, [(1, "new", "")]), ["id"])
    assert_same_rows(reopened.read(), [*rows, (1, "new", "")])


def test_empty_table_preserves_schema(spark, tmp_path):
    assert (
        ParquetTable(spark, str(tmp_path), ["region"]).overwrite(
            make_df(spark, SCHEMA, [])
        )
        == 0
    )
    reopened = ParquetTable(spark, str(tmp_path), ["region"])
    assert reopened.read().columns == ["id", "value", "region"]


def test_upsert_matches_null_keys_and_reads_only_affected_partitions(
    spark, table, tmp_path
):
    [unaffected_file] = (tmp_path / "region=GB").glob("*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"made-up bytes that fail any reader")

    updates = [(2, "new", "US"), (None, "new", None), (4, "new", "FR")]
    table.upsert(make_df(spark, SCHEMA, updates), ["id", "region"])

    unaffected_file.write_bytes(original_bytes)
    assert_same_rows(table.read(), [ROWS[0], ROWS[2], *updates])
    assert not list((tmp_path / "_pending").iterdir())


def test_crash_between_partition_delete_and_replace_loses_no_data(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "region=US")
        raise OSError("stopped")

    updates_df = make_df(spark, SCHEMA, [(2, "new", "US")])
    monkeypatch.setattr(table, "_publish", delete_partition_and_fail)
    with pytest.raises(OSError, match="stopped"):
        table.upsert(updates_df, ["id"])

    reopened = ParquetTable(spark, str(tmp_path), ["region"])
    reopened.upsert(updates_df, ["id"])
    assert_same_rows(reopened.read(), [ROWS[0], (2, "new", "US"), *ROWS[2:]])

    files_before = list_data_files(tmp_path)
    for instance in (reopened, table):
        instance.recover()
    assert list_data_files(tmp_path) == files_before
    assert not list((tmp_path / "_pending").iterdir())


def test_temporary_files_from_aborted_first_write_are_not_published(spark, tmp_path):
    df = make_df(spark, SCHEMA, ROWS)
    stale_task_dir = tmp_path / "_temporary/0/task_202403150100000000_0001_m_000000"
    df.write.partitionBy("region").parquet(str(stale_task_dir))
    table = ParquetTable(spark, str(tmp_path), ["region"])
    table.replace_partitions(df)
    assert_same_rows(table.read(), ROWS)


def test_rewrite_partitions_rejects_unpartitioned_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(ValueError, match="no partitions"):
        table.rewrite_partitions(table.read())
    assert_same_rows(table.read(), ROWS)
