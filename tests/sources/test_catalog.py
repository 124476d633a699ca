"""Test registering folders as catalog tables and keeping those tables in sync."""

import shutil
import uuid

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.sources.catalog import RegistrationResult, register_folders
from trendlake.sources.table import ParquetTable


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create a database with one partitioned and one unpartitioned table."""
    name = f"test_{uuid.uuid4().hex}"
    append(spark, tmp_path, "old int", (1, 2023, "01"), (2, None, None))
    make_df(spark, "id int", [(1,)]).write.parquet(str(tmp_path / "flat"))
    assert register_folders(spark, str(tmp_path), name) == RegistrationResult(
        ["facts", "flat"], [], []
    )
    return name


def append(spark, root, column_ddl: str, *rows: tuple) -> None:
    table = ParquetTable(spark, str(root / "facts"), ["year", "region"])
    table.append(make_df(spark, f"{column_ddl}, year int, region string", rows))


def test_registration_is_idempotent(spark, tmp_path, database):
    assert register_folders(spark, str(tmp_path), database).updated == ["facts", "flat"]
    assert_same_rows(
        spark.table(f"{database}.facts"), [(1, 2023, "01"), (2, None, None)]
    )


def test_adds_new_partitions_and_columns_and_keeps_dropped_columns(
    spark, tmp_path, database
):
    append(spark, tmp_path, "new string", ("x", 2024, "US"), ("y", 2024, "us"))
    register_folders(spark, str(tmp_path), database)
    assert_same_rows(
        spark.table(f"{database}.facts").select("old", "new", "region"),
        [(1, None, "01"), (2, None, None), (None, "x", "US"), (None, "y", "us")],
    )


def test_empty_region_reads_as_null_and_internal_columns_are_hidden(
    spark, tmp_path, database
):
    append(spark, tmp_path, "_note string", ("x", 2024, ""))
    register_folders(spark, str(tmp_path), database)
    assert_same_rows(
        spark.table(f"{database}.facts").filter("year = 2024"), [(None, 2024, None)]
    )


def test_reports_missing_folder_and_keeps_its_table(spark, tmp_path, database):
    shutil.rmtree(tmp_path / "flat")
    assert register_folders(spark, str(tmp_path), database).vanished == ["flat"]
    assert spark.catalog.tableExists(f"{database}.flat")


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="Not a database name"):
        register_folders(spark, str(tmp_path), "a`.b")
