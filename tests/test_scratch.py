"""Tests for scratch tables in the shared checkpoint directory and for session config isolation."""

import subprocess
import sys
from pathlib import Path

from trendlake.scratch import scratch_path, scratch_scope
from trendlake.session import run_concurrently, get_rows_per_task, clone_session

WRITE_SCRATCH_TABLE_SCRIPT = """
import pathlib, sys
from trendlake.scratch import scratch_path
from trendlake.session import build_session
spark = build_session({"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[1]})
pathlib.Path(scratch_path(spark, "table")).write_text("rows")
"""


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def make_table() -> Path:
        path = Path(scratch_path(spark, "table"))
        path.mkdir(parents=True)
        return path

    unscoped_path = make_table()
    with scratch_scope(spark):
        scoped_paths = [make_table(), *run_concurrently(spark, make_table)]

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in [unscoped_path, *scoped_paths]
    )
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_unscoped_tables_are_deleted_on_process_exit(tmp_path):
    (tmp_path / "trendlake").mkdir()
    (tmp_path / "trendlake" / "of-another-run").touch()
    command = [sys.executable, "-c", WRITE_SCRATCH_TABLE_SCRIPT, str(tmp_path)]
    # The JVM inherits the captured pipes, so this also waits for the JVM to exit.
    subprocess.run(
        command, cwd=Path(__file__).parent.parent, capture_output=True, check=True
    )
    assert [path.name for path in (tmp_path / "trendlake").iterdir()] == [
        "of-another-run"
    ]


def test_cloned_session_inherits_config_and_isolates_overrides(spark, as_if_large):
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert get_rows_per_task(clone) == get_rows_per_task(spark) == 20
    assert clone.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (clone, spark)] == [
        "3",
        "8",
    ]
