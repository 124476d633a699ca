"""Test that jobs avoid unnecessary full-row shuffles on large tables."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, make_input_df, get_query_plan
from tests.support.tables import make_chart_row, make_landed_record, write_tables
from trendlake.functions.measures import with_fact_measures
from trendlake.operators.pieces import chunk_groups_locally
from trendlake.operators.sieve import split_by_bloom_filter
from trendlake.plans.maintenance import compaction, queries
from trendlake.plans.models.themes import discover_themes
from trendlake.schemas import FACT_PARTITIONS
from trendlake.scratch import materialize
from trendlake.sources import landing
from trendlake.sources.table import ParquetTable
from trendlake.streaming.queries import stream_daily_top

ROWS = [make_chart_row(video_id=f"v{i}", views=i) for i in range(6)]


@pytest.fixture
def writes(as_if_large, monkeypatch) -> list[tuple[str, str]]:
    """Record the path and query plan of every Parquet write."""

    def spy_write(writer, path, *args, **options) -> None:
        recorded_writes.append((path, get_query_plan(writer._df)))
        original_write(writer, path, *args, **options)

    recorded_writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return recorded_writes


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "trending_videos"), FACT_PARTITIONS)


def count_shuffles(writes, column: str, path_suffix: str = "") -> list[int]:
    """Count the shuffles that include ``column`` in each write whose path has ``path_suffix``."""
    plans = (plan for path, plan in writes if path.endswith(path_suffix))
    return [
        len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan)) for plan in plans
    ]


def materialize_input(spark, name: str, rows: list[dict]):
    return materialize(make_input_df(spark, name, rows), name)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    df = make_df(spark, "key bigint", [(key,) for key in [None, 7, *range(500)]])
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, make_df(spark, "key int", [(7,), (None,)]), ["key"]
    )
    assert_same_rows(candidates_df, [(7,), (7,), (None,)])
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_rewrite_is_published_without_extra_shuffle(spark, table, writes):
    table.overwrite(with_fact_measures(materialize_input(spark, "chart_entries", ROWS)))
    updates_df = with_fact_measures(
        materialize_input(spark, "chart_entries", [make_chart_row(views=9)])
    )
    table.upsert(updates_df, ["video_id"])
    assert_same_rows(table.read().select("views"), [(n,) for n in (0, 9, 2, 3, 4, 5)])
    assert count_shuffles(writes, "description", "trending_videos") == [1, 0]


def test_theme_iterations_reuse_cached_term_occurrences(spark, writes):
    rows = [row | {"title": f"subject{row['views'] % 2}"} for row in ROWS]
    assignments_df, _ = discover_themes(
        materialize_input(spark, "chart_entries", rows), min_videos=2
    )
    assert_same_rows(
        assignments_df, [(row["video_id"], f"title:{row['title']}") for row in rows]
    )
    iteration_plans = [plan for path, plan in writes if "term-themes" in path]
    assert iteration_plans and all(
        "InMemoryTableScan" in plan for plan in iteration_plans
    )


def test_compaction_does_not_shuffle_rows(spark, table, writes):
    df = with_fact_measures(
        materialize_input(spark, "chart_entries", [*ROWS, make_chart_row(region="")])
    )
    for _ in range(2):
        table.append(df)
    writes.clear()
    assert compaction.compact(table) == 14
    assert not any(count_shuffles(writes, "description"))
    assert table.files().count() == 2
    assert_same_rows(table.read().select(df.columns), df.union(df))


def test_interrupted_rewrite_recovers_without_shuffle(
    spark, table, writes, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    table.overwrite(with_fact_measures(materialize_input(spark, "chart_entries", ROWS)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "_publish", fail_publish)
        table.rewrite_partitions(table.read().filter("views > 3"))
    writes.clear()
    table.recover()
    assert_same_rows(table.read().select("views"), [(4,), (5,)])
    assert count_shuffles(writes, "description") == [0]


def test_merged_micro_batch_is_written_without_extra_shuffle(spark, tmp_path, writes):
    assert (
        stream_daily_top(spark, write_tables(tmp_path, chart_entries=ROWS)).count() == 6
    )
    assert count_shuffles(writes, "title", "entry_versions") == [0]


def test_rewrite_is_staged_as_zstd_and_published_as_snappy(
    spark, table, tmp_path, monkeypatch
):
    def get_codecs(pattern: str) -> set[str]:
        footers = (pq.read_metadata(file) for file in tmp_path.rglob(pattern))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    def spy_publish(df):
        staged_codecs.update(get_codecs("_pending/*/*.parquet"))
        return original_publish(df)

    table.overwrite(with_fact_measures(materialize_input(spark, "chart_entries", ROWS)))
    staged_codecs = set()
    original_publish = table._publish
    monkeypatch.setattr(table, "_publish", spy_publish)
    assert table.rewrite_partitions(table.read()) == 6
    assert (staged_codecs, get_codecs("*.parquet")) == ({"ZSTD"}, {"SNAPPY"})


def test_landing_write_limits_records_per_file_without_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    def spy_write(df, *args, **options) -> None:
        plans.append(get_query_plan(df))
        original_write(df, *args, **options)

    plans = []
    original_write = landing.write_text_files
    monkeypatch.setattr(landing, "write_text_files", spy_write)
    monkeypatch.setattr(landing, "RECORDS_PER_FILE", 4)
    regions = ("US", "GB", None)
    rows = [
        make_landed_record(views=str(n), region=regions[n % 3], description="")
        for n in range(30)
    ]
    records_df = materialize(
        make_input_df(spark, "landed_videos", rows * 2).repartition(3), "records"
    )
    zone = landing.LandingZone(spark, str(tmp_path))
    zone.restore_records(records_df)
    landed_df = zone.read_records(with_path=True)
    assert_same_rows(
        landed_df.select("views", "region"), records_df.select("views", "region")
    )
    assert max(count for _, count in landed_df.groupBy("path").count().collect()) == 4
    assert ["Exchange" in plan for plan in plans] == [False]


def test_small_groups_spread_across_partitions_form_one_chunk_each(spark, as_if_large):
    df = spark.range(0, 40, numPartitions=8).selectExpr("id % 2 AS key")
    chunked_df = chunk_groups_locally(df, ["key"], limit=1000)
    assert_same_rows(
        chunked_df.groupBy("key", "piece").count(), [(0, 0, 20), (1, 0, 20)]
    )
