"""Test that streaming jobs produce the same output regardless of batching, restarts and replays."""

import os
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import list_data_files
from tests.support.tables import (
    RUN_AT,
    make_arrow_table,
    make_chart_row,
    to_csv_bytes,
    write_landing_document,
    write_landing_file,
    make_landed_record,
    make_s3_notification,
)
from trendlake.definitions import definition_sql
from trendlake.plans.warehouse.clean import FACT_COLUMNS, clean_records
from trendlake.schemas import LANDED_FIELDS
from trendlake.sources.inputs import read_input
from trendlake.sources.objects import ObjectStore
from trendlake.streaming import queries, sinks
from trendlake.streaming.jobs import JOBS, Folders
from trendlake.streaming.runner import Checkpoint


class StreamingJobHarness:
    """Writes input for a streaming job, and rebuilds and restarts the job on every run."""

    def __init__(self, spark, base_dir: Path):
        self.source = base_dir / "in"
        self.target = base_dir / "out"
        self.progress = base_dir / "progress"
        self.checkpoint = Checkpoint(spark, str(self.progress), state_partitions=2)
        self.folders = Folders(spark, str(self.source), str(self.target))

    def deliver(self, table: str, rows: list[dict]) -> None:
        if table == "landed_categories":
            for document in rows:
                write_landing_document(self.source, document)
            return
        is_csv = table == "landed_videos"
        input_dir = self.source / (
            "csv/US/2024-03-15" if is_csv else f"{table}.parquet"
        )
        input_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(input_dir.iterdir()))
        if is_csv:
            (input_dir / f"{file_index}.csv").write_bytes(
                to_csv_bytes(rows, LANDED_FIELDS)
            )
        else:
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{file_index}.parquet"
            )

    def run(self, job: str) -> None:
        self.checkpoint.catch_up(JOBS[job].writer(self.folders, self.checkpoint))

    def result(self, job: str):
        return JOBS[job].result(self.folders)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the batch was written."""
        last_batch_id = max(
            int(file.name) for file in (self.progress / "commits").glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.progress / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


# Maps each job to the query whose SQL definition gives its expected output.
QUERY_BY_JOB = {
    "append-facts": queries.stream_ingest_files,
    "upsert-facts": queries.stream_upsert_partitions,
    "categories": queries.stream_category_mapping,
    "load": queries.stream_load_announced_files,
    "route": queries.stream_route_events,
    "readiness": queries.stream_region_readiness,
    "arrivals": queries.stream_arrival_windows,
    "bursts": queries.stream_delivery_bursts,
    "category-summary": queries.stream_category_summary,
    "daily-top": queries.stream_daily_top,
    "videos": queries.stream_video_state,
}


@pytest.mark.parametrize("job", JOBS)
def test_output_is_unaffected_by_input_order_restarts_and_batch_replay(
    site, awkward_dir, job
):
    table = JOBS[job].reads
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    categories = pq.read_table(f"{awkward_dir}/region_categories.parquet").to_pylist()
    site.deliver("region_categories", categories)
    if job == "load":
        site.folders = replace(site.folders, raw=f"{site.source}-raw")
        landed_tables = ("landed_videos", "landed_categories")
        landed_dfs = (
            read_input(site.folders.spark, awkward_dir, name) for name in landed_tables
        )
        ObjectStore(site.folders.zone).restore(*landed_dfs)

    for batch in (rows[::2], rows[1::2]):
        site.deliver(table, batch)
        site.run(job)
    site.forget_last_commit()
    site.run(job)
    site.run(job)

    expected = run_sql(awkward_dir, definition_sql(QUERY_BY_JOB[job]))
    assert_same_rows(site.result(job), expected)


def test_redelivered_message_does_not_duplicate_job_request(site):
    message = make_s3_notification(1, 0, ("csv/US/2024-03-15/a.csv", 5))
    for batch in ([message], [message, message | {"message_id": 2}]):
        site.deliver("file_events", batch)
        site.run("route")
    requests_df = site.folders.log("requests").read()
    assert_same_rows(requests_df.select("message_id", "batch_id"), [(1, 0), (2, 1)])


def test_late_message_merges_two_bursts(site):
    for event_seconds, expected_bursts in (([0, 1200], 2), ([600], 1)):
        site.deliver(
            "file_events",
            [make_s3_notification(s, s, ("csv/US/a.csv", 5)) for s in event_seconds],
        )
        site.run("bursts")
        assert site.result("bursts").count() == expected_bursts


def test_correction_promotes_previously_excluded_entry_into_top_ten(site):
    entries = [
        make_chart_row(video_id=f"v{views}", views=views) for views in range(1, 12)
    ]
    correction = make_chart_row(
        video_id="v11", views=0, processed_at=RUN_AT + timedelta(days=1)
    )
    for batch, min_views in ((entries, 2), ([correction], 1)):
        site.deliver("chart_entries", batch)
        site.run("daily-top")
        top_df = site.result("daily-top").select("views")
        assert_same_rows(
            top_df, [(views,) for views in range(min_views, min_views + 10)]
        )


def test_only_changed_videos_are_emitted(site):
    for batch in (
        [make_chart_row(), make_chart_row(video_id="v2")],
        [make_chart_row(region="GB")],
    ):
        site.deliver("chart_entries", batch)
        site.run("videos")
    emitted_df = (
        site.folders.log("videos").read().select("batch_id", "video_id", "regions")
    )
    assert_same_rows(emitted_df, [(0, "v1", 1), (0, "v2", 1), (1, "v1", 2)])


def test_streaming_upsert_does_not_rewrite_unaffected_partitions(site):
    partition_dir = site.target / "upserted_videos/year=2024/month=3/region=GB"
    write_landing_file(site.source, [make_landed_record(region="GB")])
    site.run("upsert-facts")
    files_before = list_data_files(partition_dir)

    write_landing_file(site.source, [make_landed_record()])
    writer = JOBS["upsert-facts"].writer(site.folders, site.checkpoint)
    query = site.checkpoint.follow(writer, every="1 second")
    query.processAllAvailable()
    query.stop()

    assert files_before and list_data_files(partition_dir) == files_before
    assert site.result("upsert-facts").count() == 2


def test_new_file_with_old_modification_time_is_processed(site):
    write_landing_file(site.source, [make_landed_record()])
    site.run("append-facts")
    write_landing_file(site.source, [make_landed_record()], name="restored.csv")
    os.utime(site.source / "csv/US/2024-03-15/restored.csv", (RUN_AT.timestamp(),) * 2)
    site.run("append-facts")
    assert site.result("append-facts").first().row_count == 2


@pytest.mark.parametrize("job", ["append-facts", "upsert-facts"])
def test_streams_match_columns_by_name_like_the_batch_reader(spark, site, job):
    without_category = [name for name in LANDED_FIELDS if name != "category_id"]
    for i, columns in enumerate(
        [LANDED_FIELDS[::-1], without_category, ["note", *LANDED_FIELDS]]
    ):
        write_landing_file(
            site.source, [make_landed_record(video_id=f"v{i}")], f"{i}.csv", columns
        )
    write_landing_file(site.source, [make_landed_record()], "unrelated.csv", ["note"])
    site.run(job)
    [table_dir] = site.target.iterdir()
    expected_df = clean_records(site.folders.zone.read_records()).select(FACT_COLUMNS)
    assert_same_rows(expected_df.select("region", "views"), [("US", 100_000)] * 3)
    assert_same_rows(
        spark.read.parquet(str(table_dir)).select(FACT_COLUMNS), expected_df
    )


def test_loads_only_announced_files_and_tolerates_missing_files(site):
    site.folders = replace(site.folders, raw=f"{site.source}-raw")
    for name in ("told", "untold"):
        write_landing_file(
            Path(site.folders.raw),
            [make_landed_record(video_id=name)],
            f"{name} one.csv",
        )
    prefix = "csv/US/2024-03-15"
    for message_id in (1, 2):
        files = (f"{prefix}/told+one.csv", 5), (f"{prefix}/lost.csv", 5)
        site.deliver("file_events", [make_s3_notification(message_id, 0, *files)])
        site.run("load")
    assert_same_rows(
        site.result("load"),
        [
            (f"{prefix}/told one.csv", "loaded", 2, 1, 100_000),
            (f"{prefix}/lost.csv", "missing", 2, 0, None),
            (f"{prefix}/untold one.csv", "unannounced", 0, 0, None),
        ],
    )


def test_daily_top_reads_only_affected_entry_version_partitions(site):
    other_chart_rows = [
        make_chart_row(region="GB"),
        make_chart_row(trending_date=date(2024, 3, 2)),
    ]
    site.deliver("chart_entries", [make_chart_row(), *other_chart_rows])
    site.run("daily-top")
    for file in (site.target / "entry_versions").rglob("*.parquet"):
        if not file.match("region=US/day=1/*"):
            file.write_bytes(b"made-up bytes that fail any reader")
    site.deliver("chart_entries", [make_chart_row(video_id="v2")])
    site.run("daily-top")
    assert site.result("daily-top").count() == 4


def test_reading_latest_rows_skips_batches_before_last_snapshot(site, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    for video_id, views in (("v1", 1), ("v2", 2), ("v2", 3)):
        site.deliver("chart_entries", [make_chart_row(video_id=video_id, views=views)])
        site.run("videos")
    for file in site.target.glob("videos/batch_id=[01]/*.parquet"):
        file.write_bytes(b"made-up bytes that fail any reader")
    assert_same_rows(
        site.result("videos").select("video_id", "max_views"), [("v1", 1), ("v2", 3)]
    )
