"""Test reports on small inputs against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import RUN_AT, make_chart_row, write_tables
from trendlake.query_index import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, rows: list[dict], **tables: list[dict]):
        return QUERIES[name](
            spark, write_tables(tmp_path, chart_entries=rows, **tables)
        )

    return run_query


def march_date(day: int) -> date:
    return date(2024, 3, day)


def march_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, 23, tzinfo=UTC)


def test_arrival_delay_uses_first_arrival_of_each_entry(run):
    arrivals = [("a", 1), ("a", 9), ("b", 1), ("c", 2), ("d", 6)]
    rows = [
        make_chart_row(video_id=video, processed_at=march_timestamp(day))
        for video, day in arrivals
    ]
    assert_same_rows(
        run("late_arrival_profile", rows),
        [("US", 0, 2, 50.0), ("US", 1, 1, 75.0), ("US", 5, 1, 100.0)],
    )


def test_correction_is_latest_minus_first_view_count(run):
    view_histories = {"up": [10, 99, 15], "down": [50, 20], "same": [7, 7], "once": [3]}
    rows = [
        make_chart_row(
            video_id=video, views=views, processed_at=RUN_AT + timedelta(days)
        )
        for video, history in view_histories.items()
        for days, views in enumerate(history)
    ]
    assert_same_rows(
        run("correction_impact", rows), [("US", 2024, 3, 4, 3, 1, 1, -25, 30)]
    )


def test_chart_size_anomalies_require_large_row_count_deviation(run):
    sizes_by_region = {"US": [20] * 5 + [40, 29, 8], "GB": [2] * 5 + [6, 1]}
    rows = [
        make_chart_row(
            region=region, trending_date=march_date(day), video_id=f"v{position}"
        )
        for region, daily_sizes in sizes_by_region.items()
        for day, size in enumerate(daily_sizes, start=1)
        for position in range(size)
    ]
    assert_same_rows(
        run("chart_size_anomalies", rows),
        [
            ("US", march_date(6), 40, 20.0, "long"),
            ("US", march_date(8), 8, 20.0, "short"),
        ],
    )


def test_time_to_trend_uses_first_trending_date(run):
    appearances = [("a", 1), ("a", 20), ("b", 3), ("c", 13)]
    rows = [
        make_chart_row(video_id=video, trending_date=march_date(day))
        for video, day in appearances
    ]
    rows.append(make_chart_row(video_id="unknown", published_at=None))
    assert_same_rows(run("time_to_trend", rows), [("US", None, 3, 4.0, 12.0)])


def test_top_ten_threshold_ignores_charts_with_fewer_than_ten_entries(run):
    views_by_day = {1: range(1, 13), 2: range(10, 110, 10), 3: range(9)}
    rows = [
        make_chart_row(trending_date=march_date(day), video_id=f"v{views}", views=views)
        for day, view_counts in views_by_day.items()
        for views in view_counts
    ]
    assert_same_rows(run("top_ten_thresholds", rows), [("US", 2024, 3, 2, 3, 6.5, 10)])


def test_title_change_is_detected_across_null_title(run):
    daily_snapshots = [("old", 100), (None, 130), ("new", 200), ("new", 500)]
    rows = [
        make_chart_row(trending_date=march_date(day), title=title, views=views)
        for day, (title, views) in enumerate(daily_snapshots, start=1)
    ]
    expected = [("v1", march_date(3), "US", "old", "new", 30.0, 300.0)]
    assert_same_rows(run("title_changes", rows), expected)


def test_tag_is_distinctive_when_overrepresented_in_region(run):
    tags_by_region = {"US": ["both", "baseball"], "GB": ["both", "cricket"]}
    rows = [
        make_chart_row(region=region, video_id=f"{region}{i}", tags_array=tags)
        for region, tags in tags_by_region.items()
        for i in range(4)
    ]
    assert_same_rows(
        run("distinctive_tags", rows),
        [("US", 1, "baseball", 4, 2.0), ("GB", 1, "cricket", 4, 2.0)],
    )
