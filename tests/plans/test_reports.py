"""Test the sort order of saved reports and the query plans that reports produce."""

import re
from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import make_input_df, get_query_plan
from tests.support.tables import make_chart_row
from trendlake.plans.reports import engagement, queries, saved
from trendlake.plans.warehouse import clean
from trendlake.sources.inputs import read_input


def rising(value) -> tuple:
    return value is None, value


def falling(value) -> tuple:
    return value is None, -(
        value.toordinal() if isinstance(value, date) else value or 0
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            queries.top_trending,
            {"region": rising, "trending_date": falling, "trending_rank": rising},
        ),
        (
            queries.engagement_analysis,
            {"region": rising, "avg_engagement_rate": falling},
        ),
        (
            queries.category_trends,
            {
                "year": falling,
                "month": falling,
                "region": rising,
                "trending_video_count": falling,
            },
        ),
    ],
)
def test_saved_reports_are_sorted_with_nulls_last(spark, awkward_dir, query, order):
    rows = query(spark, awkward_dir).collect()
    sort_keys = [
        [key_fn(row[column]) for column, key_fn in order.items()] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_reports_prune_unused_columns(spark, awkward_dir):
    scans = re.findall(
        r"ReadSchema: (.*)", get_query_plan(queries.category_trends(spark, awkward_dir))
    )
    assert scans and not re.search(r"description|tags_array|\btitle", " ".join(scans))


def test_deduplication_and_top_n_apply_window_limit_before_shuffle(spark, awkward_dir):
    cleaned_df = clean.clean_records(read_input(spark, awkward_dir, "landed_videos"))
    for df in (cleaned_df, queries.top_trending(spark, awkward_dir)):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(df))


def test_rates_with_floored_views_round_half_to_even(spark):
    counts = [(1, 2_000_000), (3, 2_000_000), (10, 100), (1, 0)]
    rows = [
        make_chart_row(likes=n, views=views, dislikes=0, comment_count=0)
        for n, views in counts
    ]
    rates_df = engagement.compute_rounded_rates(
        make_input_df(spark, "chart_entries", rows)
    )
    assert_same_rows(
        rates_df.select("engagement_rate", "strict_tier"),
        [(0.0, "low"), (0.0002, "low"), (10.0, "high"), (100.0, "viral")],
    )
