"""Test row-level measures on worked examples and boundary values."""

from datetime import UTC, date, datetime

import pytest

from tests.support.frames import make_input_df
from tests.support.tables import make_chart_row
from trendlake.functions.measures import with_measures

LIKES_ONLY_COUNTS = {"views": 100, "dislikes": 0, "comment_count": 0}
SUNDAY_NIGHT_UTC = datetime(2024, 2, 25, 23, 30, tzinfo=UTC)


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ({}, {"engagement_rate": 6.7, "days_to_trend": 2, "views_per_day": 50_000}),
        ({"likes": 3, "dislikes": 1}, {"like_ratio": 75}),
        ({"likes": 0, "dislikes": 0}, {"like_ratio": 0}),
        ({"views": 0, "likes": None}, {"engagement_rate": 0}),
        (
            {"likes": None},
            {"engagement_rate": None, "like_ratio": 0, "engagement_tier": "low"},
        ),
        ({"likes": 2**63 - 1, "dislikes": 2**63 - 1}, {"like_ratio": 50}),
        (LIKES_ONLY_COUNTS | {"likes": 10}, {"engagement_tier": "viral"}),
        (LIKES_ONLY_COUNTS | {"likes": 5}, {"engagement_tier": "high"}),
        (LIKES_ONLY_COUNTS | {"likes": 2}, {"engagement_tier": "medium"}),
        (LIKES_ONLY_COUNTS | {"likes": 1}, {"engagement_tier": "low"}),
        ({"description": "😀" * 200}, {"content_type": "minimal"}),
        ({"description": "x" * 1000}, {"content_type": "standard"}),
        ({"description": "x" * 1001}, {"content_type": "long_form"}),
        (
            {"tags_array": None, "title": None},
            {"tag_count": None, "title_length": None},
        ),
        ({"tags_array": ["a", "a", None]}, {"tag_count": 3}),
        (
            {"published_at": SUNDAY_NIGHT_UTC},
            {"publish_day_of_week": 1, "publish_hour": 23},
        ),
        ({"published_at": None}, {"days_to_trend": None, "views_per_day": 100_000}),
        (
            {"trending_date": date(2024, 2, 27)},
            {"days_to_trend": -1, "views_per_day": 100_000},
        ),
    ],
)
def test_measures(spark, given, expected):
    row = with_measures(
        make_input_df(spark, "chart_entries", [make_chart_row(**given)])
    ).first()
    assert {name: row[name] for name in expected} == pytest.approx(expected)
