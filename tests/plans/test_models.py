"""Test models for complete output, improvement over holdout baselines, and target leakage."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_tuples, select
from tests.support.frames import make_df, make_input_df
from tests.support.tables import make_chart_row, write_tables
from trendlake.functions.measures import with_measures
from trendlake.plans.chart_rows import (
    get_first_appearances,
    filter_known_region_and_date,
)
from trendlake.plans.models import HOLDOUT_START_DATE, first_day, outlook, queries, text
from trendlake.plans.models.themes import discover_themes
from trendlake.sources.inputs import read_input

RATED_DEBUTS_SQL = "debuts WHERE views > 0 AND engagement_rate IS NOT NULL"
HOLDOUT_PREDICATE = f"trending_date >= '{HOLDOUT_START_DATE}'"


def accuracy_gain_over_baseline(pairs: list[tuple], train_labels: list[tuple]) -> float:
    [((majority,), _)] = Counter(train_labels).most_common(1)
    return np.mean(
        [int(actual == pred) - int(actual == majority) for actual, pred in pairs]
    )


def test_regression_matches_least_squares_fit(spark, tables_dir):
    samples = select(
        tables_dir,
        """SELECT 1, title_length, tag_count, sin(pi() * publish_hour / 12),
                  cos(pi() * publish_hour / 12), publish_day_of_week IN (1, 7), ln(1 + views)
           FROM debuts WHERE views >= 0 AND title_length + tag_count + publish_hour IS NOT NULL""",
    )
    rows = to_tuples(queries.views_regression(spark, tables_dir))
    terms, coefficients, video_counts = zip(*rows, strict=True)
    assert terms == (
        "intercept",
        "title_length",
        "tag_count",
        "hour_sin",
        "hour_cos",
        "weekend",
    )
    assert set(video_counts) == {len(samples)}
    matrix = np.array(samples, float).reshape(-1, 7)
    assert coefficients == pytest.approx(
        np.linalg.lstsq(matrix[:, :6], matrix[:, 6])[0], abs=1e-8
    )


def test_tier_model_scores_every_holdout_video(spark, tables_dir):
    rows = to_tuples(queries.engagement_tier_model(spark, tables_dir))
    expected = select(
        tables_dir,
        f"SELECT video_id, engagement_tier FROM {RATED_DEBUTS_SQL} AND {HOLDOUT_PREDICATE}",
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2] for row in rows} <= {"viral", "high", "medium", "low"}


def test_tier_model_beats_majority_class_baseline(spark, sample_dir):
    pairs = [
        row[1:] for row in to_tuples(queries.engagement_tier_model(spark, sample_dir))
    ]
    train_labels = select(
        sample_dir,
        f"SELECT engagement_tier FROM {RATED_DEBUTS_SQL} AND NOT {HOLDOUT_PREDICATE}",
    )
    assert accuracy_gain_over_baseline(pairs, train_labels) >= 0.03


def test_category_model_assigns_known_category_to_holdout_and_unlabelled_videos(
    spark, tables_dir
):
    rows = to_tuples(queries.category_from_text(spark, tables_dir))
    is_scored = f"(category_id IS NULL OR {HOLDOUT_PREDICATE})"
    expected = select(
        tables_dir, f"SELECT video_id, category_id FROM debuts WHERE {is_scored}"
    )
    train_labels = select(
        tables_dir, f"SELECT category_id FROM debuts WHERE NOT {is_scored}"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2:] for row in rows} <= set(train_labels)


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    predictions_df = (
        queries.category_from_text(spark, sample_dir).dropna().drop("video_id")
    )
    train_labels = select(
        sample_dir, f"SELECT category_id FROM debuts WHERE NOT {HOLDOUT_PREDICATE}"
    )
    assert accuracy_gain_over_baseline(to_tuples(predictions_df), train_labels) >= 0.3


def test_forecast_covers_every_holdout_pair_of_consecutive_days(spark, tables_dir):
    rows = to_tuples(queries.next_day_views_forecast(spark, tables_dir))
    expected = select(
        tables_dir,
        f"""SELECT video_id, region, b.trending_date, a.views, b.views
            FROM entries a JOIN entries b USING (video_id, region)
            WHERE b.trending_date = a.trending_date + 1 AND least(a.views, b.views) >= 0
              AND b.{HOLDOUT_PREDICATE}""",
    )
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row[5] < math.inf for row in rows)


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    rows = to_tuples(queries.next_day_views_forecast(spark, sample_dir))
    previous, actual, predicted = np.log1p([row[3:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(previous - actual).mean()


def test_breakout_model_scores_every_holdout_video_with_a_full_week(spark, tables_dir):
    rows = to_tuples(queries.region_breakout_model(spark, tables_dir))
    expected = select(
        tables_dir,
        f"""SELECT video_id, min(day) AS first_date,
                   len([d FOR d IN list(day) IF d - first_date BETWEEN 1 AND 7]) > 0
            FROM (SELECT video_id, region, min(trending_date) AS day FROM entries GROUP BY ALL)
            GROUP BY video_id
            HAVING first_date BETWEEN '{HOLDOUT_START_DATE}'
                                  AND (SELECT max(trending_date) - 7 FROM entries)""",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_breakout_model_auc_beats_random_baseline(spark, large_sample_dir):
    rows = to_tuples(queries.region_breakout_model(spark, large_sample_dir))
    positives, negatives = (
        [row[3] for row in rows if row[2] == label] for label in (True, False)
    )
    area_under_curve = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert area_under_curve >= 0.6


@pytest.mark.parametrize(
    ("predict", "answer", "hidden_from"),
    [
        (
            lambda df: first_day.predict_tiers(get_first_appearances(df)),
            "likes",
            HOLDOUT_START_DATE,
        ),
        (
            lambda df: text.suggest_categories(get_first_appearances(df)),
            "category_id",
            HOLDOUT_START_DATE,
        ),
        (outlook.forecast_views, "views", date(2024, 3, 2)),
    ],
    ids=["tiers", "categories", "forecast"],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, predict, answer, hidden_from
):
    entries_df = read_input(spark, awkward_dir, "chart_entries")
    is_holdout = F.col("trending_date") >= hidden_from
    perturbed_df = entries_df.withColumn(
        answer, F.col(answer) * F.when(is_holdout, 1000).otherwise(1)
    )
    before, after = (
        to_tuples(predict(with_measures(df))) for df in (entries_df, perturbed_df)
    )
    assert set(before) != set(after)
    assert_same_rows(
        [(row[0], row[-1]) for row in after], [(row[0], row[-1]) for row in before]
    )


def test_breakout_probabilities_have_no_target_leakage(spark, sample_dir):
    entries_df = filter_known_region_and_date(
        read_input(spark, sample_dir, "chart_entries")
    )
    first_date = F.min("trending_date").over(Window.partitionBy("video_id"))
    is_outcome = (first_date >= HOLDOUT_START_DATE) & (
        F.col("trending_date") > first_date
    )
    perturbed_df = entries_df.withColumn(
        "region", F.when(is_outcome, "XX").otherwise(F.col("region"))
    )
    before, after = (
        to_tuples(outlook.predict_breakouts(with_measures(df)))
        for df in (entries_df, perturbed_df)
    )
    assert set(before) != set(after)
    assert_same_rows(
        [(row[0], row[-1]) for row in after], [(row[0], row[-1]) for row in before]
    )


def test_every_channel_is_assigned_a_segment(spark, tables_dir):
    rows = to_tuples(queries.channel_segments(spark, tables_dir))
    expected = select(
        tables_dir,
        """SELECT channel_title, count(DISTINCT video_id), avg(views), avg(engagement_rate)
           FROM entries
           WHERE channel_title IS NOT NULL AND views > 0
             AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
           GROUP BY ALL""",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row[4] for row in rows} <= set(range(5))


@pytest.fixture
def two_tight_groups_dir(tmp_path) -> str:
    views = [*range(1000, 1200, 2), *range(100_000_000, 120_000_000, 200_000)]
    no_engagement = {"likes": 0, "dislikes": 0, "comment_count": 0}
    rows = [
        make_chart_row(
            video_id=f"v{n}", channel_title=f"c{n}", views=n, **no_engagement
        )
        for n in views
    ]
    return write_tables(tmp_path, chart_entries=rows)


@pytest.mark.parametrize("folder", ["sample_dir", "two_tight_groups_dir"])
def test_segment_inertia_is_close_to_best_kmeans_random_restart(spark, request, folder):
    rows = to_tuples(queries.channel_segments(spark, request.getfixturevalue(folder)))
    assert {row[4] for row in rows} == set(range(5))
    points = np.log1p([row[1:4] for row in rows])
    points = points[:, np.ptp(points, axis=0) > 0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels) -> float:
        return sum(
            points[labels == k].var(axis=0).sum() * np.sum(labels == k)
            for k in set(labels)
        )

    def run_kmeans(seed: int):
        centroids = np.random.default_rng(seed).permutation(points)[:5]
        for _ in range(30):
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return labels

    best_inertia = min(compute_inertia(run_kmeans(seed)) for seed in range(100))
    assert compute_inertia(np.array([row[4] for row in rows])) <= 1.02 * best_inertia


def test_themes_cover_every_video_per_region_and_month(spark, tables_dir):
    video_counts = Counter()
    shares = defaultdict(float)
    for row in queries.content_themes(spark, tables_dir).collect():
        video_counts[row.region, row.month_start] += row.videos
        shares[row.region, row.month_start] += row.share_pct
    select_clause = "SELECT region, make_date(year, month, 1), count(DISTINCT video_id), 100::DOUBLE"
    assert_same_rows(
        [(*key, count, shares[key]) for key, count in video_counts.items()],
        select(tables_dir, f"{select_clause} FROM entries GROUP BY ALL"),
    )


def test_themes_split_a_category_and_track_monthly_share_change(spark, tmp_path):
    monthly_counts_by_topic = {
        ("piano sonata", 1): (8, 2),
        ("drum solo", 1): (2, 8),
        ("bread baking", 2): (10, 10),
        ("chess opening", 3): (20, 20),
    }
    rows = [
        make_chart_row(
            video_id=f"{topic} {month} {i}",
            trending_date=date(2024, month, 1),
            category_id=category_id,
            title=f"the {topic}",
        )
        for (topic, category_id), monthly_counts in monthly_counts_by_topic.items()
        for month, count in enumerate(monthly_counts, start=1)
        for i in range(count)
    ]
    themes_df = queries.content_themes(
        spark, write_tables(tmp_path, chart_entries=rows)
    )
    february_df = themes_df.filter("month(month_start) = 2")
    assert_same_rows(
        february_df.select("keywords", "category_id", "videos", "share_change_pct"),
        [
            ("title:piano, title:sonata", 1, 2, -15.0),
            ("title:drum, title:solo", 1, 8, 15.0),
            ("title:baking, title:bread", 2, 10, 0.0),
            ("title:chess, title:opening", 3, 20, 0.0),
        ],
    )


def test_themes_are_independent_of_categories_and_use_later_titles(spark, tmp_path):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    categories_by_topic = {
        "piano sonata": [1] * 40,
        "drum solo": [1, 2, 3] * 13,
        "bread baking": [1] * 20,
    }
    rows = [
        make_chart_row(
            video_id=f"{topic} {i}",
            trending_date=january,
            category_id=category,
            title=topic,
        )
        for topic, categories in categories_by_topic.items()
        for i, category in enumerate(categories)
    ]
    for day, title in ((january, None), (february, "drum solo")):
        rows.append(make_chart_row(video_id="retitled", trending_date=day, title=title))
    themes_df = queries.content_themes(
        spark, write_tables(tmp_path, chart_entries=rows)
    )
    assert_same_rows(
        themes_df.select("theme", "month_start", "videos"),
        [
            (f"title:{word}", month, video_count)
            for word, counts in {
                "piano": (40, 0),
                "drum": (40, 1),
                "baking": (20, 0),
            }.items()
            for month, video_count in zip((january, february), counts, strict=True)
        ],
    )


def make_tagged_videos_df(spark, tags: list[str]):
    rows = [
        make_chart_row(
            video_id=f"v{i}",
            title=None,
            description=None,
            tags_array=video_tags.split(),
        )
        for i, video_tags in enumerate(tags)
    ]
    return make_input_df(spark, "chart_entries", rows)


def test_theme_discovery_iterates_until_convergence(spark, caplog):
    # One video is reassigned in each of the first three iterations.
    videos_df = make_tagged_videos_df(
        spark, ["alto bass", "alto cello", "bass", "bass cello", "cello"]
    )
    assignments_df, _ = discover_themes(videos_df, min_videos=2)
    assert_same_rows(assignments_df, [(f"v{i}", "tag:alto") for i in range(5)])
    assert "do not settle" not in caplog.text


def test_theme_discovery_stops_with_warning_when_assignments_cycle(
    spark, caplog, monkeypatch
):
    tags = ["alto", "bass", "cello"]
    schema = "video_id string, theme string"
    cycle_dfs = [
        make_df(spark, schema, [("v0", f"tag:{tag}"), ("v1", f"tag:{tag}")])
        for tag in tags
    ]
    iterations = itertools.islice(itertools.cycle(cycle_dfs), 4)
    monkeypatch.setattr(
        "trendlake.plans.models.themes._best_supported", lambda *_: next(iterations)
    )
    assignments_df, _ = discover_themes(
        make_tagged_videos_df(spark, tags * 2), min_videos=2
    )
    assert_same_rows(assignments_df, cycle_dfs[0])
    assert "2 of 6 videos swing to and fro" in caplog.text
