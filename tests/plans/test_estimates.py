"""Tests that approximate results stay within their error bounds."""

from collections import Counter

from tests.support.compare import to_tuples, select
from tests.support.pagerank import assert_matches_pagerank
from tests.support.tables import make_chart_row, write_tables
from trendlake.plans.reports import queries as reports
from trendlake.plans.tags import queries as tags


def test_distinct_channel_and_video_counts_within_error_bounds(spark, tables_dir):
    exact_rows = select(
        tables_dir,
        """SELECT ['month', 'region', '', 'all'][grouping(region, year) + 1], region, year, month,
                  count(DISTINCT channel_title), count(DISTINCT video_id)
           FROM chart_rows WHERE region IS NOT NULL AND trending_date IS NOT NULL
           GROUP BY ROLLUP (region, (year, month))""",
    )
    approx_rows = to_tuples(reports.approx_unique_channels(spark, tables_dir))
    estimates = {row[:4]: row[4:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        for estimate, count in zip(estimates[row[:4]], row[4:], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_views_quantiles_within_rank_error_bounds(spark, tables_dir):
    groups = select(
        tables_dir,
        "SELECT region, category_title, list(views) FROM chart_rows GROUP BY ALL",
    )
    views_by_group = {(region, title): views for region, title, views in groups}
    estimates = to_tuples(reports.approx_views_quantiles(spark, tables_dir))
    expected_key_counts = {
        (*group, percentile): 1
        for group in views_by_group
        for percentile in (50, 90, 99)
    }
    assert Counter(row[:3] for row in estimates) == expected_key_counts
    for region, title, percentile, count, estimate in estimates:
        views = views_by_group[region, title]
        assert count == len(views) and estimate in views
        assert sum(v < estimate for v in views) <= (percentile / 100 + 0.005) * count
        assert sum(v <= estimate for v in views) >= (percentile / 100 - 0.005) * count


def assert_finds_frequent_tags(spark, tables_dir):
    exact_rows = select(
        tables_dir,
        """SELECT region, tag, count(*), sum(count(*)) OVER (PARTITION BY region)::BIGINT
           FROM (SELECT region, unnest(tags) AS tag FROM chart_rows WHERE region IS NOT NULL)
           GROUP BY region, tag""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(tags.approx_frequent_tags(spark, tables_dir))
    }
    assert set(estimates) <= {row[:2] for row in exact_rows}
    for region, tag, count, total in exact_rows:
        if (region, tag) in estimates:
            estimate, reported_total = estimates[region, tag]
            assert reported_total == total and count >= 0.004 * total
            assert abs(estimate - count) <= 0.001 * total
        else:
            assert count < 0.005 * total


def test_frequent_tags_within_error_bounds(spark, tables_dir):
    assert_finds_frequent_tags(spark, tables_dir)


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rows = [
        make_chart_row(
            video_id=f"v{i}",
            tags_array=[f"common{i % 6}", *(f"{i}-{j}" for j in range(30))],
        )
        for i in range(3000)
    ]
    assert_finds_frequent_tags(spark, write_tables(tmp_path, chart_entries=rows))


def test_tag_centrality_matches_pagerank(spark, tables_dir):
    edges = select(tables_dir, "SELECT tag_a, tag_b, shared_videos FROM tag_links")
    assert_matches_pagerank(tags.tag_centrality(spark, tables_dir), edges)
