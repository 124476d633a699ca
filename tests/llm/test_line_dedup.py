"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import get_query_plan
from trendlake.llm.line_dedup import dedup_lines, drop_repeated_lines
from trendlake.llm.queries import deduplicated_lines


def brute_force_dedup(rows, width: int = 3) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        for start in range(len(non_blank_indices) - width + 1):
            indices = non_blank_indices[start : start + width]
            window = tuple(lines[i].strip(" \t\r\f\v") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, text and deduped_text, len(lines), len(removed)))
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_random_and_edge_case_texts(spark, either_size, width):
    rng = random.Random(width)
    lines = ["", " ", *"abcdefg", "a\r", " b"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(200)]
    rows = list(
        enumerate(
            [*texts, *["x\ny\nz"] * 100, *EDGE_CASE_TEXTS, f"new\n{LONG_TEXT}\nend"]
        )
    )
    rng.shuffle(rows)
    result = dedup_lines(make_documents_df(spark, rows), width)
    assert_same_rows(result.drop("removed"), brute_force_dedup(rows, width))


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (3, "ab\nc\nd"),
        (4, "a\nb"),
    ]
    result = collect_by_id(dedup_lines(make_documents_df(spark, rows)))
    assert result[2]["removed"] == [{"start": 1, "end": 5}, {"start": 6, "end": 9}]
    assert [result[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        "a\nb\nc\nd",
        "x\ny",
        "ab\nc\nd",
        "a\nb",
    ]


def test_filter_preserves_columns_and_drops_only_emptied_documents(spark):
    unchanged = [(1, "a\nb\nc"), (1, "a\nb\nc"), (3, None), (4, ""), (5, "other")]
    rows = [*unchanged, (2, "a\nb\nc\n"), (None, "a\nb\nc\nd"), (5, "e\na\nb\nc")]
    result = drop_repeated_lines(make_documents_df(spark, rows))
    expected = make_documents_df(spark, [*unchanged, (None, "d"), (5, "e")])
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(result.drop("removed"), brute_force_dedup(rows))
    assert "Python" not in get_query_plan(result)
