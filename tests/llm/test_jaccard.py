"""Test that the Jaccard join finds the same links as a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    apply_random_edits,
)
from tests.support.compare import assert_matches_definition, assert_same_rows
from trendlake.llm.count_tree import CountTree
from trendlake.llm.jaccard import drop_near_duplicates, jaccard_join
from trendlake.llm.queries import near_duplicate_groups


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    texts: list, width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = [shingle_set(text, width) for text in texts]
    component, n_links = list(range(len(sets))), [0] * len(sets)
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            n_links[i] += 1
            n_links[j] += 1
            low, high = sorted((component[i], component[j]))
            component = [low if label == high else label for label in component]
    return list(zip(range(len(sets)), map(len, sets), component, n_links, strict=True))


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate borderline near-duplicates, an edit chain, a skewed group and shared boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = random_words(rng, 30)
    for length in (8, 20, 60, 150):
        for _ in range(4):
            base = random_words(rng, length) + rng.choice([[], boilerplate])
            texts += [
                apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(6)
            ]
    texts += itertools.accumulate(
        range(30), lambda x, _: apply_random_edits(rng, x, 1), initial=base
    )
    skewed_base = random_words(rng, 90)
    texts += [
        apply_random_edits(rng, skewed_base, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [random_words(rng, rng.randint(5, 40), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_links_match_brute_force(spark, width, percent):
    texts = make_near_duplicate_texts(percent)
    joined = jaccard_join(make_documents_df(spark, enumerate(texts)), width, percent)
    assert_same_rows(joined, brute_force_components(texts, width, percent))


def test_finds_all_links_when_group_spans_many_tiles(spark, as_if_large):
    texts = make_near_duplicate_texts(1)
    joined = jaccard_join(make_documents_df(spark, enumerate(texts)), tile_weight=1500)
    assert_same_rows(joined, brute_force_components(texts))


def test_finds_all_links_with_high_frequency_shingles(spark):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, rng.randint(6, 14), vocabulary=24))
        for _ in range(250)
    ]
    expected = brute_force_components(texts, width=1, percent=50)
    assert sum(n_links for *_, n_links in expected) > len(texts)
    joined = jaccard_join(
        make_documents_df(spark, enumerate(texts)), 1, 50, tile_weight=600
    )
    assert_same_rows(joined, expected)


def test_components_unchanged_without_link_counts(spark):
    texts = make_near_duplicate_texts(2)
    joined = jaccard_join(
        make_documents_df(spark, enumerate(texts)), count_links=False, tile_weight=1500
    )
    assert_same_rows(joined, [row[:3] for row in brute_force_components(texts)])


def test_edge_case_texts_and_exact_threshold(spark):
    threshold_pair = ["a b c d e f g h", "A B\tC\nD\vE\fF\rG H i"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_pair,
        "É b",
        "é b",
        "Short one",
        "short ONE",
    ]
    texts += [f"new start {LONG_TEXT}", LONG_TEXT[:600_000]]
    expected = brute_force_components(texts)
    assert expected[2 * len(EDGE_CASE_TEXTS) + 1][1:] == (
        5,
        2 * len(EDGE_CASE_TEXTS),
        1,
    )
    assert_same_rows(jaccard_join(make_documents_df(spark, enumerate(texts))), expected)


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
        (5, "d"),
        (5, "e"),
        (6, "e"),
    ]
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows)).drop("n_shingles"),
        [
            (None, 4, 2),
            (4, 4, 2),
            (4, 4, 2),
            (None, None, 0),
            (5, 5, 0),
            (5, 5, 1),
            (6, 5, 1),
        ],
    )


def test_keeps_one_document_per_group(spark):
    expected = [
        (4, "a b"),
        (None, "c"),
        (5, "d"),
        (5, "e"),
        (7, None),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    duplicates = [(None, "a b"), (4, "a b"), (6, "E"), (None, "c")]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, duplicates + expected)),
        make_documents_df(spark, expected),
    )


def test_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_count_tree_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(-(2**63), 2**63 - 1, rng.integers(100, 300)) for _ in range(400)
    ]
    queries = [tokens[: len(tokens) * 85 // 100] for tokens in sets]
    tree = CountTree(pa.array(sets), np.array(list(map(len, sets))), groups=128)
    query_idx, candidate_idx = tree.candidates(
        pa.array(queries), np.array(list(map(len, queries))), 80
    )
    assert (query_idx == candidate_idx).sum() == len(sets)
    assert len(query_idx) < 2 * len(sets)


def test_query_matches_definition(spark, sample_dir):
    assert_matches_definition(spark, near_duplicate_groups, sample_dir)
