"""Tests that frequent pairs and itemsets match brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.operators.baskets import find_frequent_pairs, find_frequent_itemsets


def random_baskets(sizes: list[int], items: int) -> list[list[int]]:
    rng = random.Random(4)
    return [sorted(rng.sample(range(items), size)) for size in sizes]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket int, item int", rows)


@pytest.mark.parametrize(("min_baskets", "block"), [(3, 200), (3, 6), (1, 6)])
def test_frequent_pairs_match_brute_force_regardless_of_block_size(
    spark, min_baskets, block
):
    baskets = random_baskets([1, 2, 3, 5] * 10 + [12, 20, 20, 25, 40], items=40)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets, block),
        expected,
    )


@pytest.mark.parametrize("block", [3, 200])
def test_frequent_itemsets_match_brute_force(spark, either_size, block):
    baskets = random_baskets([1, 3, 5, 7, 9] * 6, items=10)
    basket_ids_by_itemset = {}
    for basket_id, basket in enumerate(baskets):
        for items in (c for size in (2, 3, 4) for c in combinations(basket, size)):
            basket_ids_by_itemset.setdefault(items, []).append(basket_id)
    expected = [
        (list(items), len(ids), sum(ids))
        for items, ids in basket_ids_by_itemset.items()
        if len(ids) >= 6
    ]
    assert {len(items) for items, *_ in expected} == {2, 3, 4}

    values_df = make_df(
        spark, "basket int, value int", [(n, n) for n in range(len(baskets))]
    )
    assert_same_rows(
        find_frequent_itemsets(
            make_basket_items_df(spark, baskets), values_df, 6, 4, block
        ),
        expected,
    )
