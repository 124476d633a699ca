"""Tests for graph operators on worst-case topologies: long chains, hubs and isolated components."""

from itertools import pairwise

from tests.support.frames import make_df
from tests.support.pagerank import assert_matches_pagerank
from trendlake.operators.components import connected_components
from trendlake.operators.pagerank import pagerank


def test_connected_components(spark, either_size):
    chain = list(pairwise(range(100)))
    star = [(100, leaf) for leaf in range(101, 160)]
    edges_df = make_df(spark, "a int, b int", [*chain, *star, (160, 161), (161, 160)])
    vertices_by_component = {}
    for vertex, component in sorted(connected_components(edges_df).collect()):
        vertices_by_component.setdefault(component, []).append(vertex)
    assert sorted(vertices_by_component.values()) == [
        list(range(100)),
        list(range(100, 160)),
        [160, 161],
    ]


def test_pagerank_with_salted_hub(spark, as_if_large):
    star = [(0, leaf, leaf) for leaf in range(1, 45)]
    edges = [
        *star,
        *[(a, b, 1) for a, b in pairwise(range(44, 52))],
        (60, 61, 900),
        (61, 62, 1),
    ]
    assert_matches_pagerank(
        pagerank(make_df(spark, "a int, b int, weight int", edges)), edges
    )
