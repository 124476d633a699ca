"""Reference PageRank implementation that solves the linear system directly."""

import numpy as np
import pytest

from tests.support.compare import to_tuples


def assert_matches_pagerank(result, edges: list[tuple], damping: float = 0.85) -> None:
    """Assert each vertex's degree and score (within 0.1%) for a weighted, undirected graph."""
    index = {
        vertex: i
        for i, vertex in enumerate({v for src, dst, _ in edges for v in (src, dst)})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(index)) - damping * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(index), 1 - damping)
    ) / max(len(index), 1)

    rows = to_tuples(result)
    assert sorted(vertex for vertex, *_ in rows) == sorted(index)
    for vertex, degree, score in rows:
        assert degree == np.count_nonzero(weights[index[vertex]])
        assert score == pytest.approx(expected_scores[index[vertex]], rel=1e-3)
    assert sum(score for *_, score in rows) == pytest.approx(1 if edges else 0)
