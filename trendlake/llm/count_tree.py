"""An R-tree over count vectors that finds the sets within a Jaccard threshold of a query set.

Tokens are hashed into groups, and each set is represented by its token count per group (Zhang et
al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
Two sets share at most the smaller count in each group, so the sum of element-wise minima is an
upper bound on their overlap. The same sum against the upper corner of a bounding box gives an
upper bound for every point inside it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from trendlake.llm.batches import (
    flatten_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_weight,
)

_FANOUT = 8
_QUERY_BATCH_SIZE = 64
_WORDS_PER_BATCH = 1 << 20


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Check that the intersection is at least ``percent`` of the union, using exact arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def count_vectors(sets: pa.ListArray, groups: int) -> np.ndarray:
    """Return a matrix of token counts with one row per set and one column per token group."""
    tokens, lengths = flatten_list_array(sets)
    flat_indices = lengths_to_parent_indices(lengths) * groups + (tokens >> 32) % groups
    counts = np.bincount(flat_indices, minlength=len(sets) * groups).reshape(-1, groups)
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class _Level(NamedTuple):
    """One tree level: the upper corner and the min and max set size of each bounding box."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        child_offsets = np.arange(0, len(self.corners), _FANOUT)
        return _Level(
            np.maximum.reduceat(self.corners, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


class CountTree:
    """A packed R-tree over ``sets`` of 64-bit hashes.

    A set may omit tokens that are unique to it, but ``sizes`` still includes them.
    """

    def __init__(self, sets: pa.ListArray, sizes: np.ndarray, groups: int):
        points = count_vectors(sets, groups)
        self._groups, self._sizes = groups, sizes
        self._order = _bulk_load_order(
            np.column_stack((sizes, points)), np.arange(len(sizes))
        )
        self._levels = [
            _Level(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[0].corners) > _FANOUT:
            self._levels.insert(0, self._levels[0].parents())
        self._tokens = pd.Index(pd.unique(flatten_list_array(sets)[0]))
        self._bits = self._as_bits(sets)

    def candidates(
        self, sets: pa.ListArray, sizes: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query set, indexed set) index pairs left after bounding-box pruning."""
        points = count_vectors(sets, self._groups)
        query_idx = np.arange(len(sizes))
        node_idx = np.zeros(len(sizes), int)
        for level in self._levels:
            n_children = np.minimum(_FANOUT, len(level.corners) - node_idx * _FANOUT)
            query_idx = np.repeat(query_idx, n_children)
            node_idx = concat_ranges(node_idx * _FANOUT, n_children)
            max_overlap = np.minimum(points[query_idx], level.corners[node_idx]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(max_overlap, level.largest[node_idx])
            best_size = np.maximum(max_overlap, level.smallest[node_idx])
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[query_idx], best_size, percent
            )
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
        return query_idx, self._order[node_idx]

    def search(
        self,
        sets: pa.ListArray,
        sizes: np.ndarray,
        percent: int,
        index_limits: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified pairs. Query ``i`` matches only below ``index_limits[i]``."""
        for start in range(0, len(sizes), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, candidate_idx = self.candidates(
                sets[batch], sizes[batch], percent
            )
            in_range = candidate_idx < index_limits[batch][query_idx]
            query_idx = query_idx[in_range]
            candidate_idx = candidate_idx[in_range]
            overlap = self._overlaps(
                self._as_bits(sets[batch]), query_idx, candidate_idx
            )
            is_match = meets_jaccard_threshold(
                overlap, sizes[batch][query_idx], self._sizes[candidate_idx], percent
            )
            yield start + query_idx[is_match], candidate_idx[is_match]

    def _as_bits(self, sets: pa.ListArray) -> np.ndarray:
        """Encode each set as a bitset of 64-bit words, with one bit per indexed token."""
        tokens, lengths = flatten_list_array(sets)
        bit = self._tokens.get_indexer(tokens)
        n_words = len(self._tokens) // 64 + 1
        row = lengths_to_parent_indices(lengths)[bit >= 0]
        bit = bit[bit >= 0]
        words = np.zeros(len(sets) * n_words, np.uint64)
        np.add.at(
            words,
            row * n_words + bit // 64,
            np.uint64(1) << (bit % 64).astype(np.uint64),
        )
        return words.reshape(-1, n_words)

    def _overlaps(
        self, query_bits: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        overlap = np.zeros(len(query_idx), np.int64)
        for batch in slice_by_weight(
            np.full(len(query_idx), query_bits.shape[1]), _WORDS_PER_BATCH
        ):
            intersection = (
                query_bits[query_idx[batch]] & self._bits[candidate_idx[batch]]
            )
            overlap[batch] = np.bitwise_count(intersection).sum(axis=1)
        return overlap


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading: sort on the widest axis, split into full subtrees."""
    if len(indices) <= _FANOUT:
        return indices
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_bulk_load_order(points, subtree) for subtree in subtrees])
