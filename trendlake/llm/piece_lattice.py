"""Segmentation lattice over a chunk's distinct words, with Viterbi and N-best A* search.

A forward Viterbi pass over all words at once computes the best score of any path to each node. A
backward A* search uses that score as an exact heuristic, so it enumerates complete paths in score
order (Nagata, 1994). Scores are integers, which keeps ties exact.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from trendlake.llm.batches import chunk_texts, to_utf8_buffer

NO_ALTERNATIVE = np.iinfo(np.int64).max
_LENGTH_BITS = 8

# A lattice uses about 300 bytes of memory per byte of input.
_LATTICE_BYTES = 1 << 19


class PieceTrie(NamedTuple):
    """A byte trie in which a node's id is the index of its (parent, byte) key in ``arcs``."""

    arcs: pd.Index
    piece_at: np.ndarray
    byte_pieces: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[bytes, int], byte_pieces: list[int], scores: np.ndarray
    ) -> Self:
        """Build a trie from a piece-to-id mapping, with ``byte_pieces`` as the byte fallback."""
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        node_ids = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        arcs = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        piece_at = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        return cls(arcs, piece_at, np.array(byte_pieces, np.int32), scores)

    def occurrences(self, data: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Find every piece occurrence within a word and return three rows: start, end and id."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_bounds] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        min_length = np.zeros(len(data), np.int32)
        start, node, length, matches = char_starts, np.full(len(char_starts), -1), 0, []
        while len(start):
            node = self.arcs.get_indexer(node * 256 + data[start + length])
            start, node, length = start[node >= 0], node[node >= 0], length + 1
            piece = self.piece_at[node]
            matches.append((start[piece >= 0], length, piece[piece >= 0]))
            can_extend = ~is_boundary[start + length]
            start, node = start[can_extend], node[can_extend]
        for start, length, _ in reversed(matches):
            min_length[start] = length
        widths = np.diff(char_starts, append=len(data))
        fallback_idx = np.flatnonzero(
            np.repeat(min_length[char_starts] != widths, widths)
        ).astype(np.int32)
        matches.append((fallback_idx, 1, self.byte_pieces[data[fallback_idx]]))
        return np.hstack(
            [(start, start + length, piece) for start, length, piece in matches]
        )


class BestPaths(NamedTuple):
    """The best segmentation of each word, with all ``pieces`` concatenated in word order.

    A word's regret is the score gap between its best and second-best paths.
    """

    pieces: np.ndarray
    n_pieces: np.ndarray
    scores: np.ndarray
    regrets: np.ndarray

    @classmethod
    def of(cls, trie: PieceTrie, words: pa.Array) -> Self:
        """Compute each word's best path, chunking the input to bound the lattice size."""
        chunks = list(chunk_texts(words, _LATTICE_BYTES)) or [slice(0)]
        results = [Lattice(trie, words[chunk]).best for chunk in chunks]
        return cls(*map(np.concatenate, zip(*results, strict=True)))


class Lattice:
    """A lattice of concatenated words and their ``best`` paths.

    Nodes are byte offsets and edges are pieces.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, bounds = to_utf8_buffer(words)
        start, end, piece = trie.occurrences(data, bounds)
        cut_nodes = _find_cut_nodes(start, end, len(data))
        prev_cut = np.append(0, np.repeat(cut_nodes[:-1], np.diff(cut_nodes)))
        depth = np.arange(len(prev_cut)) - prev_cut

        # Sort edges by the depth of their end node, then by the end node itself.
        order = np.argsort(depth[end] << 32 | end)
        start = start[order]
        end = end[order]
        piece = piece[order]
        edge_offsets = np.flatnonzero(np.diff(end, prepend=0))
        nodes = end[edge_offsets]
        self._n_edges = np.bincount(end, minlength=len(prev_cut))
        self._first_edge = np.zeros(len(prev_cut), np.int64)
        self._first_edge[nodes] = edge_offsets
        self._bounds = bounds
        self._start = start
        self._piece = piece

        score = trie.scores[piece]
        source = np.where(start == prev_cut[end], 0, start)
        local_scores, last_length = _viterbi(
            source, score, end - start, edge_offsets, nodes, depth
        )
        cut_scores = np.cumsum(local_scores[cut_nodes[:-1]])
        forward_scores = local_scores + np.append(
            0, np.repeat(cut_scores, np.diff(cut_nodes))
        )
        self._slack = forward_scores[end] - forward_scores[start] - score

        on_path = _backtrack_best_path(cut_nodes, prev_cut, last_length)
        is_best = last_length[end] == end - start
        best_piece = np.zeros(len(prev_cut), np.int32)
        best_piece[end[is_best]] = piece[is_best]
        alternative_edges = np.flatnonzero(on_path[end] & ~is_best)
        regret = np.full(len(prev_cut), NO_ALTERNATIVE)
        np.minimum.at(regret, end[alternative_edges], self._slack[alternative_edges])

        self.best = BestPaths(
            pieces=best_piece[on_path],
            n_pieces=np.diff(np.cumsum(on_path)[bounds]),
            scores=np.diff(forward_scores[bounds]),
            regrets=np.minimum.reduceat(regret, bounds[:-1] + 1),
        )

    def ranked_paths(
        self, words: list[int], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Run backward A* over a sequence of words, yielding each path's loss and pieces per word.

        A partial path's priority is its own score plus the forward score of its current node,
        stored as a loss relative to the best path. The heuristic is exact, so every queue entry
        extends to a full path with the same priority, and only ``n_best`` entries need to be kept.
        """
        word_spans = [self._bounds[word : word + 2].tolist() for word in words]
        queue = [(0, len(words) - 1, word_spans[-1][1], None)]
        while queue:
            loss, word_idx, node, suffix = queue.pop(0)
            if node == word_spans[word_idx][0] and word_idx == 0:
                yield loss, _unwind_chain(suffix, len(words))
                n_best -= 1
                continue
            if node == word_spans[word_idx][0]:
                word_idx, node = word_idx - 1, word_spans[word_idx - 1][1]
            queue += [
                (loss + slack, word_idx, start, (word_idx, piece, suffix))
                for start, piece, slack in self._arrivals(node)
            ]
            queue = sorted(queue, key=itemgetter(0, 1, 2))[:n_best]

    def _arrivals(self, node: int) -> Iterator[tuple[int, int, int]]:
        """Yield each incoming edge's start, piece and loss relative to the node's forward score."""
        first_edge = self._first_edge.item(node)
        for edge in range(first_edge, first_edge + self._n_edges.item(node)):
            yield self._start.item(edge), self._piece.item(edge), self._slack.item(edge)


def _viterbi(
    source: np.ndarray,
    score: np.ndarray,
    length: np.ndarray,
    edge_offsets: np.ndarray,
    nodes: np.ndarray,
    depth: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best score since the previous cut node and that path's last piece length.

    The incoming edges of ``nodes`` start at ``edge_offsets``. All nodes at the same ``depth`` are
    processed in one vectorized step.
    """
    # Pack the length into the low bits so one maximum finds both and ties go to the longer piece.
    packed_score = (score << _LENGTH_BITS) + length
    score_mask = np.int64(-1 << _LENGTH_BITS)
    node_bounds = np.flatnonzero(np.diff(depth[nodes], prepend=0, append=-1))
    edge_bounds = np.append(edge_offsets, len(source))[node_bounds]
    local_offsets = edge_offsets - np.repeat(edge_bounds[:-1], np.diff(node_bounds))
    best = np.zeros(len(depth), np.int64)
    for node_slice, edge_slice in zip(
        _slices(node_bounds), _slices(edge_bounds), strict=True
    ):
        candidates = (best.take(source[edge_slice]) & score_mask) + packed_score[
            edge_slice
        ]
        best.put(
            nodes[node_slice],
            np.maximum.reduceat(candidates, local_offsets[node_slice]),
        )
    return np.divmod(best, 1 << _LENGTH_BITS)


def _slices(bounds: np.ndarray) -> Iterator[slice]:
    return itertools.starmap(slice, itertools.pairwise(bounds.tolist()))


def _find_cut_nodes(start: np.ndarray, end: np.ndarray, last_node: int) -> np.ndarray:
    """Return the nodes no edge spans. The sublattices between them can be solved independently."""
    n_opened = np.bincount(start + 1, minlength=last_node + 1)
    return np.flatnonzero(
        np.cumsum(n_opened - np.bincount(end, minlength=last_node + 1)) == 0
    )


def _backtrack_best_path(
    cut_nodes: np.ndarray, prev_cut: np.ndarray, last_length: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes at which a piece on the best path ends."""
    on_path = np.zeros(len(prev_cut), bool)
    node = cut_nodes[1:]
    while len(node):
        on_path[node] = True
        prev_node = node - last_length[node]
        node = prev_node[prev_node > prev_cut[node]]
    return on_path


def _unwind_chain(chain: tuple | None, n_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_words)]
    while chain:
        word_idx, piece, chain = chain
        pieces[word_idx].append(piece)
    return pieces
