"""A positional inverted index over a corpus, supporting exact and proximity phrase search.

The index is partitioned by document into segments of a few megabytes, each stored as one row. This
spreads the postings of even the most frequent term across all tasks, avoids shuffling them during
build or search, and lets each segment intersect posting lists starting from its own rarest term.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.llm.batches import (
    CHUNK_BYTES,
    Batches,
    lengths_to_offsets,
    map_batches,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_weight,
    chunk_texts,
    to_list_array,
    to_struct_array,
)
from trendlake.llm.words import NOT_ALPHANUMERIC, split_words
from trendlake.operators.joins import union_all
from trendlake.scratch import SCRATCH_WRITE_OPTIONS, materialize

# Approximate text size of each broadcast block of items; every block costs one index scan.
BLOCK_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20

_SEGMENTS_SCHEMA = """
    segment long, ids array<{id}>, lengths array<int>,
    terms array<string>, frequencies array<int>, positions array<int>"""
_HITS_SCHEMA = """
    row long, doc_id {id}, n_words long,
    matches array<struct<start: int, end: int, item_id: {item}, exact: boolean>>"""

# Delta-encode positions, and limit row groups to a few segments because readers load them in full.
_PARQUET_WRITE_OPTIONS = {
    **SCRATCH_WRITE_OPTIONS,
    "parquet.writer.version": "v2",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.max": "1",
}


class PhraseIndex:
    """A positional inverted index stored as Parquet at ``path``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        key: Column | str = "doc_id",
        segment_bytes: int = CHUNK_BYTES,
    ) -> "PhraseIndex":
        """Index every word in the ``text`` column and write the index to a new directory ``path``."""
        texts_df = docs.select(
            F.monotonically_increasing_id(), key, F.make_valid_utf8("text")
        )
        texts_df = texts_df.toDF("row", "id", "text")
        schema = StructType.fromDDL(
            _SEGMENTS_SCHEMA.format(id=dict(texts_df.dtypes)["id"])
        )
        arrow_schema = to_arrow_schema(schema)

        def build_segments(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in chunk_texts(batch["text"], segment_bytes):
                    yield pa.record_batch(
                        _build_segment(batch[chunk]), schema=arrow_schema
                    )

        map_batches(texts_df, build_segments, schema).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self,
        items: DataFrame,
        width: int = 10,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search the index for every ``width``-word window of ``items`` (``item_id``, ``text``).

        An item shorter than ``width`` is a single window. A window matches exactly, or as a near
        match if its words appear in order with up to ``slop`` other words between them. Returns
        ``doc_id``, ``n_words`` and sorted ``matches`` for each indexed row. A match holds the
        ``start`` and exclusive ``end`` word offsets, the ``item_id`` and an ``exact`` flag.
        Overlapping matches with the same item and flag are merged.

        Null and empty documents and items have no words, and long ones are not truncated. Null ids
        are preserved, duplicate documents each produce a row, and duplicate items are counted
        once.
        """
        items = items.select("item_id", F.make_valid_utf8("text").alias("text"))
        items = materialize(items.distinct(), "items")
        text_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
        n_blocks = math.ceil((text_bytes or 1) / block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_hits = [
            self._search_block(items.where(block_id == n), width, slop)
            for n in range(n_blocks)
        ]
        hits_df = union_all(*block_hits)
        if n_blocks > 1:
            all_matches = F.flatten(F.collect_list("matches")).alias("matches")
            hits_df = hits_df.groupBy("row", "doc_id", "n_words").agg(all_matches)
        return hits_df.select(
            "doc_id", "n_words", F.sort_array("matches").alias("matches")
        )

    def _search_block(self, items: DataFrame, width: int, slop: int) -> DataFrame:
        id_type = self.segments.schema["ids"].dataType.elementType.simpleString()
        schema = StructType.fromDDL(
            _HITS_SCHEMA.format(id=id_type, item=dict(items.dtypes)["item_id"])
        )
        arrow_schema = to_arrow_schema(schema)
        broadcast_items = items.sparkSession.sparkContext.broadcast(
            items.where("text != ''").toArrow()
        )

        def search_segments(batches: Batches) -> Batches:
            item_ids, texts = (
                column.combine_chunks() for column in broadcast_items.value.columns
            )
            vocabulary, window_groups = _build_window_groups(texts, width)
            for segment in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                postings = _Postings(segment, vocabulary)
                spans = [
                    matches
                    for group in window_groups
                    for matches in postings.find(group, slop)
                ]
                yield pa.record_batch(
                    _build_hit_rows(segment, spans, item_ids), schema=arrow_schema
                )

        return map_batches(self.segments, search_segments, schema)


def _build_segment(chunk: pa.RecordBatch) -> dict:
    """Build a segment row with chunk-wide word positions, sorted by term and then position."""
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    sorted_postings = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    list_columns = {
        "ids": chunk["id"],
        "lengths": words.per_text,
        "terms": words.vocabulary,
        "frequencies": np.bincount(words.codes),
        "positions": sorted_postings.astype(np.int32),
    }
    return {"segment": chunk["row"][:1]} | {
        name: to_list_array(values, [len(values)])
        for name, values in list_columns.items()
    }


class _WindowGroup(NamedTuple):
    """Equal-length windows, each with an ``item`` index and a row of word codes in ``words``."""

    item: np.ndarray
    words: np.ndarray


def _build_window_groups(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[_WindowGroup]]:
    """Return the items' vocabulary and each item's distinct windows, grouped by length."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    starts = lengths_to_offsets(words.per_text)
    lengths = np.minimum(words.per_text, width)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length).astype(np.int32)
        n_windows = words.per_text[items] - length + 1
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)
        rows = np.column_stack(
            (
                np.repeat(items, n_windows),
                windows[concat_ranges(starts[items], n_windows)],
            )
        )
        rows = np.unique(rows, axis=0)
        groups.append(_WindowGroup(rows[:, 0], rows[:, 1:]))
    return words.vocabulary, groups


class _Postings:
    """A segment's posting lists, restricted to the words in a query vocabulary."""

    def __init__(self, segment: pa.StructScalar, vocabulary: pa.Array):
        lengths, frequencies, positions = (
            segment[name].values.to_numpy()
            for name in ("lengths", "frequencies", "positions")
        )
        term_idx = (
            pc.index_in(vocabulary, segment["terms"].values).fill_null(-1).to_numpy()
        )
        self._frequency = np.append(frequencies, 0)[term_idx]
        self._first = lengths_to_offsets(self._frequency)
        self._positions = positions[
            concat_ranges(lengths_to_offsets(frequencies)[term_idx], self._frequency)
        ]
        keys = lengths_to_parent_indices(self._frequency) << 32 | self._positions
        self._keys = np.append(keys, len(vocabulary) << 32)
        self._text_bounds = lengths_to_offsets(lengths)

    def find(self, windows: _WindowGroup, slop: int) -> Iterator[np.ndarray]:
        """Yield arrays of merged matches with rows of (text, item, exact, start, end)."""
        min_frequency = self._frequency[windows.words].min(axis=1)
        candidates = np.flatnonzero(min_frequency)
        for batch in slice_by_weight(
            min_frequency[candidates] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            item = windows.item[candidates[batch]]
            words = windows.words[candidates[batch]]
            window, start, end = self._complete(
                words, *self._intersect(words, slop), slop
            )
            text_idx = np.searchsorted(self._text_bounds, start, "right") - 1
            spans = np.column_stack(
                (text_idx, item[window], end - start == words.shape[1], start, end)
            )
            yield _merge_spans(spans[end <= self._text_bounds[text_idx + 1]])

    def _intersect(self, words: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting offset-adjusted posting lists within ``slop``."""
        offsets = np.argsort(self._frequency[words], axis=1, kind="stable")
        rarest_first = np.take_along_axis(words, offsets, axis=1)
        n_seeds = self._frequency[rarest_first[:, 0]]
        window = lengths_to_parent_indices(n_seeds)
        start = (
            self._positions[concat_ranges(self._first[rarest_first[:, 0]], n_seeds)]
            - offsets[window, 0]
        )
        for rank in range(1, words.shape[1]):
            expected = start + offsets[window, rank]
            within_slop = (
                self._next(rarest_first[window, rank], expected - slop)
                <= expected + slop
            )
            window = window[within_slop]
            start = start[within_slop]
        return window, start

    def _complete(
        self, words: np.ndarray, window: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each window's words in order near its candidate starts and return the spans."""
        earliest = (start[:, None] - np.arange(slop + 1)).ravel()
        window = np.repeat(window, slop + 1)
        start = end = self._next(words[window, 0], earliest)
        for offset in range(words.shape[1]):
            end = self._next(words[window, offset], end) + 1
            is_match = (end - start <= offset + 1 + slop) & (
                end <= self._text_bounds[-1]
            )
            window = window[is_match]
            start = start[is_match]
            end = end[is_match]
        return window, start, end

    def _next(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each word's first occurrence at or after ``position``.

        If there is none, the result is far past the end of the segment.
        """
        base = word.astype(np.int64) << 32
        return (
            self._keys[np.searchsorted(self._keys, base + np.maximum(position, 0))]
            - base
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans with the same text, item and exact flag, and sort them by text."""
    spans = spans[np.lexsort(spans.T[::-1])]
    group_offset = (
        np.cumsum(np.diff(spans[:, :3], axis=0, prepend=-1).any(axis=1)) << 32
    )
    max_end = np.maximum.accumulate(group_offset + spans[:, 4])
    run_starts = np.flatnonzero(
        group_offset + spans[:, 3] >= np.append(0, max_end)[:-1]
    )
    return np.column_stack(
        (spans[run_starts, :4], np.maximum.reduceat(spans[:, 4], run_starts))
    )


def _build_hit_rows(
    segment: pa.StructScalar, spans: list[np.ndarray], item_ids: pa.Array
) -> dict:
    """Build the result columns for a segment, with one row per text."""
    lengths = segment["lengths"].values.to_numpy()
    text_idx, item_idx, exact, start, end = _merge_spans(
        np.concatenate([np.zeros((0, 5), int), *spans])
    ).T
    text_offset = lengths_to_offsets(lengths)[text_idx]
    matches = to_struct_array(
        start=start - text_offset,
        end=end - text_offset,
        item_id=item_ids.take(item_idx),
        exact=exact > 0,
    )
    return {
        "row": segment["segment"].as_py() + np.arange(len(lengths)),
        "doc_id": segment["ids"].values,
        "n_words": lengths,
        "matches": to_list_array(
            matches, np.bincount(text_idx, minlength=len(lengths))
        ),
    }
