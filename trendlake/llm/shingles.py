"""Compute each document's word shingles and keep those that also occur in another document.

Counting shingles across the corpus is the only large shuffle in a similarity join, so shingles are
packed into arrays ("parcels") instead of shuffled one per row. Each chunk of documents
pre-aggregates its shingle counts and hash-partitions them into buckets, so even a passage found in
a third of all documents adds only one entry per chunk to a bucket. Each bucket sums the counts and
returns only the shingles that occur more than once.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_list_array,
    map_batches,
    lengths_to_parent_indices,
    concat_ranges,
    chunk_texts,
    to_list_array,
    to_struct_array,
    to_utf8_buffer,
)
from trendlake.llm.words import WHITE_SPACE, split_words

# Keeps each bucket under a million shingles, so 48-bit hashes suffice at any corpus size.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_FREQUENCY_CAP = 1_000_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# `handles` are indices into `holders`, the chunk's posting lists. The posting lists and the chunk's
# documents are stored in one extra metadata row that has no shingles.
_PACKED_SHINGLES_SCHEMA = """
    bucket long, chunk long, shingles binary, counts array<int>, handles array<int>,
    documents array<struct<row: long, id: {id}, size: long>>, holders array<array<int>>"""
_SHINGLE_SETS_SCHEMA = (
    "row long, id {id}, size long, shared array<long>, anchor long, digest binary"
)


def find_shared_shingles(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Summarize the set of shingle hashes for each row of ``texts`` (``id``, ``text``).

    Each output row has the ``id``, a unique ``row`` number and the set's ``size``. If at least
    ``min_percent`` of the set also occurs in other documents, the row includes those ``shared``
    shingles, rarest first; an ``anchor`` shingle likely to be the same for similar sets; and a
    ``digest`` that matches only for identical sets. Otherwise ``shared`` is empty, and ``anchor``
    and ``digest`` are null.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    packed_schema, sets_schema = (
        StructType.fromDDL(ddl.format(id=id_type))
        for ddl in (_PACKED_SHINGLES_SCHEMA, _SHINGLE_SETS_SCHEMA)
    )
    packed_arrow_schema = to_arrow_schema(packed_schema)
    sets_arrow_schema = to_arrow_schema(sets_schema)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), 4 * parallelism)

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.record_batch(
                    _pack_shingles(batch[chunk], width, n_buckets),
                    schema=packed_arrow_schema,
                )

    def unpack_chunk(packed: pa.Table) -> pa.Table:
        return pa.table(_unpack_shingles(packed, min_percent), schema=sets_arrow_schema)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    numbered_df = texts.sortWithinPartitions("id", "text").select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.make_valid_utf8("text").alias("text"),
    )
    counts_df = (
        map_batches(numbered_df, pack_batches, packed_schema)
        .groupBy("bucket")
        .applyInArrow(_total, packed_schema)
    )
    return counts_df.groupBy("chunk").applyInArrow(unpack_chunk, sets_schema)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. Short texts are padded to one full shingle."""
    words = split_words(texts, WHITE_SPACE)
    offsets = lengths_to_offsets(np.maximum(words.per_text, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        hashes = (hashes + padded[i : i + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.where(words.per_text > 0, np.diff(offsets) - width + 1, 0)
    return hashes[concat_ranges(offsets[:-1], shingle_counts)].view(
        np.int64
    ), lengths_to_parent_indices(shingle_counts)


def _pack_shingles(chunk: pa.RecordBatch, width: int, n_buckets: int) -> dict:
    """Pack a chunk into one document metadata row followed by one row per non-empty bucket."""
    n_documents = len(chunk)
    chunk_id = chunk["row"][0].as_py()
    hashes, doc_indices = _hash_shingles(chunk["text"], width)
    codes, shingles = pd.factorize(hashes)
    pair_keys = np.sort(codes * n_documents + doc_indices)
    codes, doc_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_documents
    )

    counts = np.bincount(codes)
    is_repeated = counts > 1
    posting_indices = np.where(
        is_repeated,
        n_documents - 1 + np.cumsum(is_repeated),
        doc_indices[lengths_to_offsets(counts)[:-1]],
    )
    posting_lists = to_list_array(
        np.concatenate((np.arange(n_documents), doc_indices[is_repeated[codes]])),
        np.concatenate((np.ones(n_documents, int), counts[is_repeated])),
    )
    sizes = np.bincount(doc_indices, minlength=n_documents)
    documents = to_struct_array(row=chunk["row"], id=chunk["id"], size=sizes)

    shingle_buckets = (shingles % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(shingle_buckets, kind="stable")
    bucket_ids, lengths = np.unique(shingle_buckets, return_counts=True)
    lengths = np.append(0, lengths)
    is_metadata_row = lengths == 0
    return {
        "bucket": np.append(
            xxhash.xxh32_intdigest(b"%d" % chunk_id) % n_buckets, bucket_ids
        ),
        "chunk": np.full(len(lengths), chunk_id),
        "shingles": _encode_hashes(shingles[order], lengths),
        "counts": to_list_array(counts[order], lengths),
        "handles": to_list_array(posting_indices[order], lengths),
        "documents": to_list_array(documents, is_metadata_row * n_documents),
        "holders": to_list_array(posting_lists, is_metadata_row * len(posting_lists)),
    }


def _total(parcels: pa.Table) -> pa.Table:
    """Replace a bucket's per-chunk counts with corpus totals and drop shingles that occur once."""
    shingles, lengths = _decode_hashes(parcels)
    counts = flatten_list_array(parcels["counts"])[0]
    posting_indices = flatten_list_array(parcels["handles"])[0]
    codes = pd.factorize(shingles)[0]
    frequencies = (
        np.bincount(codes, weights=counts)
        .clip(max=_FREQUENCY_CAP)
        .astype(np.int32)[codes]
    )
    is_shared = frequencies > 1
    shared_lengths = np.bincount(
        lengths_to_parent_indices(lengths)[is_shared], minlength=len(lengths)
    )
    updated_columns = {
        "shingles": _encode_hashes(
            shingles[is_shared] - parcels["bucket"][0].as_py(), shared_lengths
        ),
        "counts": to_list_array(frequencies[is_shared], shared_lengths),
        "handles": to_list_array(posting_indices[is_shared], shared_lengths),
    }
    return pa.table(
        {
            name: updated_columns.get(name, parcels[name])
            for name in parcels.column_names
        }
    )


def _encode_hashes(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode the upper six bytes of each hash. The bucket id replaces the rest on decoding."""
    upper_bits = hashes.astype("<i8").view("<u2").reshape(-1, 4)[:, 1:]
    return to_binary_array(upper_bits.flatten(), 6 * lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def _decode_hashes(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer id for each packed shingle, and the number of shingles in each row."""
    data, offsets = to_utf8_buffer(parcels["shingles"].combine_chunks())
    hashes = (
        np.pad(data.view("<u2").reshape(-1, 3), ((0, 0), (1, 0))).ravel().view("<i8")
    )
    lengths = np.diff(offsets) // 6
    return hashes + np.repeat(parcels["bucket"].to_numpy(), lengths), lengths


def _unpack_shingles(parcels: pa.Table, min_percent: int) -> dict:
    """Map a chunk's shared shingles back to the documents that contain them."""
    documents = parcels["documents"].combine_chunks().flatten()
    posting_lists = parcels["holders"].combine_chunks().flatten()
    row_ids = documents.field("row").to_numpy()
    sizes = documents.field("size").to_numpy()
    doc_indices, doc_counts = flatten_list_array(
        posting_lists.take(flatten_list_array(parcels["handles"])[0])
    )
    shingles = np.repeat(_decode_hashes(parcels)[0], doc_counts)
    frequencies = np.repeat(flatten_list_array(parcels["counts"])[0], doc_counts)

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    n_shared[100 * n_shared < min_percent * sizes] = 0
    order = np.flatnonzero(n_shared[doc_indices])
    order = order[np.lexsort((shingles[order], frequencies[order], doc_indices[order]))]
    shingles = shingles[order]
    frequencies = frequencies[order]
    offsets = lengths_to_offsets(n_shared)

    anchors = [None] * len(sizes)
    digests = [None] * len(sizes)
    for index in np.flatnonzero(n_shared):
        doc_slice = slice(offsets[index], offsets[index + 1])
        anchors[index] = _select_anchor(
            shingles[doc_slice],
            frequencies[doc_slice],
            min_percent * sizes[index] / 100,
        )
        may_have_duplicates = n_shared[index] == sizes[index]
        digests[index] = (
            xxhash.xxh3_128_digest(shingles[doc_slice])
            if may_have_duplicates
            else row_ids[index].tobytes()
        )
    return {
        "row": row_ids,
        "id": documents.field("id"),
        "size": sizes,
        "shared": to_list_array(shingles, n_shared),
        "anchor": anchors,
        "digest": digests,
    }


def _select_anchor(
    shingles: np.ndarray, frequencies: np.ndarray, min_overlap: float
) -> int:
    """Return the smallest shingle hash whose frequency is within a factor of two of a reference.

    The reference is the rarest of the ``min_overlap`` most frequent shingles. This selects a
    shingle from the body of the text rather than from an edit or boilerplate.
    """
    reference_frequency = frequencies[-math.ceil(min_overlap)]
    return int(
        shingles[
            (2 * frequencies >= reference_frequency)
            & (frequencies <= 2 * reference_frequency)
        ].min()
    )
