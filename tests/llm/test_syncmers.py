"""Tests that anchors are exactly the closed syncmers, regardless of a passage's position."""

import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    records,
)
from tests.support.frames import evaluate_expression, get_query_plan
from trendlake.llm.syncmers import CHARACTER_PATTERN, Syncmers, fingerprint_similarity


def chained_hash(*values: str | int) -> int:
    """Reproduce Spark's multi-value xxhash64, which seeds each hash with the previous result."""
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def brute_force_anchors(tokens, k: int, s: int) -> list[dict]:
    hashes = [chained_hash(token) for token in tokens]
    anchors = []
    for start in range(len(hashes) - k + 1):
        k_mer = hashes[start : start + k]
        s_mer_hashes = [
            chained_hash(*k_mer[offset : offset + s]) for offset in range(k - s + 1)
        ]
        if min(s_mer_hashes) in (s_mer_hashes[0], s_mer_hashes[-1]):
            anchors.append({"position": start, "hash": chained_hash(*k_mer)})
    return anchors or (
        [{"position": 0, "hash": chained_hash(*hashes)}] if hashes else []
    )


def test_word_and_character_anchors_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, length, vocab_size))
        for length in range(40)
        for vocab_size in (2, 1000)
    ]
    word_anchors = evaluate_expression(spark, Syncmers().anchors("text"), texts)
    assert word_anchors == [brute_force_anchors(text.split(), 5, 2) for text in texts]
    character_anchors = evaluate_expression(
        spark, Syncmers(12, 4, CHARACTER_PATTERN).anchors("text"), texts
    )
    assert character_anchors == [brute_force_anchors(text, 12, 4) for text in texts]


def test_passage_anchors_are_context_independent(spark):
    rng = random.Random(1)
    passages = [random_words(rng, 7) for _ in range(50)]
    embedded = [
        random_words(rng, rng.randint(0, 9)) + passage + random_words(rng, 9)
        for passage in passages
    ]
    fingerprints = evaluate_expression(
        spark, Syncmers().fingerprint("text"), map(" ".join, passages + embedded)
    )
    for standalone, in_context in zip(
        fingerprints[:50], fingerprints[50:], strict=True
    ):
        assert set(standalone.split(",")) <= set(in_context.split(","))


def test_similarity_reflects_full_text_overlap(spark):
    syncmers = Syncmers()
    unrelated_text = " ".join(random_words(random.Random(2), 105_000))
    overlapping_text = f"{unrelated_text} {LONG_TEXT[len(LONG_TEXT) // 2 :]}"
    similarity = fingerprint_similarity(
        syncmers.fingerprint("text"), syncmers.fingerprint(F.lit(LONG_TEXT))
    )
    identical, partial, unrelated, empty = evaluate_expression(
        spark, similarity, [LONG_TEXT, overlapping_text, unrelated_text, None]
    )
    assert (identical, empty) == (1, 0) and 0.2 < partial < 0.45 and unrelated < 0.001


def test_fingerprints_edge_case_texts_without_python_udfs(spark):
    docs_df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    fingerprints_df = docs_df.select(Syncmers().fingerprint("text").alias("print"))
    assert "Python" not in get_query_plan(fingerprints_df)
    rows = records(
        fingerprints_df.withColumn("own", fingerprint_similarity("print", "print"))
    )
    fingerprints = [row["print"] for row in rows]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[:3] == [""] * 3
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert all(row["own"] == 1 for row in rows)


def test_locates_copied_passage_in_source_and_copy(spark, either_size):
    rng = random.Random(3)
    passage = random_words(rng, 60)
    copies = [random_words(rng, 40) + passage + random_words(rng, 9) for _ in range(30)]
    texts = map(
        " ".join, [random_words(rng, 10) + passage, *copies, random_words(rng, 99)]
    )
    rows = [*enumerate(texts), (None, " ".join(passage)), (50, None)]
    matches = records(
        Syncmers().copied_passages(make_documents_df(spark, rows + rows[:2]))
    )
    assert sorted(row["doc_id"] for row in matches) == list(range(1, 31))
    for row in matches:
        assert 40 <= row["start"] <= 43 and 97 <= row["end"] <= 100
        assert (row["source_id"], row["source_start"]) == (0, row["start"] - 30)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert Syncmers().copied_passages(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        Syncmers(k=3, s=3)
