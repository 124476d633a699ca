"""Test that the phrase index finds the same exact and near matches as a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_table_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.llm.decontamination import measure_contamination, drop_contaminated
from trendlake.llm.phrase_index import PhraseIndex
from trendlake.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    return {
        words[pos : pos + width]
        for pos in range(max(len(words) - width, 0) + 1)
        if words
    }


def expected_exact_summaries(docs, items) -> list[tuple]:
    item_ids_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        for ngram in word_ngrams(text, 10):
            item_ids_by_ngram[ngram].add(str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        covered = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[pos : pos + length]):
                    covered.update(range(pos, pos + length))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        results.append(
            (doc_id, len(words), len(covered), len(matched_ids), digest, bool(covered))
        )
    return results


def brute_force_coverage(text: str, items, width: int, slop: int) -> set[tuple]:
    words, covered = tokenize(text), set()
    for item_id, item_text in items:
        for ngram in word_ngrams(item_text, width):
            for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
                candidates = iter(
                    range(start, min(start + len(ngram) + slop, len(words)))
                )
                positions = [
                    next((pos for pos in candidates if words[pos] == w), None)
                    for w in ngram
                ]
                if None not in positions:
                    exact = positions[-1] + 1 - start == len(ngram)
                    covered.update(
                        (item_id, exact, pos) for pos in range(start, positions[-1] + 1)
                    )
    return covered


def test_query_on_sample_and_edge_case_rows(spark, sample_dir, tmp_path):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, "WORD_word"),
        (0, "word"),
        (0, "word"),
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    items += [
        *enumerate(EDGE_CASE_TEXTS[:-1], 98),
        (9, "Word"),
        (9, "Word"),
        (70, "line 29999 of a"),
    ]
    make_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, BENCHMARK_SCHEMA, items).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = expected_exact_summaries(docs, items)
    assert sum(row[-1] for row in expected) > 10
    result = benchmark_contamination(spark, str(tmp_path))
    assert_same_rows(result.drop("near_item_ids", "matches"), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_with_multiple_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        " ".join(random_words(rng, rng.randint(0, 40), vocabulary=4))
        for _ in range(120)
    ]
    items = [
        (n, " ".join(random_words(rng, rng.randint(2, 8), vocabulary=5)))
        for n in range(25)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    PhraseIndex.build(docs, str(tmp_path / "index"), segment_bytes=700)
    index = PhraseIndex(spark, str(tmp_path / "index"))
    results = collect_by_id(
        index.search(make_df(spark, BENCHMARK_SCHEMA, items), 4, slop, block_bytes=150)
    )
    for doc_id, text in enumerate(texts):
        covered = [
            (match["item_id"], match["exact"], pos)
            for match in results[doc_id]["matches"]
            for pos in range(match["start"], match["end"])
        ]
        assert sorted(covered) == sorted(brute_force_coverage(text, items, 4, slop))


def test_inserted_word_yields_only_near_match(spark, tmp_path):
    docs = make_documents_df(
        spark, enumerate(["a b c", "a b x c", "a x x x b c", "a b", "c"], 1)
    )
    index = PhraseIndex.build(docs.coalesce(1), str(tmp_path / "index"))
    result = measure_contamination(
        index, make_df(spark, BENCHMARK_SCHEMA, [(7, "a b c")])
    )
    assert_same_rows(
        result.select("doc_id", "item_ids", "near_item_ids"),
        [(1, [7], []), (2, [], [7]), (3, [], []), (4, [], []), (5, [], [])],
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None), (3, "")]
    docs = make_documents_df(spark, [*clean_rows, (1, "a leak"), (None, "Leak!")])
    result = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(None, "leak")]))
    assert_same_rows(result, make_documents_df(spark, clean_rows))


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "text")])
    items = make_df(spark, BENCHMARK_SCHEMA, [(1, "text")])
    assert_same_rows(drop_contaminated(docs, items.limit(0)), docs)
    assert drop_contaminated(docs.limit(0), items).isEmpty()
