"""Test that N-best segmentations match an exhaustive search and decode to the original text."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    read_table_rows,
)
from tests.support.frames import evaluate_expression, make_df
from trendlake.llm.piece_model import (
    DEFAULT_MODEL,
    PieceModel,
    encode_documents,
    expand_segmentations,
)
from trendlake.llm.queries import encoded_documents

# Serialised protobuf field. Appending it to a model file makes the model collapse repeated spaces.
REMOVE_EXTRA_WHITESPACES_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(str(model_file))


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def get_n_best_segmentations(
    spark, model: PieceModel, texts: list, n_best: int
) -> list[list[dict]]:
    df = make_df(spark, "text string", [(text,) for text in texts])
    encoded = df.select(model.encode("text", n_best).alias("encoded"))
    return (
        encoded.select(expand_segmentations(F.col("encoded"))).toArrow()[0].to_pylist()
    )


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = {
        end: [processor.piece_to_id(text[:end])] for end in range(1, len(text) + 1)
    }
    prefixes = {
        end: ids for end, ids in prefixes.items() if ids != [processor.unk_id()]
    }
    prefixes.setdefault(
        1, [processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
    )
    return [
        prefix + suffix
        for end, prefix in prefixes.items()
        for suffix in enumerate_segmentations(processor, text[end:])
    ]


@pytest.mark.parametrize("count", [1, 3, 12])
def test_n_best_paths_match_exhaustive_search(spark, model, library, count):
    rng = random.Random(count)
    words = ["the", "in", "a", "é𝒳", "aaa", "", "on\n", "日本"]
    texts = [
        "a",
        "in in in in",
        *(" ".join(rng.choices(words, k=4)) for _ in range(40)),
    ]
    for text, best_paths in zip(
        texts, get_n_best_segmentations(spark, model, texts, count), strict=True
    ):
        all_paths = enumerate_segmentations(library, f" {text}".replace(" ", "▁"))
        scores = {
            tuple(path): model.trie.scores[path].sum() / 1e6 for path in all_paths
        }
        assert [path["score"] for path in best_paths] == sorted(
            scores.values(), reverse=True
        )[:count]
        assert all(scores[tuple(path["ids"])] == path["score"] for path in best_paths)
        assert len({tuple(path["ids"]) for path in best_paths}) == len(best_paths)


def test_edge_case_texts_round_trip_for_every_path(spark, model, library):
    texts = [*EDGE_CASE_TEXTS[1:], "  two  spaces  ", "<s> <unk> <0x41>", " " * 100]
    for text, best_paths in zip(
        texts, get_n_best_segmentations(spark, model, texts, 3), strict=True
    ):
        assert all(library.decode(path["ids"]) == text for path in best_paths)
    texts.append(None)
    assert (
        evaluate_expression(spark, model.decode(model.encode("text")["ids"]), texts)
        == texts
    )


def test_encodes_null_empty_and_duplicate_rows(spark, model):
    rows = [(None, "word"), (1, "word"), (1, "word"), (2, ""), (3, None)]
    encoded_rows = records(encode_documents(make_documents_df(spark, rows), model))
    assert [(row["doc_id"], row["n_pieces"]) for row in encoded_rows] == [
        (doc_id, len((text or "").split())) for doc_id, text in rows
    ]
    assert [row["ids"] for row in encoded_rows[3:]] == [[], None]
    assert encode_documents(make_documents_df(spark, []), model).isEmpty()


def test_decode_handles_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        ([library.bos_id(), word_id, library.eos_id()],),
        ([invalid_byte_id, -1, 10**6, None],),
    ]
    decoded = make_df(spark, "ids array<int>", rows).select(model.decode("ids"))
    assert decoded.toArrow()[0].to_pylist() == ["word", "�" * 4]


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        model_file.read_bytes() + REMOVE_EXTRA_WHITESPACES_SPEC
    )
    with pytest.raises(ValueError):
        PieceModel.load(str(tmp_path / "lossy.model"))


def test_query_is_lossless_with_token_count_close_to_greedy_merging(
    spark, library, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    encoded_rows = records(encoded_documents(spark, sample_dir))
    assert {row["doc_id"]: library.decode(row["ids"]) for row in encoded_rows} == texts
    assert all(row["round_trip"] for row in encoded_rows)
    n_greedy_pieces = sum(map(len, library.encode(list(texts.values()))))
    assert sum(row["n_pieces"] for row in encoded_rows) <= 1.02 * n_greedy_pieces
