"""Test language identification on held-out monolingual and mixed-language texts."""

import zlib

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)
from tests.support.frames import evaluate_expression, make_df
from trendlake.llm.documents import read_table
from trendlake.llm.language import MAX_LANGUAGES, LanguageModel
from trendlake.llm.queries import document_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> LanguageModel:
    return LanguageModel.fit(
        read_table(spark, sample_dir, "documents").filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen(sample_dir) -> dict[str, str]:
    """Concatenate the longest line of each held-out document, grouped by language."""
    texts = {}
    for row in read_table_rows(sample_dir, "documents")[700:]:
        longest_line = max(row["text"].split("\n"), key=len)
        texts[row["lang"]] = f"{texts.get(row['lang'], '')} {longest_line}"
    return texts


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    held_out = [row for row in docs if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2]
    assert {row["doc_id"] for row in held_out} == {
        i for i in predictions if predictions[i]["held_out"]
    }
    n_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert n_correct >= 0.97 * len(held_out)
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_recovers_mixture_languages_and_proportions(spark, model, unseen):
    mixtures = [{"fr": 1.0}, {"en": 0.7, "de": 0.3}, {"es": 0.5, "fr": 0.4, "en": 0.1}]
    texts = [
        " ".join(unseen[lang][: int(4000 * share)] for lang, share in mixture.items())
        for mixture in mixtures
    ]
    for mixture, prediction in zip(
        mixtures, evaluate_expression(spark, model.identify("text"), texts), strict=True
    ):
        assert [component["lang"] for component in prediction["mixture"]] == list(
            mixture
        )
        shares = [component["share"] for component in prediction["mixture"]]
        assert shares == pytest.approx(list(mixture.values()), abs=0.03)


def test_single_foreign_word_does_not_add_language(spark, model, unseen):
    text = f"{unseen['en'][:1000]} größeüberschaft {unseen['en'][1000:2000]}"
    (prediction,) = evaluate_expression(spark, model.identify("text"), [text])
    assert prediction["mixture"] == [{"lang": "en", "share": 1.0}]


def test_edge_case_predictions_are_independent_of_other_rows(spark, model):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)])
    ).coalesce(1)
    rows = collect_by_id(docs.select("doc_id", model.identify("text").alias("found")))
    predictions = [rows[doc_id]["found"] for doc_id in range(len(rows))]
    assert predictions[:4] == [{"lang": "und", "score": 0.0, "mixture": []}] * 4
    assert all(
        row["lang"] in model.languages for row in predictions[4 : len(EDGE_CASE_TEXTS)]
    )
    assert predictions == predictions[::-1]


def test_fit_ignores_languages_without_letters(spark):
    rows = [
        ("a", "aaa"),
        ("b", "bbb"),
        ("b", "bbb"),
        ("c", "123"),
        ("d", None),
        (None, "eee"),
    ]
    model = LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, rows))
    assert model.languages == ["a", "b"]
    predictions = evaluate_expression(spark, model.identify("text"), ["BB", "z"])
    assert [row["lang"] for row in predictions] == ["b", "a"]
    assert predictions[1]["score"] == pytest.approx(0.5)


def test_empty_model_predicts_undetermined(spark):
    model = LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, []))
    assert evaluate_expression(spark, model.identify("text")["lang"], ["text"]) == [
        "und"
    ]
    assert evaluate_expression(spark, model.identify("text"), []) == []


def test_fit_rejects_too_many_languages(spark):
    rows = [(str(i), "text") for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, rows))
