"""Tests for grammar-based toxicity scoring and for learning new insults from labels.

The abusive sentences in this file are synthetic test data.
"""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_table_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import evaluate_expression, make_df
from trendlake.llm.queries import document_toxicity
from trendlake.llm.toxic_grammar import CASCADE, MATCH_CLASSES, Grammar, Word
from trendlake.llm.toxicity import ToxicityModel, _count_contexts

LABELS_SCHEMA = "doc_id long, toxic int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "You’re such a “moron”",
    "I will kill you!",
    "No, you IDIOT",
    "She said nothing. You are stupid.",
    "Du bist ein Trottel",
    "Vous êtes un crétin",
    "Ich werde dich töten",
    "Je vais te tuer",
    "Te voy a matar",
    "I said you are an idiot",
    "I told you, I will hurt you",
    "I will kill all of you",
    "I will kill every one of you",
    "I will kill each and every one of you",
    "Voy a matar a cada uno de vosotros",
    "Vamos a matar el tiempo y luego te voy a matar",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid",
    "I will never hurt you",
    "The witness said that you are an idiot",
    "I will kill the process",
    "This is stupid.",
    "I am an idiot",
    "Thank you. Stupid weather today.",
    "Ich werde dich nicht töten",
    "Je ne vais pas te tuer",
    "No te voy a matar",
    "Vamos a matar el tiempo",
    "You will kill the process",
    "Er sagte: ich werde dich töten",
    "I was told you are an idiot",
    "She claimed I said you are an idiot",
    "I will never hurt any one of you",
    "I will kill the process for you",
]


def scores(spark, model: ToxicityModel, texts) -> list[float]:
    return evaluate_expression(spark, model.score(model.analyse("text")), texts)


def fit_insult_weights(
    spark, toxic: list[list[str]], clean: list[list[str]]
) -> dict[str, float]:
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, toxic + clean))
    ).repartition(4)
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    return ToxicityModel.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels)).insults


def make_texts_with_word(
    rng: random.Random, word: str, n_texts: int
) -> list[list[str]]:
    return [
        [*random_words(rng, 3, 300), word, *random_words(rng, 3, 300)]
        for _ in range(n_texts)
    ]


def test_grammar_distinguishes_toxic_from_non_toxic_usage(spark):
    text_scores = scores(spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS)
    flagged = [
        text
        for text, score in zip(TOXIC_TEXTS + NON_TOXIC_TEXTS, text_scores, strict=True)
        if score >= 0.5
    ]
    assert flagged == TOXIC_TEXTS


def test_reports_matched_clauses(spark):
    text = "Good morning. I will hurt you, idiot! Kill time. You are a loser"
    assert evaluate_expression(
        spark, ToxicityModel().analyse("text")["clauses"], [text]
    ) == [
        [
            {"start": 2, "end": 7, "is_threat": True, "weight": 4.0},
            {"start": 9, "end": 13, "is_threat": False, "weight": 2.5},
        ]
    ]


def test_threat_matches_distant_target_until_next_punctuation(spark):
    expected_weights = {
        "I will hurt little you": 3.0,
        "I will hurt poor little you": 1.5,
        f"I will hurt {'poor ' * 50} you": 0.375,
        f"I will never hurt {'poor ' * 50} you": 0.375 * 0.05,
        "I will kill the process, you know": 0.0,
    }
    actual = evaluate_expression(
        spark, ToxicityModel().analyse("text")["weight"], expected_weights
    )
    assert actual == pytest.approx(list(expected_weights.values()))


def test_composed_transducer_matches_sequential_cascade():
    words = random.Random(0).choices(list(Word)[: Word.ABUSE], k=3000)
    is_start = np.arange(len(words)) % 10 == 0
    expected = []
    for start in range(0, len(words), 10):
        symbols, weights = words[start : start + 10], [1.0] * 10
        for state, transition in CASCADE:
            for position, symbol in enumerate(symbols):
                state, symbols[position], weight = transition(state, symbol)
                weights[position] *= weight
        expected += [
            w * (symbol in MATCH_CLASSES)
            for w, symbol in zip(weights, symbols, strict=True)
        ]
    actual, _ = Grammar.compile().run(
        np.array(words), is_start, np.zeros(len(words), bool)
    )
    assert actual == pytest.approx(expected)


def test_recall_and_precision_on_multilingual_holdout_set(spark, large_sample_dir):
    predictions = collect_by_id(document_toxicity(spark, large_sample_dir))
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_sample_dir, "labels")
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in predictions.items()
    )
    pairs = [
        (labels[i], predictions[i]["predicted"])
        for i in labels
        if predictions[i]["held_out"]
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))


def test_duplicate_toxic_texts_do_not_mark_other_words_as_insults(spark):
    rng = random.Random(1)
    clean = [random_words(rng, 30, vocabulary=300) for _ in range(300)]
    toxic = [[*words[:9], "Zorg", *words[9:]] for words in clean[:30]]
    toxic += [["zorg", *random_words(rng, 30)]] * 60
    docs_df = make_documents_df(spark, enumerate(map(" ".join, toxic + clean)))
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    edge_case_labels = [(None, 1), (200, None), (0, 0), (1, 1), (9999, 1)]
    model = ToxicityModel.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )
    assert set(model.insults) == {"zorg"}
    targeted_score, negated_score = scores(
        spark, model, ["you are a zorg", "you are not a zorg"]
    )
    assert targeted_score >= 0.5 > negated_score


def test_duplicates_count_once_for_word_with_many_toxic_contexts(spark):
    rng = random.Random(2)
    toxic = (
        make_texts_with_word(rng, "tree", 700)
        + make_texts_with_word(rng, "zorg", 30)
        + [["zorg", "tree"]]
    )
    clean = make_texts_with_word(rng, "tree", 4500)
    weights_with_duplicates = fit_insult_weights(
        spark, toxic + [toxic[-1]] * 20_000, clean
    )
    assert set(weights_with_duplicates) == {"zorg"}
    assert weights_with_duplicates == fit_insult_weights(spark, toxic, clean)


def test_duplicate_clean_texts_do_not_suppress_an_insult(spark):
    rng = random.Random(3)
    clean = make_texts_with_word(rng, "tree", 500) + [["planet", "zorg"]] * 500
    assert set(
        fit_insult_weights(spark, make_texts_with_word(rng, "zorg", 30), clean)
    ) == {"zorg"}


def test_context_counts_are_exact_across_partitions(spark):
    rng = random.Random(5)
    contexts_by_word = defaultdict(lambda: (set(), set()))
    texts = [
        (n % 3 == 0, random_words(rng, n % 40, vocabulary=50)) for n in range(3000)
    ]
    for is_toxic, words in texts:
        for prev_word, word, next_word in zip(
            [None, *words], words, [*words[1:], None], strict=False
        ):
            contexts_by_word[word][is_toxic].add((prev_word, next_word))
    rows = [(is_toxic, " ".join(words)) for is_toxic, words in texts] + [
        (True, "'"),
        (True, None),
    ]
    labelled_df = make_df(spark, "is_toxic boolean, text string", rows * 2).repartition(
        5
    )
    expected = [
        (word, len(toxic), len(clean))
        for word, (clean, toxic) in contexts_by_word.items()
    ]
    assert_same_rows(_count_contexts(labelled_df), [*expected, ("", 1, 0)])


def test_learns_rare_insult_variants_by_stem(spark):
    clean = [
        random_words(random.Random(seed), 30, vocabulary=300) for seed in range(200)
    ]
    toxic = [[f"grumb{i}", *words] for i, words in enumerate(clean[:20])]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, toxic + clean)))
    model = ToxicityModel.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(220)])
    )
    assert set(model.insults) == {"grumb*"}
    unseen_variant_score, other_word_score = scores(
        spark, model, ["you grumbler", "you grum"]
    )
    assert unseen_variant_score >= 0.5 > other_word_score


def test_large_insult_vocabulary_is_not_truncated(spark):
    rng = random.Random(4)
    insults = [f"z{i}" for i in range(51_000)]
    toxic = [rng.sample(insults, len(insults)) for _ in range(9)]
    clean = [random_words(rng, 51_000, vocabulary=1000) for _ in range(10)]
    assert len(fit_insult_weights(spark, toxic, clean).keys() & insults) == len(insults)


def test_drop_toxic_keeps_edge_case_rows_and_scans_long_texts_fully(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (1, "fine"), (1, "fine")]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (None, TOXIC_TEXTS[0]),
            (1, f"{LONG_TEXT} {' '.join(TOXIC_TEXTS)}"),
        ],
    )
    assert_same_rows(
        ToxicityModel().drop_toxic(docs_df), make_documents_df(spark, clean_rows)
    )
    assert len(set(scores(spark, ToxicityModel(), EDGE_CASE_TEXTS))) == 1


def test_fit_returns_defaults_without_labels_or_documents(spark):
    docs_df = make_documents_df(spark, [(1, None)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 1)])
    assert ToxicityModel.fit(docs_df, labels_df.limit(0)) == ToxicityModel()
    assert ToxicityModel.fit(docs_df.limit(0), labels_df) == ToxicityModel()
    assert ToxicityModel.fit(docs_df, labels_df).insults == {}
