"""Toxicity scoring based on the clauses matched by the abuse grammar.

The model learns two things from labelled data: additional insult words in any language, and a
mapping from a document's clause weights to a probability.
"""

import math
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    lengths_to_parent_indices,
    chunk_texts,
    to_list_array,
    to_struct_array,
    to_utf8_buffer,
)
from trendlake.llm.toxic_grammar import LEXICON, Grammar, Word
from trendlake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, byte_mask, split_words
from trendlake.scratch import materialize

MAX_LABELLED_DOCS = 200_000

_SEPARATORS = NOT_ALPHANUMERIC.replace(b"'", b"")
_CLAUSE_TERMINATORS = b".!?;\n"
_PAUSE_PUNCTUATION = b",:()"

# A learned insult must occur mostly in toxic texts, and more often than expected by chance.
_MIN_TOXIC_SHARE = 0.6
_MIN_CONFIDENCE = 0.2
_STEM_LENGTH = 5

# Contexts are packed into arrays and shuffled by bucket. Each word is salted across several buckets
# so that frequent words do not cause skew.
_NUM_BUCKETS = 4096
_BUCKETS_PER_WORD = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_CONTEXTS_SCHEMA = (
    "bucket long, is_toxic boolean, words string, contexts array<long>"
)

_ANALYSIS_SCHEMA = """
    struct<n_words: long, weight: double,
           clauses: array<struct<start: int, end: int, is_threat: boolean, weight: double>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic toxicity model using the built-in lexicon plus learned, weighted ``insults``.

    An insult ending in ``*`` is a stem. The ``coefficients`` apply to the intercept, the text's
    total clause weight, and that weight per hundred words; the last two features are log-scaled.
    The defaults work without training.
    """

    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 2.0)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED_DOCS
    ) -> "ToxicityModel":
        """Train on the documents marked 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        At most ``max_labelled`` labels are sampled by id hash, which bounds the broadcast size.
        Null ids and labels are skipped, and an id with conflicting labels counts as toxic. There is
        no limit on the number of words and stems learned as insults.
        """
        sample_df = (
            labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("is_toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_labelled)
        )
        sample_df = F.broadcast(materialize(sample_df, "labels"))
        labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
        model = cls(_learn_insults(labelled_df))
        features = F.array(*_build_features(model.analyse("text"))).alias("features")
        examples = labelled_df.select("doc_id", "is_toxic", features).groupBy(
            "doc_id", "is_toxic"
        )
        examples = (
            examples.agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        coefficients = _fit_logistic_regression(
            pc.list_flatten(examples["features"])
            .to_numpy()
            .reshape(-1, len(model.coefficients)),
            examples["is_toxic"].to_numpy(),
            np.array(model.coefficients),
        )
        return replace(model, coefficients=tuple(coefficients.tolist()))

    def analyse(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_words``, matched ``clauses`` and total ``weight``.

        Each clause has ``start`` and exclusive ``end`` word offsets, ``is_threat`` and ``weight``.
        """
        entries = {word: (Word.INSULT, weight) for word, weight in self.insults.items()}
        entries |= {
            word: (word_class, 1.0)
            for word_class, words in LEXICON.items()
            for word in words.split()
        }
        classes, weights = zip(*entries.values(), (Word.OTHER, 1.0), strict=True)
        lexicon = _Lexicon(
            pa.array(list(entries)), np.array(classes), np.array(weights)
        )
        grammar = Grammar.compile()
        return map_texts(
            lambda texts: _analyse_texts(texts, lexicon, grammar),
            text,
            _ANALYSIS_SCHEMA,
        )

    def score(self, analysis: Column) -> Column:
        """Return the probability that an analysed text is toxic.

        Null and empty texts get the lowest score, as does any text with no matched clause. The
        score depends only on the text, so duplicate rows get the same score.
        """
        terms = zip(self.coefficients, _build_features(analysis), strict=True)
        return 1 / (
            1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents whose ``text`` scores below ``threshold``, keeping all columns."""
        return docs.filter(self.score(self.analyse("text")) < threshold)


class _Lexicon(NamedTuple):
    """Lexicon terms. ``classes`` and ``weights`` have an extra final entry for unknown words."""

    spellings: pa.Array
    classes: np.ndarray
    weights: np.ndarray

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return the lexicon index of each word, falling back to its stem and then to -1."""
        stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
        stems = pc.binary_join_element_wise(stems, "*", "")
        indices = (pc.index_in(terms, self.spellings) for terms in (words, stems))
        return pc.coalesce(*indices).fill_null(-1).to_numpy()


def _build_features(analysis: Column) -> list[Column]:
    weight_per_100_words = (
        100 * analysis["weight"] / F.greatest(analysis["n_words"], F.lit(100))
    )
    return [F.lit(1.0), F.log1p(analysis["weight"]), F.log1p(weight_per_100_words)]


def _normalize_punctuation(texts: pa.Array) -> pa.Array:
    """Convert curly apostrophes to ASCII and replace other non-ASCII punctuation with spaces."""
    texts = pc.replace_substring(texts, "’", "'")
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _words(normalized_texts: pa.Array) -> TokenizedTexts:
    words = split_words(normalized_texts, _SEPARATORS)
    return words._replace(
        vocabulary=pc.utf8_lower(pc.ascii_trim(words.vocabulary, "'"))
    )


def _analyse_texts(texts: pa.Array, lexicon: _Lexicon, grammar: Grammar) -> pa.Array:
    normalized_texts = _normalize_punctuation(texts)
    words = _words(normalized_texts)
    data = to_utf8_buffer(normalized_texts)[0]
    entry_ids = lexicon.entries(words.vocabulary)[words.codes]
    text_ids = lengths_to_parent_indices(words.per_text)
    classes = lexicon.classes[entry_ids]
    clause_ids = text_ids + np.searchsorted(
        np.flatnonzero(byte_mask(data, _CLAUSE_TERMINATORS)), words.offsets
    )

    # Skip clauses with no insult or harm word, since they cannot match.
    candidate_clauses = clause_ids[(classes == Word.INSULT) | (classes == Word.HARM)]
    word_indices = np.flatnonzero(np.isin(clause_ids, candidate_clauses))
    pause_counts = np.searchsorted(
        np.flatnonzero(byte_mask(data, _PAUSE_PUNCTUATION)), words.offsets[word_indices]
    )
    is_clause_start = np.diff(clause_ids[word_indices], prepend=-1) > 0
    match_weights, outputs = grammar.run(
        classes[word_indices], is_clause_start, np.diff(pause_counts, prepend=0) > 0
    )

    clause_offsets = np.flatnonzero(is_clause_start)
    clause_weights = np.add.reduceat(
        match_weights * lexicon.weights[entry_ids[word_indices]], clause_offsets
    )
    clause_text_ids = text_ids[word_indices[clause_offsets]]
    start_positions = word_indices[clause_offsets] - np.searchsorted(
        text_ids, clause_text_ids
    )
    clauses = to_struct_array(
        start=start_positions,
        end=start_positions + np.diff(clause_offsets, append=len(word_indices)),
        is_threat=np.logical_or.reduceat(outputs == Word.THREAT, clause_offsets),
        weight=clause_weights,
    )
    n_matched = np.bincount(clause_text_ids[clause_weights > 0], minlength=len(texts))
    return to_struct_array(
        n_words=words.per_text,
        weight=np.bincount(clause_text_ids, clause_weights, len(texts)),
        clauses=to_list_array(clauses.filter(clause_weights > 0), n_matched),
    )


def _pack_word_contexts(batches: Batches) -> Batches:
    """Pack the distinct (word, context) pairs into one row per chunk, bucket and label.

    A context is a hash of the word's two neighbours. ``words`` is a space-separated string with one
    word for each element of ``contexts``.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = _words(_normalize_punctuation(batch["text"][chunk]))
            labels = batch["is_toxic"][chunk].to_numpy(zero_copy_only=False)
            # Pad between texts so that a context never includes a word from an adjacent row.
            positions = (
                np.arange(len(words.codes))
                + lengths_to_parent_indices(words.per_text)
                + 1
            )
            padded_hashes = np.zeros(len(words.codes) + len(labels) + 1, np.uint64)
            padded_hashes[positions] = words.hashes()
            contexts = (
                padded_hashes[positions - 1] * _HASH_MULTIPLIER
                + padded_hashes[positions + 1]
            ).view(np.int64)
            buckets = (
                padded_hashes[positions].view(np.int64) + contexts % _BUCKETS_PER_WORD
            ) % _NUM_BUCKETS
            group_keys = 2 * buckets + np.repeat(labels, words.per_text)

            sort_keys = group_keys * len(words.vocabulary) + words.codes
            order = np.lexsort((contexts, sort_keys))
            changes = np.diff(sort_keys[order], prepend=-1) | np.diff(
                contexts[order], prepend=0
            )
            distinct_indices = order[changes != 0]
            groups, lengths = np.unique(
                group_keys[distinct_indices], return_counts=True
            )
            word_lists = to_list_array(
                words.vocabulary.take(words.codes[distinct_indices]), lengths
            )
            yield pa.record_batch(
                {
                    "bucket": groups // 2,
                    "is_toxic": groups % 2 == 1,
                    "words": pc.binary_join(word_lists, " "),
                    "contexts": to_list_array(contexts[distinct_indices], lengths),
                }
            )


def _count_contexts(labelled_df: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and in ``clean`` texts."""
    texts_df = labelled_df.select("is_toxic", F.make_valid_utf8("text").alias("text"))
    pairs = F.inline(F.arrays_zip(F.split("words", " "), "contexts"))
    is_toxic = F.col("is_toxic")
    # Duplicate pairs share a bucket, so deduplicating them needs no second shuffle.
    return (
        map_batches(texts_df, _pack_word_contexts, _PACKED_CONTEXTS_SCHEMA)
        .repartition("bucket")
        .select("bucket", "is_toxic", pairs.alias("word", "context"))
        .distinct()
        .groupBy("word")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )


def _learn_insults(labelled_df: DataFrame) -> dict[str, float]:
    """Return the words and stems associated with toxic texts, each with a confidence score.

    Toxic and clean occurrences count once per distinct pair of neighbouring words, so duplicate
    texts cannot bias a word in either direction. Words too rare to be significant on their own are
    aggregated by stem.
    """
    word_counts_df = materialize(_count_contexts(labelled_df), "word-tallies")
    vocab_size, n_toxic, n_clean = word_counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return {}
    confidence = _insult_confidence(n_toxic / (n_toxic + n_clean), vocab_size).alias(
        "confidence"
    )
    stem_counts_df = (
        word_counts_df.filter(
            (confidence < _MIN_CONFIDENCE) & (F.length("word") >= _STEM_LENGTH)
        )
        .groupBy(
            F.concat(F.left("word", F.lit(_STEM_LENGTH)), F.lit("*")).alias("word")
        )
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    candidates_df = word_counts_df.select("word", confidence).union(
        stem_counts_df.select("word", confidence)
    )
    return dict(
        sorted(candidates_df.filter(F.col("confidence") >= _MIN_CONFIDENCE).collect())
    )


def _insult_confidence(base_rate: float, vocab_size: int) -> Column:
    """Return the confidence that a word is an insult, given its ``toxic`` and ``clean`` counts."""
    toxic, clean = F.col("toxic"), F.col("clean")
    total = toxic + clean
    toxic_share = toxic / (toxic + clean)
    clean_term = F.coalesce(
        clean * F.log((1 - toxic_share) / (1 - base_rate)), F.lit(0.0)
    )
    log_likelihood_ratio = toxic * F.log(toxic_share / base_rate) + clean_term
    # Correct for multiple comparisons: use Zipf's law to estimate how many words have the same
    # frequency and could show this pattern by chance.
    log_n_comparisons = math.log(vocab_size) - F.log(total * (total + 1))
    is_mostly_toxic = toxic_share >= max(_MIN_TOXIC_SHARE, (1 + base_rate) / 2)
    return F.when(
        is_mostly_toxic, 1 / (1 + F.exp(log_n_comparisons - log_likelihood_ratio))
    ).otherwise(0.0)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimize log loss with damped Newton steps and a unit Gaussian prior on the coefficients."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum()
        return log_loss + ((coefficients - prior) ** 2).sum() / 2

    coefficients, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step = step / 2
        coefficients = coefficients - step
    return coefficients
