"""Language identification for documents that may mix languages.

Each language has a model of hashed character n-grams. A document is modelled as a sequence of short
monolingual segments. Expectation-maximisation (EM) estimates the proportions, and a language is
added to the mixture only if it raises the log-likelihood by more than a penalty (based on Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    map_texts,
    lengths_to_parent_indices,
    concat_ranges,
    chunk_texts,
    to_list_array,
    to_struct_array,
    to_utf8_buffer,
)

UNDETERMINED_LANGUAGE = "und"

# The model has one weight per language and bucket, so it is at most 64 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.02

# Cap each segment's evidence against a language (in nats) so that a single outlier, such as an
# address or a name, cannot outweigh the penalty for adding another language.
_SEGMENT_CHARS = 32
_MAX_EVIDENCE = 12.0
_EXTRA_LANGUAGE_PENALTY = 12.0
_EM_TOLERANCE = 1e-3

_CHUNK_BYTES = 1 << 19
_WEIGHTS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """The ``log_probabilities`` of n-gram buckets (rows) in each of the ``languages`` (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, training_df: DataFrame) -> "LanguageModel":
        """Fit on the n-grams of all rows with a ``text`` and a ``lang``, including duplicates."""
        training_df = training_df.select(
            "lang", F.make_valid_utf8("text").alias("text")
        )
        training_df = training_df.filter("lang IS NOT NULL")
        language_rows = (
            training_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in language_rows)
        counts = _count_ngrams(training_df, languages)
        has_text = counts.any(axis=0)
        counts = counts[:, has_text]
        probs = counts / counts.sum(axis=0)
        pooled_probs = (probs.sum(axis=1, keepdims=True) + 1 / _NUM_BUCKETS) / (
            probs.shape[1] + 1
        )
        weights = np.log(
            (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * pooled_probs
        )
        weights[0] = 0
        fitted_languages = [
            language for language, keep in zip(languages, has_text, strict=True) if keep
        ]
        return cls(fitted_languages, np.ascontiguousarray(weights, np.float32))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's primary ``lang``, ``score`` and language ``mixture``.

        Mixture shares sum to 1 and are sorted in descending order, with ties broken by name. The
        score is the primary share times the probability that no language outside the mixture fits
        better. Texts that are null or have no letters return ``und`` with score 0, as do all texts
        if the model was fitted on an empty table. The result depends on no other row or column.
        """
        return map_texts(self._identify, text, _RESULT_SCHEMA, _CHUNK_BYTES)

    def _identify(self, texts: pa.Array) -> pa.Array:
        letters, n_segments = _to_letter_code_points(texts)
        has_letter = letters.reshape(-1, _SEGMENT_CHARS).any(axis=1)
        n_segments = np.bincount(
            lengths_to_parent_indices(n_segments)[has_letter], minlength=len(texts)
        )
        is_scorable = (n_segments > 0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        shares = np.zeros((len(texts), len(labels)))
        confidence = np.zeros(len(texts))
        if is_scorable.any():
            evidence = self._evidence(letters)[has_letter]
            shares[is_scorable, :-1], confidence[is_scorable] = _select_mixture(
                evidence, n_segments[is_scorable]
            )

        text_idx, lang_idx = np.nonzero(shares)
        order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
        components = to_struct_array(
            lang=labels.take(lang_idx[order]), share=shares[text_idx, lang_idx][order]
        )
        return to_struct_array(
            lang=labels.take(
                np.where(is_scorable, shares.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(shares.max(axis=1) * confidence, 1),
            mixture=to_list_array(components, np.count_nonzero(shares, axis=1)),
        )

    def _evidence(self, letters: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood per language, relative to its best language."""
        totals = np.zeros((len(letters) // _SEGMENT_CHARS, len(self.languages)))
        batch_size = _WEIGHTS_PER_BATCH // (_SEGMENT_CHARS * len(self.languages))
        for buckets in _hash_ngrams(letters):
            segments = buckets.reshape(-1, _SEGMENT_CHARS)
            for start in range(0, len(segments), batch_size):
                weights = self.log_probabilities.take(
                    segments[start : start + batch_size].T, axis=0
                )
                totals[start : start + batch_size] += weights.sum(axis=0)
        # Scale down because n-grams that share a character are not independent observations.
        relative = (totals - totals.max(axis=1, keepdims=True)) / _MAX_NGRAM_LENGTH
        return np.maximum(relative, -_MAX_EVIDENCE)


def _to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return segment-padded lowercase code points (0 for non-letters) and segments per text."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    lengths = pc.utf8_length(lowered).to_numpy()
    utf32_bytes = to_utf8_buffer(lowered)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4")
    n_segments = (lengths + _MAX_NGRAM_LENGTH) // _SEGMENT_CHARS + 1
    offsets = lengths_to_offsets(n_segments) * _SEGMENT_CHARS
    padded = np.zeros(offsets[-1], np.uint32)
    padded[concat_ranges(offsets[:-1], lengths)] = code_points * np.strings.isalpha(
        code_points.view("<U1")
    )
    return padded, n_segments


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position (0 if it has no letter)."""
    hashes = np.zeros_like(letters)
    for length in range(_MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes, 1) + letters * np.uint32(2 * length + 1)
        ) * _HASH_MULTIPLIER
        yield hashes >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(training_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Count n-grams by bucket and language, pre-aggregating per task to avoid language skew."""

    def count_partition(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                bucket_counts = totals[languages.index(language.as_py())]
                for chunk in chunk_texts(texts, _CHUNK_BYTES):
                    for buckets in _hash_ngrams(
                        _to_letter_code_points(texts[chunk])[0]
                    ):
                        bucket_counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
        for lang_idx, bucket_counts in totals.items():
            nonzero = np.flatnonzero(bucket_counts[1:]) + 1
            yield pa.record_batch(
                {
                    "cell": nonzero * len(languages) + lang_idx,
                    "n": bucket_counts[nonzero],
                }
            )

    partial_counts = map_batches(training_df, count_partition, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_BUCKETS * len(languages))
    counts[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return counts.reshape(_NUM_BUCKETS, len(languages))


def _select_mixture(
    evidence: np.ndarray, n_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages and return their shares and the selection's confidence.

    Greedy forward selection starts with the most likely single language. The others are tried in
    descending order of their share in the all-language mixture, until the log-likelihood gain no
    longer exceeds the penalty.
    """
    likelihoods = np.exp(evidence)
    starts = lengths_to_offsets(n_segments)[:-1]
    mono_log_lik = np.add.reduceat(evidence, starts)
    log_lik = mono_log_lik.max(axis=1)
    shares = np.eye(mono_log_lik.shape[1])[mono_log_lik.argmax(axis=1)]
    full_mixture = _estimate_shares(
        likelihoods, n_segments, np.ones(mono_log_lik.shape, bool)
    )[0]
    active = np.arange(len(n_segments))
    for _ in range(mono_log_lik.shape[1] - 1):
        selected = shares[active] > 0
        lengths = n_segments[active]
        candidate = np.where(selected, -1, full_mixture[active]).argmax(axis=1)
        selected[np.arange(len(active)), candidate] = True
        active_likelihoods = likelihoods[concat_ranges(starts[active], lengths)]
        new_shares, new_log_lik = _estimate_shares(
            active_likelihoods, lengths, selected
        )
        accepted = (
            new_log_lik - log_lik[active]
            > _EXTRA_LANGUAGE_PENALTY + np.log(lengths) / 2
        )
        active = active[accepted]
        shares[active], log_lik[active] = new_shares[accepted], new_log_lik[accepted]
    alternative_odds = np.where(
        shares > 0, 0, np.exp(mono_log_lik - log_lik[:, None])
    ).sum(axis=1)
    return shares, 1 / (1 + alternative_odds)


def _estimate_shares(
    likelihoods: np.ndarray, n_segments: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence and return each document's language shares and log-likelihood."""
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    log_lik = np.zeros(len(language_mask))
    active = np.arange(len(language_mask))
    while len(active):
        lengths = n_segments[active]
        starts = lengths_to_offsets(lengths)[:-1]
        joint = likelihoods * np.repeat(shares[active], lengths, axis=0)
        marginal = joint.sum(axis=1, keepdims=True)
        log_lik[active] = np.add.reduceat(np.log(marginal[:, 0]), starts)
        new_shares = np.add.reduceat(joint / marginal, starts) / lengths[:, None]
        unconverged = np.abs(new_shares - shares[active]).max(axis=1) > _EM_TOLERANCE
        shares[active] = new_shares
        active = active[unconverged]
        likelihoods = likelihoods[np.repeat(unconverged, lengths)]
    return shares, log_lik
