"""Encode texts as N-best sequences of SentencePiece ids, and decode ids back to text."""

import itertools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from sentencepiece import SentencePieceProcessor

from trendlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    to_list_array,
    to_struct_array,
    to_utf8_buffer,
)
from trendlake.llm.piece_lattice import NO_ALTERNATIVE, BestPaths, Lattice, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNITS_PER_NAT = 1_000_000

# Probe text that any of the common normalisation rules would modify.
_NORMALISATION_PROBE = " ﬁ  A\t"

_ALTERNATIVES_SCHEMA = """
    array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"""
_ENCODED_SCHEMA = f"""
    struct<ids: array<int>, score: double, alternatives: {_ALTERNATIVES_SCHEMA}, round_trip: boolean>"""


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece tokenizer.

    Holds the vocabulary ``trie``, the bytes each id decodes to (``spellings``) and the ``prefix``
    prepended to each text.
    """

    trie: PieceTrie
    joins: np.ndarray
    spellings: pa.Array
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the one in the ``TOKENIZER_DIR`` directory.

        The model must be lossless, with byte fallback and no normalisation. Unigram scores are
        already log-probabilities. BPE scores are merge ranks and are converted to
        log-probabilities using Zipf's law, so the best path can differ from greedy merging.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            model.id_to_piece(id_).replace(_SPACE_MARKER, " ").encode(): id_
            for id_ in range(len(model))
            if not any(is_special(id_) for is_special in special_token_checks)
        }
        normalised = model.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARKER, " ")
        prefix = normalised.removesuffix(_NORMALISATION_PROBE)
        if model.unk_id() in byte_ids or prefix not in ("", " "):
            raise ValueError(f"{path} is not a lossless model")

        ids = list(piece_to_id.values())
        log_probs = _to_log_probabilities(
            np.array([model.get_score(id_) for id_ in ids])
        )
        scores = np.full(len(model), log_probs.min())
        scores[ids] = log_probs
        id_to_bytes = {id_: piece for piece, id_ in piece_to_id.items()}
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        id_to_bytes |= dict.fromkeys([model.unk_id(), len(model)], "�".encode())
        return cls(
            PieceTrie.of(
                piece_to_id, byte_ids, np.rint(scores * _UNITS_PER_NAT).astype(np.int64)
            ),
            _build_byte_adjacency(piece_to_id),
            pa.array([id_to_bytes.get(id_, b"") for id_ in range(len(model) + 1)]),
            prefix,
        )

    def encode(self, text: Column | str, n_best: int = 4) -> Column:
        """Return a struct column with up to ``n_best`` top segmentations of each full text.

        ``ids`` and ``score`` describe the best segmentation, and ``round_trip`` is true if it
        decodes to the input. ``alternatives`` are ordered by score and stored as ``edits`` to the
        best one; use :func:`expand_segmentations` to expand them. Ties go to the path with the
        longer last piece. Null text returns null, and empty text has no ids. The result does not
        depend on any other row or column.
        """
        if n_best < 1:
            raise ValueError("n_best must be positive")
        alternatives_type = to_arrow_type(DataType.fromDDL(_ALTERNATIVES_SCHEMA))
        return map_texts(
            lambda texts: self._encode(texts, n_best, alternatives_type),
            text,
            _ENCODED_SCHEMA,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text, returning null for a null array.

        Control ids are dropped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
        """

        def decode(id_arrays: pa.Array) -> pa.Array:
            return self._decode(id_arrays).cast(pa.binary())

        return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))

    def _encode(
        self, texts: pa.Array, n_best: int, alternatives_type: pa.DataType
    ) -> pa.Array:
        vocabulary, word_codes, text_bounds = self._words(texts)
        best = BestPaths.of(self.trie, vocabulary)
        n_pieces = best.n_pieces[word_codes]
        id_bounds = lengths_to_offsets(n_pieces)
        all_ids = best.pieces[
            concat_ranges(lengths_to_offsets(best.n_pieces)[word_codes], n_pieces)
        ]
        ids = to_list_array(all_ids, np.diff(id_bounds[text_bounds]))
        scores = np.diff(lengths_to_offsets(best.scores[word_codes])[text_bounds])

        candidates = _find_lowest_regret_words(
            best.regrets[word_codes], text_bounds, n_best - 1
        )
        candidate_codes = np.unique(word_codes[np.concatenate(candidates)])
        lattice = Lattice(self.trie, vocabulary.take(candidate_codes))
        alternatives = []
        for positions, text_start, score in zip(
            candidates, text_bounds[:-1], scores.tolist(), strict=True
        ):
            paths = lattice.ranked_paths(
                np.searchsorted(candidate_codes, word_codes[positions]).tolist(), n_best
            )
            starts = (id_bounds[positions] - id_bounds[text_start]).tolist()
            alternatives.append(
                _build_alternatives(paths, starts, score) if starts else []
            )
        return to_struct_array(
            texts.is_null(),
            ids=ids,
            score=scores / _UNITS_PER_NAT,
            alternatives=pa.array(alternatives, alternatives_type),
            round_trip=pc.equal(self._decode(ids), texts.cast(pa.large_binary())),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into words; return the distinct words, word codes and per-text word offsets.

        A word boundary falls between any two characters whose adjoining bytes are not adjacent in
        any piece.
        """
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        data, bounds = to_utf8_buffer(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_bounds, bounds),
        )

    def _decode(self, id_arrays: pa.Array) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        ids = id_arrays.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, bounds = to_utf8_buffer(self.spellings.take(valid_ids))
        lengths = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        texts = to_binary_array(data, bounds[lengths_to_offsets(lengths)])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        texts = pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)
        return pc.if_else(id_arrays.is_valid(), texts, None)


def encode_documents(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Return ``doc_id``, ``n_pieces`` and the :meth:`PieceModel.encode` fields for each row.

    For null text, ``n_pieces`` is 0 and the encoded fields are null. Other columns are ignored.
    """
    encoded_df = docs.select("doc_id", model.encode("text", n_best).alias("encoded"))
    n_pieces = F.coalesce(F.array_size("encoded.ids"), F.lit(0)).alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "encoded.*")


def expand_segmentations(encoded: Column) -> Column:
    """Expand :meth:`PieceModel.encode` output into each segmentation's ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), encoded["ids"], apply_edit)
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    best = F.struct(encoded["score"].alias("score"), encoded["ids"].alias("ids"))
    return F.concat(
        F.array(best), F.transform(encoded["alternatives"], expand_alternative)
    )


def _find_lowest_regret_words(
    regrets: np.ndarray, text_bounds: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return the positions of the ``count`` lowest-regret words in each text.

    Only these words need to be searched for the top ``count`` alternatives: a path that deviates in
    any other word scores no better than taking the second-best path in any one of them.
    """
    positions_per_text = []
    for start, stop in itertools.pairwise(text_bounds.tolist()):
        positions = start + np.flatnonzero(regrets[start:stop] < NO_ALTERNATIVE)
        positions_per_text.append(
            np.sort(positions[np.argsort(regrets[positions], kind="stable")[:count]])
        )
    return positions_per_text


def _build_alternatives(
    paths: Iterator[tuple], starts: list[int], best_score: int
) -> list[tuple]:
    """Convert each path after the best to (score, edits); ``starts`` holds each word's id offset."""
    (_, best_path), *other_paths = paths

    def compute_edits(path: list[list[int]]) -> list[tuple]:
        aligned_words = zip(starts, best_path, path, strict=True)
        return [
            (start, len(old), new) for start, old, new in aligned_words if new != old
        ]

    return [
        ((best_score - loss) / _UNITS_PER_NAT, compute_edits(path))
        for loss, path in other_paths
    ]


def _build_byte_adjacency(pieces: Iterable[bytes]) -> np.ndarray:
    """Build a mask of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in itertools.pairwise(piece)}:
        adjacency[pair] = True
    return adjacency


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.rint(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())
