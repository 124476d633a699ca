"""Tokenize a batch of texts into words, dictionary-encoded against a per-batch vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendlake.llm.batches import to_binary_array, to_utf8_buffer

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """The words of a batch in order, as ``codes`` into ``vocabulary`` with byte ``offsets``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word. Hashes are stable across batches."""
        codes = self.codes[selection]
        hashes = np.zeros(len(self.vocabulary), np.uint64)
        used_codes = np.flatnonzero(np.bincount(codes))
        word_bytes = (
            self.vocabulary.take(used_codes)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes[used_codes] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
        )
        return hashes[codes]


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
    table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on the ASCII ``separators``. Null texts yield no words."""
    data, text_offsets = to_utf8_buffer(pc.ascii_lower(texts))
    in_word = ~byte_mask(data, separators)
    follows_boundary = np.concatenate(([True], ~in_word))
    follows_boundary[text_offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    offsets = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        vocabulary=encoded.dictionary.cast(pa.string()),
        codes=encoded.indices.to_numpy(),
        offsets=offsets,
        per_text=np.diff(np.searchsorted(offsets, text_offsets)),
    )
