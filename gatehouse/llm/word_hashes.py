"""Vectorized 64-bit hashing of words and word shingles over a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gatehouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    ragged_arange,
    sliding_uint64,
    translate_bytes,
    mix64,
)
from gatehouse.llm.corpus import WHITESPACE

_LOWER_ASCII = bytes(range(256)).lower()
_IS_NOT_SPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Start and end offsets of the words in each text, plus the 8-byte window at every byte offset."""

    starts: RaggedArray
    ends: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, word_mask: np.ndarray) -> WordSpans:
        """Build spans from the contiguous runs of bytes selected by `word_mask`."""
        prev_in_word = np.concatenate(([False], word_mask))
        next_in_word = np.concatenate((word_mask, [False]))
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
            ends,
            sliding_uint64(texts.values),
        )

    def hashes(self) -> RaggedArray:
        """Hash each whole word in 8-byte chunks, mixing each chunk with its distance from the end of the word."""
        chunk_indices = ragged_arange((self.ends - self.starts.values + 7) >> 3)
        positions = (
            chunk_indices.per_item(self.starts.values) + 8 * chunk_indices.values
        )
        remaining_bytes = chunk_indices.per_item(self.ends) - positions
        chunks = (
            self.contents[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
        return self.starts.holding(
            np.add.reduceat(chunk_hashes, chunk_indices.offsets[:-1])
        )

    def first_bytes(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most 8) of each word, packed into an integer."""
        return (
            self.contents[self.starts.values]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts.values, n_bytes)]
        )


def hash_shingles(texts: RaggedArray, size: int) -> RaggedArray:
    """Hash each shingle of `size` words after ASCII lowercasing. A shorter, non-blank text yields one shingle."""
    lowercased = texts.holding(translate_bytes(texts.values, _LOWER_ASCII))
    words = WordSpans.of(
        lowercased, translate_bytes(texts.values, _IS_NOT_SPACE).view(bool)
    ).hashes()
    remaining_words = words.remaining()
    hashes = words.values.copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += words.values[offset:] * (remaining_words[:-offset] > offset)
    return words.holding(mix64(hashes)).where(
        remaining_words >= words.per_item(np.minimum(words.lengths(), size))
    )
