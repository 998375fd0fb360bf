"""Minimal perfect hashing (BBHash, Limasset et al., 2017): maps n keys to 0..n-1 using about 3.3 bits per key.

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into
the next, smaller level. A key's slot is its rank: the number of set bits before its own. A lookup
probes 1.6 levels on average, regardless of n.
"""

from __future__ import annotations

import numpy as np

from gatehouse.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        """`words` holds the concatenated bitmaps, and `level_words` the length of each in 64-bit words."""
        self._level_words = level_words.astype(np.int64)
        self._words = words
        self._level_starts = lengths_to_offsets(self._level_words)
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over distinct unsigned 64-bit keys."""
        if np.any(np.diff(np.sort(keys)) == 0):
            raise ValueError("a perfect hash needs different keys")
        levels = []
        while len(keys):
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            bit_indices = _bit_index(keys, len(levels), n_words)
            has_single_key = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_indices]]
        return cls(
            np.array([len(level) for level in levels]),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        return (
            np.array([len(self._level_words), *self._level_words], "<u8").tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            bit_indices = _bit_index(keys[pending], level, n_words)
            word = self._level_starts[level] + (bit_indices >> 6)
            mask = 1 << (bit_indices & 63).astype(np.uint64)
            is_set = self._words[word] & mask != 0
            slots[pending[is_set]] = (
                self._bits_before[word] + np.bitwise_count(self._words[word] & mask - 1)
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(keys + (level + 1) * GOLDEN_GAMMA % 2**64) % (64 * n_words)).astype(
        np.int64
    )
