"""Pre-tokenization and caching, to avoid re-encoding repeated words in a corpus.

Byte-level BPE pre-tokenizes text with a regex and never merges across the resulting boundaries. Some
boundaries can be detected from two adjacent bytes, regardless of context. Splitting there yields pieces
that encode the same in isolation as in the full text, and most pieces are cache hits.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gatehouse.llm.arrays import RaggedArray, translate_bytes

# Pre-tokenization regex for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS = string.ascii_letters.encode()
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_STARTS = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Split between two bytes when their flags in these tables share a bit: 1 between an ASCII letter and an
# ASCII non-letter, 2 before a space that is followed by non-whitespace.
_LEFT_BYTE_FLAGS = bytes(2 | (byte in _LETTERS) for byte in range(256))
_RIGHT_BYTE_FLAGS = bytes(
    (byte < 0x80 and byte not in _LETTERS) | 2 * (byte == 0x20) for byte in range(256)
)
_LOOKAHEAD_BYTE_FLAGS = bytes(
    1 | 2 * (byte not in _SPACE_STARTS) for byte in range(256)
)

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PIECE_BYTES = 32


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file, under TOKENIZER_DIR by default. It must be accessible to every executor."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def split_into_pieces(texts: RaggedArray) -> RaggedArray:
    """Split the bytes at text boundaries and where `SPLIT_PATTERN` is guaranteed to split."""
    data = texts.values
    flags = translate_bytes(data, _RIGHT_BYTE_FLAGS)
    flags[1:] &= translate_bytes(data[:-1], _LEFT_BYTE_FLAGS)
    flags[:-1] &= translate_bytes(data[1:], _LOOKAHEAD_BYTE_FLAGS)
    # Disable the lookahead rule on the last byte of each text, since the next byte belongs to another text.
    flags[texts.offsets[texts.offsets > 0] - 1] &= 1
    is_boundary = np.append(flags != 0, True)
    is_boundary[texts.offsets] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


class PieceEncoder:
    """Encodes texts piece by piece, calling `encode_fn` only for cache misses.

    The cache is bounded and never evicts: it keeps the first pieces seen, which include the frequent ones.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], RaggedArray]) -> None:
        self._encode_new = encode_fn
        self._known: dict[bytes, bytes] = {}

    def __call__(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_bytes(column)
        pieces = split_into_pieces(texts)
        dict_array = pieces.to_binary().dictionary_encode()
        ids = pa.array(
            self._look_up(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        return RaggedArray.of_bytes(ids.take(dict_array.indices), np.int32).joined(
            np.searchsorted(pieces.offsets, texts.offsets)
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        if miss_indices:
            encoded = self._encode_new([pieces[i] for i in miss_indices]).to_binary()
            for i, ids in zip(miss_indices, encoded.to_numpy(zero_copy_only=False)):
                results[i] = ids
                if (
                    len(self._known) < _MAX_CACHE_ENTRIES
                    and len(pieces[i]) <= _MAX_CACHED_PIECE_BYTES
                ):
                    self._known[pieces[i]] = ids
        return results


def starts_at_split_boundary(piece: bytes) -> bool:
    """Return whether the pattern splits before this piece regardless of the preceding text."""
    return len(piece) > 1 and piece[0] == 0x20 and piece[1] not in _SPACE_STARTS
