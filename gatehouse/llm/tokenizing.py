"""Encode text as token IDs using a Hugging Face `tokenizers` file."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gatehouse.llm.arrays import RaggedArray, lengths_to_offsets
from gatehouse.llm.files import open_file
from gatehouse.llm.pieces import PieceEncoder, starts_at_split_boundary

_BYTES_PER_CALL = 2048


class FileTokenizer:
    """Encodes full texts without adding special tokens. Special-token strings in the input are treated as plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True

        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._encode = self._encode_whole
        if _is_plain_byte_level_bpe(self._tokenizer) and vocabulary.keys() >= set(
            ByteLevel.alphabet()
        ):
            # Byte-level tokens use one character per byte, so string length equals byte length.
            self._token_bytes = np.zeros(self.size, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._encode = PieceEncoder(self._encode_pieces)

    def id_type(self, end_id: int) -> np.dtype:
        """Return little-endian uint16 if all token IDs fit, including `end_id`, otherwise little-endian uint32."""
        return np.dtype("<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token IDs of each text with `end_id` appended."""
        ids = self._encode(texts)
        terminated_ids = np.insert(
            ids.values.astype(self.id_type(end_id)), ids.offsets[1:], end_id
        )
        return RaggedArray.of_lengths(terminated_ids, ids.lengths() + 1)

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        return self._call_library(texts.to_pylist())

    def _encode_pieces(self, pieces: list[bytes]) -> RaggedArray:
        """Encode pieces, concatenating them at safe split boundaries to amortize per-call overhead."""
        chunks: list[bytearray] = []
        for piece in pieces:
            if (
                chunks
                and len(chunks[-1]) < _BYTES_PER_CALL
                and starts_at_split_boundary(piece)
            ):
                chunks[-1] += piece
            else:
                chunks.append(bytearray(piece))
        ids = self._call_library([chunk.decode() for chunk in chunks]).values
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(list(map(len, pieces))),
            ),
        )

    def _call_library(self, texts: list[str]) -> RaggedArray:
        # Encode one text per call so the library stays single-threaded and only uses this task's core.
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> FileTokenizer:
    """Load a tokenizer from a file, caching it per process."""
    with open_file(path) as file:
        return FileTokenizer(file.read())


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where piecewise and full-text encoding produce the same token IDs."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
