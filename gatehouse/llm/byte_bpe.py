"""Byte-level BPE encoding and decoding using a token ranks file.

Encoding repeatedly merges the adjacent token pair whose concatenated bytes have the lowest rank, taking
the leftmost on ties. A segment tree over the byte positions keeps that pair at its root: each leaf packs
a pair's rank (high bits) and start position (low bits), and each internal node is the minimum of its
children. A merge updates three leaves, so encoding an n-byte word takes O(n log n) time.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import RaggedArray, ragged_arange, lengths_to_offsets
from gatehouse.llm.corpus import select_utf8_texts
from gatehouse.llm.files import open_file
from gatehouse.llm.pieces import SPLIT_PATTERN, PieceEncoder
from gatehouse.llm.tasks import map_slices

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_REMOVED = -1

# Minimum number of similar-length words for which vectorized merging is faster than a per-word loop.
_MIN_VECTORIZED_WORDS = 12


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each text without truncation or special tokens, returning `doc_id` and `ids`.

    Each line of the ranks file holds a base64 token and its rank, which is also its id. Null or empty text
    produces no ids. Rows are encoded independently, including duplicates.
    """

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": _load_encoder(ranks_path)(batch["text"]).to_lists(),
            }
        )

    return map_slices(
        select_utf8_texts(docs), encode_slice, "doc_id BIGINT, ids ARRAY<INT>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes. Null `ids` decode to empty bytes; unknown ids raise an error."""

    def decode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = RaggedArray.of_lists(batch["ids"])
        tokens = _tokens_by_id(ranks_path).take(ids.values)
        if tokens.null_count:
            raise IndexError(f"{ranks_path} lacks some of the ids")
        return batch.append_column(
            "decoded", RaggedArray.of_bytes(tokens).joined(ids.offsets).to_binary()
        )

    ids_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("ARRAY<INT>")
    )
    return map_slices(
        ids_df,
        decode_slice,
        "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY",
        sized_by="ids",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    with open_file(path) as file:
        lines = file.read().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class BpeMerger:
    """Applies BPE merges for a vocabulary, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split_pos]] << _POSITION_BITS | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._sorted_pairs, self._sorted_ranks = np.array(
            [*sorted(self._pair_ranks.items()), (_NO_PAIR, 0)]
        ).T.copy()

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Return the token ids of each text, encoding each match of the split pattern independently."""
        splits = [self._split(text.decode()) for text in texts]
        words = [word.encode() for split in splits for word in split]
        return self._encode_words(words).joined(
            lengths_to_offsets([len(split) for split in splits])
        )

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words, storing each token id at its first byte's position and dropping the other positions."""
        word_bytes = RaggedArray.of_bytes(pa.array(words, pa.binary()))
        ids = word_bytes.holding(self._byte_ids[word_bytes.values])
        starts = word_bytes.offsets[:-1]
        lengths = word_bytes.lengths()

        whole_word_ids = np.array(
            [self._ranks.get(word, _REMOVED) for word in words], np.int64
        )
        in_vocab = whole_word_ids != _REMOVED
        ids.values[word_bytes.per_item(in_vocab)] = _REMOVED
        ids.values[starts[in_vocab]] = whole_word_ids[in_vocab]

        depths = np.ceil(np.log2(lengths)).astype(int)
        for depth in np.unique(depths[~in_vocab]).tolist():
            bucket = np.flatnonzero((depths == depth) & ~in_vocab)
            if len(bucket) < _MIN_VECTORIZED_WORDS:
                for word_index in bucket:
                    ids[word_index][:] = self._merge_one(
                        ids[word_index].tolist(), 1 << depth
                    )
                continue
            byte_offsets = ragged_arange(lengths[bucket])
            rows = byte_offsets.per_item(np.arange(len(bucket)))
            positions = byte_offsets.per_item(starts[bucket]) + byte_offsets.values
            padded = np.full((len(bucket), (1 << depth) + 1), _REMOVED)
            padded[rows, byte_offsets.values] = ids.values[positions]
            self._merge_many(padded, depth)
            ids.values[positions] = padded[rows, byte_offsets.values]
        return ids.holding(ids.values.astype(np.int32)).where(ids.values != _REMOVED)

    def _merge_one(self, byte_ids: list[int], width: int) -> list[int]:
        """Apply BPE merges to one word. A trailing sentinel, also reachable at index -1, marks both boundaries."""
        ids = [*byte_ids, _REMOVED]
        tree = [_NO_PAIR] * (2 * width)
        prev_pos = list(range(-1, len(byte_ids)))
        next_pos = list(range(1, len(ids) + 1))

        def update_tree(position: int) -> None:
            pair = ids[position] << _POSITION_BITS | ids[next_pos[position]]
            node = width + position
            min_key = self._pair_ranks.get(pair, _NO_RANK) << _POSITION_BITS | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        for position in range(len(byte_ids)):
            update_tree(position)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> _POSITION_BITS, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (max(prev_pos[left], 0), left, right):
                update_tree(position)
        return ids[:-1]

    def _merge_many(self, ids: np.ndarray, depth: int) -> None:
        """Apply a vectorized `_merge_one` to all rows in place, using one segment tree per row."""
        width = 1 << depth
        prev_pos = np.tile(np.arange(-1, width), (len(ids), 1))
        next_pos = prev_pos + 2
        tree = np.empty((len(ids), 2 * width), np.int64)
        tree[:, width:] = self._rank_pairs(
            ids[:, :-1], ids[:, 1:]
        ) << _POSITION_BITS | np.arange(width)
        for level_start in (1 << level for level in reversed(range(depth))):
            children = tree[:, 2 * level_start : 4 * level_start]
            tree[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes, rows = tree.ravel(), np.arange(len(ids))
        while len(rows := rows[tree[rows, 1] < _NO_PAIR]):
            min_keys = tree[rows, 1]
            left = min_keys & _POSITION_MASK
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = min_keys >> _POSITION_BITS, _REMOVED
            next_pos[rows, left], prev_pos[rows, successor] = successor, left

            changed_pos = np.stack((np.maximum(prev_pos[rows, left], 0), left, right))
            ranks = self._rank_pairs(
                ids[rows, changed_pos], ids[rows, next_pos[rows, changed_pos]]
            )
            tree_offset = rows * 2 * width
            node = width + changed_pos
            nodes[tree_offset + node] = ranks << _POSITION_BITS | changed_pos
            for _ in range(depth):
                child, node = tree_offset + node, node >> 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def _rank_pairs(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids << _POSITION_BITS | right_ids
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._sorted_ranks[indices], _NO_RANK
        )


@lru_cache(maxsize=1)
def _load_encoder(ranks_path: str) -> PieceEncoder:
    return PieceEncoder(BpeMerger(read_ranks(ranks_path)).encode)


@lru_cache(maxsize=1)
def _tokens_by_id(ranks_path: str) -> pa.Array:
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
