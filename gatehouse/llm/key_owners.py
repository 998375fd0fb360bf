"""Distributed sort, aggregation and result lookup for keys that far outnumber the input rows.

A document has hundreds or thousands of shingles or suffixes, so one Spark row per key would be several
times the size of the corpus. Instead, rows are grouped into blocks and keys are shuffled as arrays:

1. Each block sorts its keys, pre-aggregates values by key, and emits one request per key range.
2. Spark shuffles the requests to each range's owner (its reducer), which sorts and aggregates them
   again and returns one result per key, in request order.
3. Spark shuffles the responses back, and each block scatters the results to the original key positions.

Each block sends a key only once, so hot keys do not cause skew. A block's requests depend only on its
set of rows, so any task can be retried safely.

With very many owners, each request would hold only a key or two and every owner would receive one from
every block. Requests are then routed through relays. A relay aggregates the requests from a group of
blocks to a group of owners and queries those owners as a block would. This reduces the fan-out of each
hop to the square root of the owner count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.arrays import RaggedArray, sliding_uint64, leading_bytes, run_offsets
from gatehouse.llm.tasks import ship_package, choose_partition_count

TEXT_BYTES_PER_BLOCK = 3 << 20
KEYS_PER_OWNER = 1 << 20

# At this limit a request still holds about 60 keys, so its per-row overhead costs less than a second hop.
MAX_DIRECT_OWNERS = 1 << 13

# Every task holds all range boundaries, so the owner count is capped. Beyond the cap, ranges grow instead.
_MAX_OWNERS = 1 << 20

_QUESTIONS = "sender BIGINT, owner BIGINT, keys BINARY, values BINARY"
_REPLIES = "sender BIGINT, owner BIGINT, answers BINARY"


class KeyLookup(NamedTuple):
    """A block's lookup keys and values. `conclude` builds the block's output rows from one result per key."""

    keys: np.ndarray
    values: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


@dataclass(frozen=True)
class KeyPartitions:
    """A range partitioning of the keys, and the aggregation that each range's owner applies.

    Keys are fixed-width byte strings, and `bounds` holds the lower bound of every range except the first.
    `answer` computes the results from an owner's ID and the aggregated values of its keys, in key order.
    """

    bounds: np.ndarray
    combine: np.ufunc
    value_type: DTypeLike
    answer: Callable[[int, np.ndarray], np.ndarray]
    answer_type: DTypeLike


def owner_count(spark: SparkSession, n_keys: int) -> int:
    return min(choose_partition_count(spark, n_keys, KEYS_PER_OWNER), _MAX_OWNERS)


def build_hash_counters(
    spark: SparkSession, n_keys: int, grade: Callable[[np.ndarray], np.ndarray]
) -> KeyPartitions:
    """Build key partitions that count about `n_keys` hashes and quantize each count to one byte with `grade`.

    Hashes are truncated to a width at which fewer than 1 in 256 collide. Counts may therefore be
    overestimated but never underestimated, and every occurrence of a hash gets the same count.
    """
    key_width = min(math.ceil(n_keys.bit_length() / 8) + 1, 8)
    n_owners = owner_count(spark, n_keys)
    bounds = leading_bytes(
        np.arange(1, n_owners, dtype=np.uint64) * ((2**64 - 1) // n_owners), key_width
    )
    return KeyPartitions(
        bounds, np.add, np.uint32, lambda _, counts: grade(counts), np.uint8
    )


def build_count_lookup(
    hashes: np.ndarray,
    counters: KeyPartitions,
    finalize: Callable[[np.ndarray], pa.Table],
) -> KeyLookup:
    """Build a lookup against counters from `build_hash_counters`, adding 1 for each occurrence of a hash."""
    return KeyLookup(
        leading_bytes(hashes, counters.bounds.itemsize),
        np.ones(len(hashes), np.uint32),
        finalize,
    )


def assign_blocks(df: DataFrame, key: str, size: int, size_per_block: int) -> DataFrame:
    """Add a `block` column by hashing the unique `key`, targeting `size_per_block` of the total `size` per block."""
    return df.withColumn(
        "block",
        F.pmod(
            F.xxhash64(key),
            choose_partition_count(df.sparkSession, size, size_per_block),
        ),
    )


def run_key_lookups(
    blocks: DataFrame,
    build_lookup: Callable[[pa.Table], KeyLookup],
    partitions: KeyPartitions,
    schema: str,
) -> DataFrame:
    """Run each block's key lookup and return the output rows of all blocks with the given schema."""
    ship_package(blocks.sparkSession)
    n_owners = len(partitions.bounds) + 1
    return _exchange(
        blocks,
        build_lookup,
        partitions,
        schema,
        math.isqrt(n_owners) if n_owners > MAX_DIRECT_OWNERS else 1,
    )


def _exchange(
    blocks: DataFrame,
    build_lookup: Callable[[pa.Table], KeyLookup],
    partitions: KeyPartitions,
    schema: str,
    stride: int,
) -> DataFrame:
    """Run one request/response shuffle. Each request covers `stride` adjacent owners, via a relay if `stride` > 1."""

    def build_requests(block_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        lookup = build_lookup(rows)
        groups = _KeyGroups.of(lookup.keys)
        values = groups.combined(lookup.values, partitions.combine).astype(
            partitions.value_type
        )
        offsets = np.concatenate(
            (
                [0],
                np.searchsorted(groups.keys, partitions.bounds[stride - 1 :: stride]),
                [len(values)],
            )
        )
        owner_ids = np.flatnonzero(np.diff(offsets))
        key_batches = RaggedArray(groups.keys, np.unique(offsets))
        return pa.table(
            {
                "sender": pa.repeat(block_key[0], len(owner_ids)),
                "owner": owner_ids,
                "keys": key_batches.to_binary(),
                "values": key_batches.holding(values).to_binary(),
            }
        )

    def decode_requests(request_rows: pa.Table) -> KeyLookup:
        keys = RaggedArray.of_bytes(request_rows["keys"], partitions.bounds.dtype)
        routes = request_rows.select(["sender", "owner"])

        def build_responses(results: np.ndarray) -> pa.Table:
            return routes.append_column("answers", keys.holding(results).to_binary())

        return KeyLookup(
            keys.values,
            RaggedArray.of_bytes(request_rows["values"], partitions.value_type).values,
            build_responses,
        )

    def handle_requests(
        owner_key: tuple[pa.Scalar], request_rows: pa.Table
    ) -> pa.Table:
        lookup = decode_requests(request_rows)
        groups = _KeyGroups.of(lookup.keys)
        results = partitions.answer(
            owner_key[0].as_py(), groups.combined(lookup.values, partitions.combine)
        )
        return lookup.conclude(groups.spread(results.astype(partitions.answer_type)))

    def finalize_block(rows: pa.Table, response_rows: pa.Table) -> pa.Table:
        # Recomputing the keys is cheaper than storing and shuffling their original positions.
        lookup = build_lookup(rows)
        results = RaggedArray.of_bytes(
            response_rows.sort_by("owner")["answers"], partitions.answer_type
        ).values
        return lookup.conclude(_KeyGroups.of(lookup.keys).spread(results))

    requests = blocks.groupBy("block").applyInArrow(build_requests, _QUESTIONS)
    if stride == 1:
        responses = requests.groupBy("owner").applyInArrow(handle_requests, _REPLIES)
    else:
        # Each relay serves `stride` blocks, so it holds about as many keys as a single block.
        relay_id = F.floor(F.col("sender") / stride) * (
            len(partitions.bounds) // stride + 1
        ) + F.col("owner")
        responses = _exchange(
            requests.withColumn("block", relay_id),
            decode_requests,
            partitions,
            _REPLIES,
            1,
        )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(finalize_block, schema)
    )


class _KeyGroups(NamedTuple):
    """The different keys in order, and for each the places at which it stood."""

    keys: np.ndarray
    places: RaggedArray

    @classmethod
    def of(cls, keys: np.ndarray) -> _KeyGroups:
        order = radix_argsort(keys)
        sorted_keys = keys[order]
        offsets = run_offsets(sorted_keys)
        return cls(sorted_keys[offsets[:-1]], RaggedArray(order, offsets))

    def combined(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        return combine.reduceat(
            values[self.places.values], self.places.offsets[:-1], dtype=np.int64
        )

    def spread(self, values_by_key: np.ndarray) -> np.ndarray:
        values_by_position = np.empty(len(self.places.values), values_by_key.dtype)
        values_by_position[self.places.values] = self.places.per_item(values_by_key)
        return values_by_position


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of fixed-width byte strings.

    Sorting integers in NumPy is many times faster than sorting strings or using argsort. This is therefore
    an LSD radix sort in which each pass sorts integers that pack a slice of the key above a position index.
    """
    position_bits = max(len(keys).bit_length(), 8)
    key_bits = 8 * keys.itemsize
    data = sliding_uint64(keys.view(np.uint8)).view(">u8")
    positions = np.arange(len(keys), dtype=np.uint64)
    order = None
    for first_bit in reversed(range(0, key_bits, 64 - position_bits)):
        packed = data[first_bit // 8 :: keys.itemsize] << first_bit % 8
        packed &= 2**64 - 2 ** max(position_bits, 64 - key_bits + first_bit)
        if order is not None:
            packed = packed.take(order)
        packed |= positions
        packed.sort()
        packed &= 2**position_bits - 1
        order = (
            packed.view(np.int64)
            if order is None
            else order.take(packed.view(np.int64))
        )
    return order
