"""Distributed prefix doubling (Manber and Myers) over the suffixes of many byte strings.

The first eight bytes of a suffix serve as its initial rank. Each round pairs the rank at every position
with the rank at a fixed offset, sorts the pairs across the cluster and assigns new ranks, covering
prefixes up to twice as long. A suffix is settled once any part of its target prefix has a unique rank,
and is open until then. Only positions that open suffixes depend on are processed in the next round.
Iteration stops when all suffixes are settled or the prefixes reach the target length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import RaggedArray, sliding_uint64, leading_bytes
from gatehouse.llm.key_owners import (
    KeyLookup,
    KeyPartitions,
    run_key_lookups,
    assign_blocks,
    owner_count,
)
from gatehouse.llm.tasks import map_slices
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize

SEED_BYTES = 8
POSITIONS_PER_BLOCK = 1 << 19

_SAMPLES_PER_OWNER = 64
_MAX_SAMPLES = 1 << 23
# Safe upper bound: more pairs than could fit in a task's memory.
_MAX_PAIRS_PER_OWNER = 1 << 35
_SETTLED = b""

_RANKED = "block BIGINT, bytes BINARY, doc_id BIGINT, ranks BINARY, n_open BIGINT"
_RUNS = "bytes BINARY, runs ARRAY<STRUCT<start: BIGINT, end: BIGINT, earliest: BIGINT>>"
_OWN_RUN = "struct(0L AS start, bigint(octet_length(bytes)) AS end, doc_id AS earliest)"


def find_earliest_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """For each substring of `length` bytes, find the smallest `doc_id` among the segments that contain it.

    `segments` must have distinct `bytes`, each at least `length` long, and a `doc_id`. It is read three times.
    Returns `bytes` and `runs`, where all substrings between a run's `start` and `end` share its `earliest` id.
    """
    n_open = segments.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    state = assign_blocks(
        segments.select("bytes", "doc_id"), "bytes", n_open, POSITIONS_PER_BLOCK
    )
    step = _DoublingRound(span=SEED_BYTES, rank_width=SEED_BYTES, length=length)
    settled_dfs = []
    while n_open and not step.is_last:
        rank_partitions = _build_rank_partitions(
            _range_bounds(state, step, n_open), n_open
        )
        ranked_df = materialize(
            run_key_lookups(state, step.ask_for_ranks, rank_partitions, _RANKED)
        )
        step = _DoublingRound(
            span=2 * step.span,
            rank_width=np.dtype(rank_partitions.answer_type).itemsize,
            length=length,
        )
        state = ranked_df.where("n_open > 0")
        n_open = ranked_df.agg(F.sum("n_open")).first()[0]
        settled_dfs.append(
            ranked_df.where("n_open = 0").selectExpr(
                "bytes", f"array({_OWN_RUN}) AS runs"
            )
        )

    # In the last round, equal pairs mean equal substrings, so each partition can return the minimum doc_id directly.
    min_id_partitions = KeyPartitions(
        _range_bounds(state, step, n_open),
        np.minimum,
        np.int64,
        lambda _, ids: ids,
        np.int64,
    )
    return union_all(
        [
            run_key_lookups(state, step.ask_for_earliest, min_id_partitions, _RUNS),
            *settled_dfs,
        ]
    )


@dataclass(frozen=True)
class _DoublingRound:
    """One prefix-doubling round, where each rank is `rank_width` bytes and represents a prefix of `span` bytes."""

    span: int
    rank_width: int
    length: int

    @property
    def is_last(self) -> bool:
        return 2 * self.span >= self.length

    @property
    def offsets(self) -> list[int]:
        """The offset between the two ranks of a pair, for this round and each subsequent one."""
        spans = takewhile(
            lambda span: span < self.length,
            (self.span << doublings for doublings in count()),
        )
        return [min(span, self.length - span) for span in spans]

    def pairs(
        self, rows: pa.Table | pa.RecordBatch
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the segments, the active positions, and each position's rank pair packed into a single key."""
        segments = RaggedArray.of_bytes(rows["bytes"])
        offset = self.offsets[0]
        if self.span == SEED_BYTES:
            ranks = sliding_uint64(segments.values)
            is_open = np.ones(len(segments.values), bool)
        else:
            ranks = RaggedArray.of_bytes(rows["ranks"], f"S{self.rank_width}").values
            is_open = ranks != _SETTLED
        positions = np.flatnonzero(
            self._needed(segments, is_open & np.roll(is_open, -offset))
        )
        pairs = np.stack((ranks[positions], ranks[positions + offset]), axis=1)
        return segments, positions, pairs.ravel().view(f"S{2 * self.rank_width}")

    def _needed(self, segments: RaggedArray, is_open: np.ndarray) -> np.ndarray:
        """Return a mask of this round's open pairs that belong to a full-length substring whose parts are all open."""
        for offset in self.offsets[1:]:
            is_open = is_open & np.roll(is_open, -offset)
        is_needed = is_open & (segments.remaining() >= self.length)
        for offset in self.offsets[1:]:
            is_needed |= np.roll(is_needed, offset)
        return is_needed

    def ask_for_ranks(self, rows: pa.Table) -> KeyLookup:
        segments, positions, pairs = self.pairs(rows)

        def build_result(new_ranks: np.ndarray) -> pa.Table:
            ranks = segments.holding(np.zeros(len(segments.values), new_ranks.dtype))
            ranks.values[positions] = new_ranks
            is_needed = self._needed(segments, ranks.values != _SETTLED)
            ranks.values[~is_needed] = _SETTLED
            result = rows.select(["block", "bytes", "doc_id"]).append_column(
                "ranks", ranks.to_binary()
            )
            return result.append_column(
                "n_open", pa.array(ranks.where(is_needed).lengths())
            )

        return KeyLookup(pairs, np.ones(len(pairs), np.uint32), build_result)

    def ask_for_earliest(self, rows: pa.Table) -> KeyLookup:
        segments, positions, pairs = self.pairs(rows)
        doc_ids = segments.per_item(rows["doc_id"].to_numpy())

        def build_result(min_doc_ids: np.ndarray) -> pa.Table:
            doc_ids[positions] = min_doc_ids
            earliest_ids = segments.holding(doc_ids).where(
                segments.remaining() >= self.length
            )
            return pa.table(
                {"bytes": rows["bytes"], "runs": _as_runs(earliest_ids, self.length)}
            )

        return KeyLookup(pairs, doc_ids[positions], build_result)


def _range_bounds(state: DataFrame, step: _DoublingRound, n_open: int) -> np.ndarray:
    """Estimate balanced range partition boundaries for the rank pairs from a bounded sample, as Spark's sort does."""
    n_partitions = owner_count(state.sparkSession, n_open)
    # Sample in two stages, segments and then their pairs, each at the square root of the target fraction.
    fraction = min(
        math.sqrt(
            min(n_partitions * _SAMPLES_PER_OWNER, _MAX_SAMPLES) / max(n_open, 1)
        ),
        1.0,
    )

    def sample_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        *_, pairs = step.pairs(batch)
        sampled_pairs = pairs[
            np.random.default_rng(len(pairs)).random(len(pairs)) < fraction
        ]
        return pa.record_batch({"pairs": [sampled_pairs.tobytes()]})

    sample_table = map_slices(
        state.sample(fraction, seed=0), sample_pairs, "pairs BINARY", sized_by="bytes"
    ).toArrow()
    sample = np.unique(
        RaggedArray.of_bytes(sample_table["pairs"], f"S{2 * step.rank_width}").values
    )
    stride = max(math.ceil(len(sample) / n_partitions), 1)
    return sample[stride::stride].copy()


def _build_rank_partitions(bounds: np.ndarray, n_open: int) -> KeyPartitions:
    """Build partitions that rank their pairs. Each reserves a worst-case rank range, so it needs no counts from others."""
    capacity = min(n_open, _MAX_PAIRS_PER_OWNER)
    rank_width = math.ceil(((len(bounds) + 1) * capacity).bit_length() / 8)

    def assign_ranks(partition_id: int, counts: np.ndarray) -> np.ndarray:
        ranks = (
            np.arange(1, len(counts) + 1, dtype=np.uint64) + partition_id * capacity
        ) * (counts > 1)
        return leading_bytes(ranks << 64 - 8 * rank_width, rank_width)

    return KeyPartitions(bounds, np.add, np.uint32, assign_ranks, f"S{rank_width}")


def _as_runs(earliest_ids: RaggedArray, length: int) -> pa.Array:
    """Run-length encode consecutive substrings with the same earliest document id as byte ranges."""
    runs = earliest_ids.holding(np.arange(len(earliest_ids.values))).where(
        earliest_ids.changes()
    )
    start = runs.values - runs.per_item(earliest_ids.offsets[:-1])
    end = start + np.diff(runs.values, append=len(earliest_ids.values)) + length - 1
    structs = pa.StructArray.from_arrays(
        [start, end, earliest_ids.values[runs.values]], ["start", "end", "earliest"]
    )
    return pa.ListArray.from_arrays(runs.offsets.astype(np.int32), structs)
