"""Exact substring deduplication across documents (Lee et al., 2022) using suffix sorting.

Sorting every suffix of a corpus would shuffle about 60 bytes per byte of text, nearly all of it for
unique substrings. Two lossless pruning steps run first:

* Each substring has an anchor: a shorter, content-defined substring that it usually shares with its
  neighbours. If the anchor occurs in no other text, the substring cannot be a duplicate and is skipped.
* The remaining text is split into segments by content-defined chunking. Identical texts and segments
  are deduplicated before sorting, keeping the smallest document id.

Hashes are only used to select candidates. Matches are determined from the actual bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm import key_owners
from gatehouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    ragged_arange,
    sliding_uint64,
    mix64,
)
from gatehouse.llm.corpus import select_texts
from gatehouse.llm.suffix_ranks import SEED_BYTES, find_earliest_occurrences
from gatehouse.llm.tasks import workspace
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize, scratch_scope

_ANCHORS_PER_SEGMENT = 64
_MAX_STRINGS_PER_SEGMENT = 4096
_GRAM_BYTES = 7
_GRAMS_PER_CHOICE = 4
# Sized so that a chunk's n-grams fit in the CPU cache and their positions fit in 16 bits.
_STRINGS_PER_CHUNK = 1 << 15

_SPANS = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed UTF-8 byte ranges, `end`
    exclusive) and `kept` (the remaining bytes; a removal may split a multi-byte character). Matches are
    computed on the original input, never cross document boundaries, and may overlap. Substrings repeated
    only within one document are retained.

    Null and empty texts, and those shorter than `min_length`, have nothing removed. Long texts are never
    truncated. Rows that share an id each get their own result and are not deduplicated against each other.
    """
    if not SEED_BYTES < min_length <= _STRINGS_PER_CHUNK:
        raise ValueError(
            f"min_length must be more than {SEED_BYTES} and at most {_STRINGS_PER_CHUNK}"
        )
    spark, text = docs.sparkSession, F.col("text")
    texts = select_texts(docs).withColumn("text", text.cast("binary"))
    digest = F.unhex(F.sha2(text, 256))

    with workspace(spark, codec="zstd") as retain:
        with scratch_scope(spark) as retain_for_sorting:
            distinct_texts = materialize(
                texts.where(F.octet_length(text) >= min_length)
                .groupBy(text)
                .agg(
                    F.min("doc_id").alias("doc_id"),
                    (F.count("*") > 1).alias("has_copies"),
                )
                .withColumns({"digest": digest, "n_bytes": F.octet_length(text)})
            )
            candidates = retain_for_sorting(
                _find_candidate_segments(distinct_texts, min_length)
            )
            distinct_texts = retain_for_sorting(
                distinct_texts.select(
                    "digest", F.col("doc_id").alias("first_id"), "has_copies"
                )
            )
        duplicates = retain(
            distinct_texts.join(
                _find_duplicate_spans(candidates, min_length), "digest", "left"
            )
            .where(F.col("has_copies") | F.col("spans").isNotNull())
            .drop("has_copies")
        )

    n_bytes = F.octet_length(text).cast("bigint")
    spans = F.col("spans")
    full_span = F.array(F.struct(F.lit(0), n_bytes)).cast(_SPANS)
    removed_spans = F.when(F.col("doc_id") > F.col("first_id"), full_span).otherwise(
        F.coalesce(spans, F.array().cast(_SPANS))
    )
    return (
        join_lookup(texts.withColumn("digest", digest), duplicates, ["digest"], "left")
        .withColumn("spans", removed_spans)
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            F.aggregate(
                spans,
                F.lit(0).cast("bigint"),
                lambda acc, span: acc + span.end - span.start,
            ).alias("n_removed"),
            spans,
            _remove_spans(text, spans).alias("kept"),
        )
    )


def _find_candidate_segments(distinct_texts: DataFrame, length: int) -> DataFrame:
    """Return segments (`bytes` at offset `start`) covering every substring that might occur in another text."""
    n_bytes = distinct_texts.agg(F.sum("n_bytes")).first()[0] or 0
    n_anchors = n_bytes // _anchor_choices(length)
    counters = key_owners.build_hash_counters(
        distinct_texts.sparkSession, n_anchors, lambda counts: counts > 1
    )

    def build_anchor_lookup(rows: pa.Table) -> key_owners.KeyLookup:
        texts = RaggedArray.of_bytes(rows["text"])
        runs = _AnchorRuns.of(texts, length)
        hashes = runs.hashes.distinct()

        def build_result(is_shared: np.ndarray) -> pa.Table:
            starts, ends = runs.segments(hashes.values[is_shared.view(bool)], length)
            segments = [
                texts.values[start : end + length - 1].tobytes()
                for start, end in zip(starts, ends)
            ]
            row_indices = texts.row_of(starts)
            result = rows.select(["digest", "doc_id"]).take(row_indices)
            result = result.append_column(
                "start", pa.array(starts - texts.offsets[row_indices])
            )
            return result.append_column("bytes", pa.array(segments, pa.binary()))

        return key_owners.build_count_lookup(hashes.values, counters, build_result)

    texts = distinct_texts.select("digest", "doc_id", "text")
    blocks = key_owners.assign_blocks(
        texts, "digest", n_bytes, key_owners.TEXT_BYTES_PER_BLOCK
    )
    return key_owners.run_key_lookups(
        blocks,
        build_anchor_lookup,
        counters,
        "digest BINARY, doc_id BIGINT, start BIGINT, bytes BINARY",
    )


def _find_duplicate_spans(candidates: DataFrame, length: int) -> DataFrame:
    """Return `digest` and the merged duplicate `spans` for each text that shares a substring with an earlier one."""
    segments = materialize(
        candidates.groupBy("bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    runs = materialize(find_earliest_occurrences(segments, length))
    span = F.struct(
        *(
            (F.col("start") + F.col("run")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    # Runs contain distinct substrings of the same length, so sorting by start also sorts by end.
    spans = F.col("spans")
    opening_spans = F.filter(
        spans,
        lambda current, i: F.coalesce(
            current.start > F.get(spans, i - 1).end, F.lit(True)
        ),
    )
    closing_spans = F.filter(
        spans,
        lambda current, i: F.coalesce(
            current.end < F.get(spans, i + 1).start, F.lit(True)
        ),
    )
    return (
        join_lookup(candidates, runs, ["bytes"])
        .select("digest", "doc_id", "start", F.explode("runs").alias("run"))
        .where(F.col("run.earliest") < F.col("doc_id"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .select(
            "digest",
            F.arrays_zip(opening_spans.start, closing_spans.end)
            .cast(_SPANS)
            .alias("spans"),
        )
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.octet_length(data)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    return F.array_join(gaps.cast("ARRAY<STRING>"), "").cast("binary")


class _AnchorRuns(NamedTuple):
    """Per-text runs of consecutive substrings that share an anchor. Substrings are identified by start offset."""

    hashes: RaggedArray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, length: int) -> _AnchorRuns:
        windows = sliding_uint64(texts.values)
        start_limits = texts.offsets[1:] - length + 1
        distances = np.zeros(len(windows), np.uint16)
        for start in range(0, len(windows) - length + 1, _STRINGS_PER_CHUNK):
            chunk_distances = _anchor_distances(
                windows[start : start + _STRINGS_PER_CHUNK + length - 1], length
            )
            distances[start : start + len(chunk_distances)] = chunk_distances

        is_boundary = np.concatenate(([True], distances[1:] + 1 != distances[:-1]))
        is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        valid_indices = np.flatnonzero(
            boundaries < start_limits[texts.row_of(boundaries)]
        )
        starts = boundaries[valid_indices]

        anchors = starts + distances[starts]
        hashes = np.zeros(len(starts), np.uint64)
        last_offset = length - _anchor_choices(length) + 1 - 8
        for offset in (*range(0, last_offset, 8), last_offset):
            hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + windows[anchors + offset]
        return cls(
            RaggedArray(mix64(hashes), np.searchsorted(starts, texts.offsets)),
            anchors,
            starts,
            boundaries[valid_indices + 1],
        )

    def segments(
        self, shared_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of substring ranges covering the runs whose hash is in `shared_hashes`."""
        is_shared = pc.is_in(self.hashes.values, pa.array(shared_hashes)).to_numpy(
            zero_copy_only=False
        )
        hashes, anchors, starts, ends = (
            values[is_shared] for values in (self.hashes.values, *self[1:])
        )
        is_first = starts != np.roll(ends, 1)
        is_last = np.roll(is_first, -1)
        split_points = starts[hashes % _ANCHORS_PER_SEGMENT == 0]
        starts, ends = starts[is_first], ends[is_last]

        # Split off substrings that extend past the outermost anchors of a range, since they vary between duplicates.
        inner_bounds = np.stack(
            (anchors[is_first], anchors[is_last] + 2 - _anchor_choices(length))
        )
        inner_bounds = inner_bounds[:, inner_bounds[1] > inner_bounds[0] + length]
        boundaries = np.unique(
            np.concatenate(
                (
                    starts,
                    ends,
                    *inner_bounds,
                    split_points[np.diff(split_points, prepend=0) > length],
                )
            )
        )
        is_inside = np.searchsorted(starts, boundaries, "right") > np.searchsorted(
            ends, boundaries, "right"
        )
        starts = boundaries[is_inside]
        ends = np.roll(boundaries, -1)[is_inside]

        segment_indices = ragged_arange(-((starts - ends) // _MAX_STRINGS_PER_SEGMENT))
        starts = (
            segment_indices.per_item(starts)
            + segment_indices.values * _MAX_STRINGS_PER_SEGMENT
        )
        return starts, np.minimum(
            starts + _MAX_STRINGS_PER_SEGMENT, segment_indices.per_item(ends)
        )


def _anchor_choices(length: int) -> int:
    """Return the number of possible anchor offsets in a substring. The last possible anchor ends where the substring does."""
    return max((length - _GRAM_BYTES + 1) // _GRAMS_PER_CHOICE, 1)


def _anchor_distances(windows: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor offset within each substring using mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The offset is the position of the substring's minimum-hash n-gram, modulo the number of possible offsets.
    """
    n_choices = _anchor_choices(length)
    positions = np.arange(len(windows), dtype=np.uint32)
    hashes = (windows << 64 - 8 * _GRAM_BYTES) * GOLDEN_GAMMA >> 48
    rolling_min = hashes.astype(np.uint32) << 16 | positions
    n_compared = 1
    while n_compared < n_choices * _GRAMS_PER_CHOICE:
        step = min(n_compared, n_choices * _GRAMS_PER_CHOICE - n_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_compared += step
    n_substrings = len(windows) - length + 1
    minimizer_offsets = (rolling_min[:n_substrings] - positions[:n_substrings]).astype(
        np.uint16
    )
    return minimizer_offsets - minimizer_offsets // n_choices * n_choices
