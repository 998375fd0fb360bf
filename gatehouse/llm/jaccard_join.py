"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+, Xiao et al., 2008).

Each document's shingles are sorted by ascending corpus frequency. Two similar documents must then
share a shingle in their prefixes, so only the prefixes are joined. Length, positional and suffix
filters prune the candidate pairs, and each remaining pair is verified once.

Shingles are compared by a 56-bit hash. A similarity is inexact only if two distinct shingles in the
same document pair collide, which has a probability below 1e-10 for documents of 1,000 words each.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm import key_owners
from gatehouse.llm.arrays import RaggedArray, ragged_arange, run_offsets
from gatehouse.llm.components import connected_components
from gatehouse.llm.corpus import select_texts
from gatehouse.llm.tasks import map_slices, choose_partition_count, workspace
from gatehouse.llm.word_hashes import hash_shingles
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize

POSTINGS_PER_TILE = 1024

_BYTES_PER_WORD = 6
_TEXT_BYTES_PER_TASK = 32 << 20
_SUFFIX_PARTS = 8

# A token packs a one-byte frequency bin above the shingle hash, so tokens sort rarest first.
_HASH_BITS = 56
_GRADES_PER_DOUBLING = 6

_SETS = "doc_id BIGINT, size BIGINT, n_shared BIGINT, commonness DOUBLE, prefix ARRAY<BIGINT>, tokens BINARY"


class SimilarPairs(NamedTuple):
    """Join result: `members` (doc_id, n_shingles, class_id) and class `links` (left_id < right_id, similarity)."""

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest ID in the document's connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    Shingles cover the full text, split on whitespace with ASCII letters lowercased. A text with fewer
    than `shingle_words` words yields one shingle. A null or blank text yields none and forms a singleton
    component. Rows that share an ID are treated as one document with the union of their shingles.

    Large groups are never expanded into all pairs. A first pass compares each document with the hub
    (most representative document) of each of its prefix tokens, which connects most of a group. The full
    join then checks only unconnected pairs, giving the same components as the full similarity graph.
    """
    ratio = _as_ratio(threshold)
    with workspace(docs.sparkSession) as persist:
        corpus = _Corpus.of(docs, ratio, shingle_words)
        hub_pairs = corpus.store(_hub_candidates(corpus.postings(), ratio))
        components = connected_components(
            corpus.store(corpus.verified(hub_pairs).drop("similarity"))
        )

        remaining_pairs = _candidate_pairs(corpus.postings(components), corpus).join(
            hub_pairs, ["left_id", "right_id"], "left_anti"
        )
        links = corpus.store(
            corpus.verified(corpus.store(remaining_pairs)).drop("similarity")
        )
        if not links.isEmpty():
            components = connected_components(links.union(components))

        labeled_members = join_lookup(
            corpus.members,
            components.withColumnRenamed("doc_id", "class_id"),
            ["class_id"],
            "left",
        )
        return persist(
            labeled_members.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, class_id) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarPairs:
    """Return every link in the graph underlying `find_near_duplicate_groups`, with its similarity.

    Documents with identical shingle sets form an equivalence class identified by its smallest ID, and
    only classes are linked. The output is still quadratic in the number of distinct, similar texts in a group.
    """
    with workspace(docs.sparkSession) as persist:
        corpus = _Corpus.of(docs, _as_ratio(threshold), shingle_words)
        links = corpus.verified(
            corpus.store(_candidate_pairs(corpus.postings(), corpus))
        )
        return SimilarPairs(persist(corpus.members), persist(links))


class _Corpus(NamedTuple):
    """Each document's equivalence class, plus one sorted token set for each class that could have a match."""

    members: DataFrame
    sets: DataFrame
    ratio: Fraction
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame, ratio: Fraction, shingle_words: int) -> _Corpus:
        texts = select_texts(docs)
        n_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_WORD)).first()[0] or 0
        )
        n_partitions = choose_partition_count(
            docs.sparkSession, n_bytes, _TEXT_BYTES_PER_TASK
        )

        has_prefix = F.size("prefix") > 0
        has_unique_shingles = F.col("n_shared") < F.col("size")
        digest = F.when(
            has_prefix & ~has_unique_shingles, F.unhex(F.sha2("tokens", 256))
        )
        token_sets = _build_ordered_token_sets(
            texts, n_bytes, ratio, shingle_words
        ).withColumn("digest", digest)
        token_sets = materialize(token_sets.coalesce(n_partitions))

        sizes = token_sets.select("doc_id", F.col("size").alias("n_shingles"), "digest")
        classes = (
            sizes.dropna().groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        )
        singletons = sizes.where(F.col("digest").isNull()).withColumn(
            "class_id", F.col("doc_id")
        )
        members = singletons.unionByName(
            join_lookup(sizes.dropna(), classes.coalesce(n_partitions), ["digest"])
        ).drop("digest")
        members = materialize(members.coalesce(n_partitions))

        duplicate_ids = members.where("doc_id != class_id").select("doc_id")
        distinct_sets = (
            token_sets.where(has_prefix)
            .drop("digest")
            .join(duplicate_ids, "doc_id", "left_anti")
        )
        return cls(
            members,
            materialize(distinct_sets.coalesce(n_partitions)),
            ratio,
            n_partitions,
        )

    def store(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.tasks))

    def postings(self, components: DataFrame | None = None) -> DataFrame:
        """Return one row per set and prefix `token`. `rest` counts the set's tokens from that position onward."""
        token_sets = self.sets.drop("tokens")
        component = F.col("doc_id")
        if components is not None:
            token_sets = token_sets.join(components, "doc_id", "left")
            component = F.coalesce("component_id", "doc_id")
        return token_sets.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).select(
            "token",
            "doc_id",
            "size",
            (F.col("n_shared") - F.col("place")).alias("rest"),
            "commonness",
            component.alias("component"),
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for the candidate pairs that meet the threshold."""
        for side in ("left", "right"):
            token_sets = self.sets.select("doc_id", "size", "tokens").toDF(
                f"{side}_id", f"{side}_size", f"{side}_tokens"
            )
            candidates = join_lookup(candidates, token_sets, [f"{side}_id"])
        ratio = self.ratio
        schema = "left_id BIGINT, right_id BIGINT, similarity DOUBLE"
        return map_slices(
            candidates.coalesce(self.tasks),
            lambda pairs: _verify_pairs(pairs, ratio),
            schema,
            "left_tokens",
        )


def _as_ratio(threshold: float) -> Fraction:
    """Convert the threshold to a fraction to avoid rounding errors for pairs exactly at the threshold."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return ratio


def _build_ordered_token_sets(
    texts: DataFrame, n_bytes: int, ratio: Fraction, shingle_words: int
) -> DataFrame:
    """Encode each document's shingles as tokens sorted by ascending frequency.

    Shingles unique to one document sort first and cannot match, so they are counted but not stored.
    If they fill the entire prefix, as they do for most documents, no tokens are stored at all.
    """
    counters = key_owners.build_hash_counters(
        texts.sparkSession,
        n_bytes // _BYTES_PER_WORD,
        lambda counts: _GRADES_PER_DOUBLING * np.log2(counts),
    )

    def build_lookup(rows: pa.Table) -> key_owners.KeyLookup:
        rows = rows.sort_by("doc_id")
        doc_offsets = run_offsets(rows["doc_id"].to_numpy())
        shingles = (
            hash_shingles(RaggedArray.of_bytes(rows["text"]), shingle_words)
            .joined(doc_offsets)
            .distinct()
        )

        def build_token_sets(frequency_bins: np.ndarray) -> pa.Table:
            sizes = shingles.lengths()
            tokens = shingles.holding(
                frequency_bins.astype(np.uint64) << _HASH_BITS
                | shingles.values >> 64 - _HASH_BITS
            )
            shared_tokens = tokens.where(frequency_bins > 0)
            prefix_lengths = shared_tokens.lengths() - _ceil_multiply(sizes, ratio) + 1
            stored_tokens = shared_tokens.where(
                shared_tokens.per_item(prefix_lengths > 0)
            ).distinct()
            prefixes = stored_tokens.where(
                ragged_arange(stored_tokens.lengths()).values
                < stored_tokens.per_item(prefix_lengths)
            )
            return pa.table(
                {
                    "doc_id": rows["doc_id"].take(doc_offsets[:-1]),
                    "size": sizes,
                    "n_shared": shared_tokens.lengths(),
                    "commonness": shingles.holding(frequency_bins).sums()
                    / np.maximum(sizes, 1),
                    "prefix": prefixes.holding(
                        prefixes.values.view(np.int64)
                    ).to_lists(),
                    "tokens": stored_tokens.to_binary(),
                }
            )

        return key_owners.build_count_lookup(
            shingles.values, counters, build_token_sets
        )

    blocks = key_owners.assign_blocks(
        texts, "doc_id", n_bytes, key_owners.TEXT_BYTES_PER_BLOCK
    )
    return key_owners.run_key_lookups(blocks, build_lookup, counters, _SETS)


def _hub_candidates(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each posting with its token's hub, the document with the highest `commonness`. Output size is linear."""
    posting = F.struct("commonness", "doc_id", "size", "rest")
    hubs = postings.groupBy("token").agg(
        F.max(posting).alias("hub"), F.count("*").alias("holders")
    )
    posting_pairs = join_lookup(
        postings.select("token", posting.alias("own")),
        hubs.where("holders > 1"),
        ["token"],
    )
    return _filter_candidate_pairs(posting_pairs, F.col("own"), F.col("hub"), ratio)


def _candidate_pairs(postings: DataFrame, corpus: _Corpus) -> DataFrame:
    """Return all cross-component pairs that share a prefix token and pass the length and positional filters.

    The larger set probes with its full prefix; the smaller set only needs a shorter prefix indexed.
    To skip pairs within a token's largest component, probes are split in two: those outside that
    component join all indexed sets, and those inside join only the sets outside it. Both joins are
    divided into tiles of bounded size, which spreads frequent tokens across tasks to avoid skew.
    """
    ratio = corpus.ratio
    component = F.col("component")
    is_indexed = F.col("rest") * (
        ratio.numerator + ratio.denominator
    ) >= 2 * ratio.numerator * F.col("size")
    token_stats = (
        postings.groupBy("token", component)
        .agg(F.count("*").alias("probes"), F.count_if(is_indexed).alias("indexed"))
        .groupBy("token")
        .agg(
            F.max(F.struct("probes", "indexed", component)).alias("largest"),
            F.sum("probes").alias("probes"),
            F.sum("indexed").alias("indexed"),
        )
        .where("probes > largest.probes AND indexed > 0")
    )
    postings = corpus.store(join_lookup(postings, corpus.store(token_stats), ["token"]))

    largest = F.col("largest")
    in_largest = component == F.col("largest.component")
    probe_is_inside = F.col("probe_is_inside")
    n_tile_rows = _tile_count(
        F.when(probe_is_inside, largest.probes).otherwise(
            F.col("probes") - largest.probes
        )
    )
    n_tile_cols = _tile_count(
        F.col("indexed") - F.when(probe_is_inside, largest.indexed).otherwise(0)
    )
    posting = F.struct("size", "doc_id", "rest", component)
    join_keys = ["token", "probe_is_inside", "row", "column"]
    probe_side = (
        postings.withColumn("probe_is_inside", in_largest)
        .withColumn("column", _explode_tiles(n_tile_cols))
        .withColumn("row", F.pmod(F.xxhash64("doc_id"), n_tile_rows))
    )
    index_side = (
        postings.where(is_indexed)
        .withColumn(
            "probe_is_inside",
            F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest))),
        )
        .withColumn("row", _explode_tiles(n_tile_rows))
        .withColumn("column", F.pmod(F.xxhash64("doc_id"), n_tile_cols))
    )
    larger = F.col("larger")
    smaller = F.col("smaller")
    posting_pairs = probe_side.select(*join_keys, posting.alias("larger")).join(
        index_side.select(*join_keys, posting.alias("smaller")), join_keys
    )
    posting_pairs = posting_pairs.where(
        (larger > smaller) & (larger.component != smaller.component)
    )
    return _filter_candidate_pairs(posting_pairs, larger, smaller, ratio)


def _tile_count(n_postings: Column) -> Column:
    return F.ceil(n_postings / POSTINGS_PER_TILE)


def _explode_tiles(count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _filter_candidate_pairs(
    posting_pairs: DataFrame, one: Column, other: Column, ratio: Fraction
) -> DataFrame:
    """Apply the length and positional filters, returning `left_id`, `right_id` and a shared `token` once per pair.

    The positional filter assumes each token is the first one the two sets share. This holds for one
    of their shared tokens, and a pair only needs to pass for one token.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    passes_length_filter = (
        F.least(one.size, other.size) * denominator
        >= F.greatest(one.size, other.size) * numerator
    )
    max_overlap = F.least(one.rest, other.rest)
    passes_positional_filter = (
        max_overlap * (numerator + denominator) >= (one.size + other.size) * numerator
    )
    ids = one.doc_id, other.doc_id
    return (
        posting_pairs.where(
            (one.doc_id != other.doc_id)
            & passes_length_filter
            & passes_positional_filter
        )
        .groupBy(F.least(*ids).alias("left_id"), F.greatest(*ids).alias("right_id"))
        .agg(F.max_by("token", max_overlap).alias("token"))
    )


def _verify_pairs(pairs: pa.RecordBatch, ratio: Fraction) -> pa.RecordBatch:
    left_sets, right_sets = (
        RaggedArray.of_bytes(pairs[f"{side}_tokens"], np.uint64)
        for side in ("left", "right")
    )
    total_sizes = pairs["left_size"].to_numpy() + pairs["right_size"].to_numpy()
    min_overlaps = _ceil_multiply(total_sizes, ratio / (1 + ratio))
    tokens = pairs["token"].to_numpy().view(np.uint64)
    overlaps = np.zeros(len(total_sizes), np.int64)
    for i, (left, right) in enumerate(zip(left_sets, right_sets)):
        if overlap_bound(left, right, tokens[i]) >= min_overlaps[i]:
            overlaps[i] = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
    similarity = pa.array(overlaps / (total_sizes - overlaps))
    return (
        pairs.select(["left_id", "right_id"])
        .append_column("similarity", similarity)
        .filter(overlaps >= min_overlaps)
    )


def overlap_bound(left: np.ndarray, right: np.ndarray, token: np.uint64) -> int:
    """Return an upper bound on the overlap of two sorted sets using a few binary searches (the suffix filter).

    Both sets are partitioned at `token` and at evenly spaced pivots from the left set's suffix. The
    overlap within each partition is at most the length of its shorter side.
    """
    suffix_start = left.searchsorted(token)
    pivot_indices = (
        suffix_start
        + np.arange(_SUFFIX_PARTS) * (len(left) - suffix_start) // _SUFFIX_PARTS
    )
    boundaries = np.array(
        [
            [0, *pivot_indices, len(left)],
            [0, *right.searchsorted(left[pivot_indices]), len(right)],
        ]
    )
    return int(np.diff(boundaries).min(axis=0).sum())


def _ceil_multiply(values: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-values * ratio.numerator // ratio.denominator)
