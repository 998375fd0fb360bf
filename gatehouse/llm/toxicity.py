"""A toxicity classifier: logistic regression trained by FTRL-proximal (McMahan et al., 2013).

A text's features are the set of its hashed unigrams, word stems, bigrams and one-skip bigrams. Per-feature
learning rates let the model learn a rare insult from a few examples while weights for common words
converge, and L1 regularization leaves nearly all weights at exactly zero. Only nonzero weights are stored,
so hashes can keep all 64 bits, which avoids collisions between benign and toxic n-grams.

Training examples are hash-partitioned into shards. Each is trained separately, and Spark averages the weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gatehouse.llm.arrays import GOLDEN_GAMMA, RaggedArray, translate_bytes, mix64
from gatehouse.llm.corpus import (
    select_utf8_texts,
    filter_by_doc_ids,
    select_texts,
    text_or_empty,
)
from gatehouse.llm.tasks import ship_package, map_slices, slice_batches, workspace
from gatehouse.llm.word_hashes import WordSpans
from gatehouse.scaling.storage import materialize

TEXT_BYTES_PER_SHARD = 10 << 20

_TOXIC_FROM = 0.5
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_STEM_BYTES = 5
_PAIR_DISTANCES = (1, 2)
_FILTER_BITS = 20
_RANGE_BITS = 3
_BYTES_HASHED_AT_ONCE = 1 << 20
_PRIOR_DOCUMENTS = 20
_INTERCEPT_VALUE = 2.0
# Small negative logit bias that breaks ties, so a text is not flagged when the model has no evidence.
_BENEFIT_OF_THE_DOUBT = -1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and limits on training set and model size.

    At most `max_examples` labelled documents are sampled by a hash of their ID, up to half that per class.
    At most `max_weights` weights are kept, ranked by magnitude; each adds 16 bytes to the broadcast.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 8
    max_examples: int = 20_000
    max_weights: int = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

        Null labels are ignored, and conflicting labels resolve to toxic. With too few training examples,
        every score is just below 0.5, so nothing is flagged.
        """
        spark = docs.sparkSession
        with workspace(spark):
            examples_df, prior_correction = _sample_training_examples(
                docs, labels, config.max_examples
            )
            n_bytes = examples_df.agg(F.sum(F.octet_length("text") + 1)).first()[0]
            if not n_bytes:
                return cls(np.empty(0, np.uint64), np.empty(0), _BENEFIT_OF_THE_DOUBT)

            def train(shard: pa.Table) -> pa.Table:
                return _train_shard(
                    shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                    config,
                )

            ship_package(spark)
            sharded_df = examples_df.withColumn(
                "shard",
                F.pmod(F.hash("doc_id"), math.ceil(n_bytes / TEXT_BYTES_PER_SHARD)),
            )
            shard_weights_df = materialize(
                sharded_df.groupBy("shard").applyInArrow(
                    train, "feature BIGINT, weight DOUBLE"
                )
            )
            n_shards, intercept = (
                shard_weights_df.where("feature IS NULL")
                .agg(F.count("*"), F.avg("weight"))
                .first()
            )
            avg_weights_df = (
                shard_weights_df.dropna()
                .groupBy("feature")
                .agg(F.round(F.sum("weight") / n_shards, 9).alias("weight"))
            )
            top_weights = (
                avg_weights_df.orderBy(F.abs("weight").desc(), "feature")
                .limit(config.max_weights)
                .toArrow()
            )
        features = top_weights["feature"].to_numpy().view(np.uint64)
        order = np.argsort(features)
        intercept = round(intercept, 9) + prior_correction + _BENEFIT_OF_THE_DOUBT
        return cls(features[order], top_weights["weight"].to_numpy()[order], intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the probability that the full text is toxic) and `predicted` (1 if `score` >= 0.5).

        Text that is null or has no words gets the intercept-only score. Each row is scored independently, including duplicates.
        """
        return self._scored(select_utf8_texts(docs))

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `score` classifies as non-toxic, preserving all columns.

        Rows are scored and filtered map-side, so no text is shuffled regardless of how many are toxic.
        """
        if not _is_arrow_compatible(docs):
            return self._joined_away(docs)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        text = F.col("text")
        # Only null or invalid UTF-8 text needs a sanitized copy, so most texts are sent to Python just once.
        sanitized_text = F.when(
            ~F.is_valid_utf8(text) | text.isNull(), F.make_valid_utf8(text_or_empty())
        )
        text_idx = docs.columns.index("text")
        temp_names = [
            "text" if i == text_idx else f"column_{i}" for i in range(len(docs.columns))
        ]
        input_df = (
            docs.where(F.col("doc_id").isNotNull())
            .select("*", sanitized_text)
            .toDF(*temp_names, "mended")
        )

        def drop_toxic_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = broadcast_model.value.probabilities(
                pc.coalesce(batch["mended"], batch["text"])
            )
            return batch.drop_columns("mended").filter(scores < _TOXIC_FROM)

        return map_slices(
            input_df, drop_toxic_rows, input_df.drop("mended").schema
        ).toDF(*docs.columns)

    def _joined_away(self, docs: DataFrame) -> DataFrame:
        """Drop toxic rows with an anti join when rows must stay in the JVM. A text hash disambiguates duplicate IDs."""
        doc_id = F.col("doc_id")
        text_hash = F.xxhash64(F.make_valid_utf8(text_or_empty()))
        with workspace(docs.sparkSession) as keep:
            scored_df = self._scored(
                select_utf8_texts(docs).withColumn("toxic_hash", F.xxhash64("text"))
            )
            toxic_df = keep(
                scored_df.where("predicted = 1").select(
                    doc_id.alias("toxic_id"), "toxic_hash"
                )
            )
        is_toxic = (doc_id == toxic_df["toxic_id"]) & (
            text_hash == toxic_df["toxic_hash"]
        )
        return docs.where(doc_id.isNotNull()).join(toxic_df, is_toxic, "left_anti")

    def _scored(self, texts_df: DataFrame) -> DataFrame:
        """Replace the `text` column with `score` and `predicted`."""
        broadcast_model = texts_df.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.drop_columns("text").append_column(
                "score", pa.array(broadcast_model.value.probabilities(batch["text"]))
            )

        scored_df = map_slices(
            texts_df,
            score_batch,
            f"{texts_df.drop('text').schema.toNullable().toDDL()}, score DOUBLE",
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= _TOXIC_FROM).cast("int")
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        hashes = hash_features(texts)
        candidates = hashes.where(
            self._may_have_weight[_filter_slot(hashes.values)]
        ).distinct()
        indices = candidates.holding(
            np.searchsorted(self.features, candidates.values)
            % max(len(self.features), 1)
        )
        indices = indices.where(self.features[indices.values] == candidates.values)
        return _sigmoid(
            indices.holding(self.weights[indices.values]).sums() + self.intercept
        )

    @cached_property
    def _may_have_weight(self) -> np.ndarray:
        """Single-hash Bloom filter that rules out most features with no weight before the binary search."""
        bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
        bloom_filter[_filter_slot(self.features)] = True
        return bloom_filter


class FtrlOptimizer:
    """FTRL-proximal optimizer that tracks the adjusted gradient sum and sum of squared gradients per coordinate."""

    def __init__(self, size: int, config: TrainingConfig) -> None:
        self._z = np.zeros(size)
        self._n = np.zeros(size)
        self._training = config

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, config = self._z[indices], self._training
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded_z / (
            (config.beta + np.sqrt(self._n[indices])) / config.alpha + config.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update for a sparse example with `values` at `indices`, which must be unique."""
        weights = self.weights(indices)
        n = self._n[indices]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        self._n[indices] = updated_n = n + gradient * gradient
        self._z[indices] += (
            gradient
            - (np.sqrt(updated_n) - np.sqrt(n)) / self._training.alpha * weights
        )


def hash_features(column: pa.Array) -> RaggedArray:
    """Return each text's feature hashes, including duplicates. Words are lowercased runs of letters and digits."""
    texts = RaggedArray.of_bytes(pc.utf8_lower(column))
    words = WordSpans.of(texts, _is_word_byte(texts.values))
    hashes = words.hashes()
    unigrams = hashes.values
    remaining = hashes.remaining()
    # Fall back to the unigram hash when a bigram would extend past the end of the text.
    bigrams = (
        np.where(
            remaining > gap,
            mix64(unigrams * GOLDEN_GAMMA + np.roll(unigrams, -gap) + gap),
            unigrams,
        )
        for gap in _PAIR_DISTANCES
    )
    features = np.stack(
        (unigrams, mix64(words.first_bytes(_STEM_BYTES)), *bigrams), axis=1
    )
    return RaggedArray(features.ravel(), hashes.offsets * features.shape[1])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: ASCII alphanumerics and all non-ASCII except U+0080-U+00BF and U+2000-U+207F."""
    in_word = translate_bytes(data, _IS_WORD_BYTE).view(bool)
    symbol_starts = np.flatnonzero(data == 0xC2)
    punctuation_starts = np.flatnonzero(data == 0xE2)
    in_word[symbol_starts[:, None] + np.arange(2)] = False
    in_word[
        punctuation_starts[data[punctuation_starts + 1] <= 0x81, None] + np.arange(3)
    ] = False
    return in_word


def _is_arrow_compatible(docs: DataFrame) -> bool:
    """Check that `text` is a plain string column and the schema can be converted to Arrow."""
    try:
        to_arrow_schema(docs.schema, error_on_duplicated_field_names_in_struct=True)
    except PySparkException:
        return False
    return ("text", "string") in docs.dtypes


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return sampled texts with their `toxic` labels, and the log-odds correction for per-class downsampling."""
    is_toxic = F.col("toxic")
    labels_df = labels.select(
        F.col("doc_id").cast("bigint"), is_toxic.cast("boolean")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max(is_toxic).alias("toxic"))
    labels_df = materialize(filter_by_doc_ids(labels_df, select_texts(docs)))

    max_per_class = max_examples // 2
    clean_df, toxic_df = (
        labels_df.where(condition).orderBy(F.xxhash64("doc_id")).limit(max_per_class)
        for condition in (~is_toxic, is_toxic)
    )
    n_clean, n_toxic = labels_df.agg(
        F.count_if(~is_toxic), F.count_if(is_toxic)
    ).first()
    examples_df = materialize(
        select_utf8_texts(docs).join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
    )
    return examples_df, math.log(
        max(n_toxic, max_per_class) / max(n_clean, max_per_class)
    )


def _train_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one shard and return its nonzero weights, plus the intercept as a row with a null `feature`."""
    # Python workers are reused, and memory left in Arrow's pool by earlier tasks is unavailable to NumPy.
    pa.default_memory_pool().release_unused()
    labels = shard["toxic"].to_numpy().astype(int)
    features, examples = _repeated_features(shard)

    # Scale each feature by its smoothed log-count ratio (Wang and Manning, 2012). Words equally common in
    # both classes then barely affect the score, so thousands of them cannot mask one discriminative word.
    counts = np.zeros((2, len(features) + 1))
    for indices, label in zip(examples, labels):
        counts[label, indices] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    clean_log_counts, toxic_log_counts = np.log1p(
        counts / (_PRIOR_DOCUMENTS * class_priors[:, None])
    )
    values = np.append((toxic_log_counts - clean_log_counts)[:-1], _INTERCEPT_VALUE)

    optimizer = FtrlOptimizer(len(values), config)
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_idx in rng.permutation(len(labels)):
            indices = examples[example_idx].astype(np.intp)
            optimizer.learn(indices, values[indices], labels[example_idx])
    weights = optimizer.weights() * values
    nonzero_indices = np.flatnonzero(weights[:-1])
    feature_hashes = pa.array(
        [*features[nonzero_indices].view(np.int64), None], pa.int64()
    )
    return pa.table(
        {
            "feature": feature_hashes,
            "weight": np.append(weights[nonzero_indices], weights[-1]),
        }
    )


def _repeated_features(shard: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return features found in at least two examples, and each example's feature indices followed by the intercept index."""
    batches = [
        hash_features(rows["text"]).distinct()
        for rows in slice_batches(shard.to_batches(), size=_BYTES_HASHED_AT_ONCE)
    ]
    # Sort one hash range at a time to avoid holding a second copy of all hashes in memory.
    repeated_hashes = []
    for prefix in range(1 << _RANGE_BITS):
        hashes = np.sort(
            np.concatenate(
                [
                    batch.values[batch.values >> 64 - _RANGE_BITS == prefix]
                    for batch in batches
                ]
            )
        )
        repeated_hashes.append(pa.array(hashes[1:][hashes[1:] == hashes[:-1]]).unique())
    features = pa.concat_arrays(repeated_hashes)
    examples = []
    intercept_idx = np.int32(len(features))
    for batch in batches:
        indices = pc.index_in(batch.values, features).fill_null(-1).to_numpy()
        examples += [
            np.append(row, intercept_idx)
            for row in batch.holding(indices).where(indices >= 0)
        ]
    return features.to_numpy(), examples


def _filter_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FILTER_BITS).view(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
