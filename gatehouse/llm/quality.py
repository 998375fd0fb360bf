"""Text quality scoring using count-based heuristics and similarity to a trusted set (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets, and two multinomials are fitted over the buckets: one to
the trusted documents and one to the full raw corpus. A text's score is the mean log-likelihood
ratio of its n-grams. Text similar to the trusted set scores around zero or higher, and each n-gram
that is more common outside that set lowers the score.

Uses only built-in Spark functions. Only bucket counts are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.corpus import WHITESPACE_CLASS, select_texts, split_words

_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log ratios of n-gram probability in the trusted set to that in the full corpus."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        num_buckets: int = 1 << 14,
        smoothing: float = 8.0,
        max_trusted: int = 200_000,
    ) -> LikelihoodRatios:
        """Fit the ratios in one pass, counting n-grams in all `docs` and in those whose `doc_id` is in `trusted`.

        Trusted ids are downsampled by hash to at most `max_trusted`. `smoothing` is added to both a bucket's
        trusted count and the count expected from the raw corpus, which shrinks the log ratios of
        sparse buckets towards zero. If there is no trusted text, all log ratios are zero.
        """
        trusted_ids = trusted.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        trusted_ids = (
            trusted_ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_trusted)
            .withColumn("is_trusted", F.lit(True))
        )
        ngrams = _let(
            _hash_words(split_words("text")),
            lambda hashes: _ngram_buckets(hashes, num_buckets),
        )
        counts = (
            select_texts(docs)
            .join(F.broadcast(trusted_ids), "doc_id", "left")
            .select("is_trusted", F.explode(ngrams).alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
        )
        global_window = Window.partitionBy()
        expected_count = F.col("raw") * (
            F.sum("target").over(global_window) / F.sum("raw").over(global_window)
        )
        log_ratio = F.log((F.col("target") + smoothing) / (expected_count + smoothing))
        ratios_by_bucket = dict(
            counts.select("bucket", F.round(log_ratio, 6)).collect()
        )
        return cls(
            tuple(ratios_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets))
        )

    def score(self, word_hashes: Column) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams, or zero if it has none."""
        # A string literal is constant-folded into one array, whereas a list would create an expression per bucket.
        lookup_table = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "ARRAY<DOUBLE>"
        )
        ngrams = _ngram_buckets(word_hashes, len(self.log_ratios))
        total = F.aggregate(
            ngrams, F.lit(0.0), lambda acc, bucket: acc + lookup_table[bucket]
        )
        return total / F.greatest(2 * F.size(word_hashes) - 1, F.lit(1))


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatios,
    min_score: float = -0.1,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics over each document's full text and flag passing documents as `kept`.

    `n_words` and `word_chars` count the words and their characters, `n_symbols` the characters in
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the
    words covered by a trigram that occurs more than once. Texts that are too short or too repetitive are
    flagged `base_failed`. The rest are kept if their `score` is at least `min_score`.

    Null or empty texts get zero for every metric and fail. Rows are scored independently, including duplicates.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    n_words = F.col("n_words")
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOLS)),
        "n_dup_lines": _let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words, hashes),
    }
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * n_words
    )
    return (
        select_texts(docs)
        .withColumn("words", split_words("text"))
        .withColumn("hashes", _hash_words(words))
        .withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
            | {"score": model.score(hashes)}
        )
        .select(
            "doc_id",
            *counts,
            base_failed.alias("base_failed"),
            (~base_failed & (F.col("score") >= min_score)).alias("kept"),
            "score",
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _ngram_buckets(hashes: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""
    next_hashes = F.slice(hashes, 2, F.size(hashes))
    return F.concat(
        F.transform(hashes, lambda word_hash: F.pmod(word_hash, num_buckets)),
        F.transform(
            next_hashes,
            lambda next_hash, i: F.pmod(F.xxhash64(hashes[i], next_hash), num_buckets),
        ),
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time by sorting.

    N-grams are first sorted as packed integers, with the hash in the high bits and the position in the low bits.
    The few candidates with duplicate hashes are then sorted by their words to rule out hash collisions.
    """

    def unpack_position(packed: Column) -> Column:
        return packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

    def pack_ngram(last_hash: Column, i: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(hashes[i + offset] for offset in range(_WINDOW_WORDS - 1)), last_hash
        )
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(i)

    def unpack_ngram(packed: Column) -> Column:
        ngram_text = F.concat_ws(
            " ",
            *(
                words[unpack_position(packed) + offset]
                for offset in range(_WINDOW_WORDS)
            ),
        )
        return F.struct(
            ngram_text.alias("window"), unpack_position(packed).alias("first")
        )

    packed_ngrams = F.transform(
        F.slice(hashes, _WINDOW_WORDS, F.size(hashes)), pack_ngram
    )
    candidates = _items_with_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.window
    )
    positions = F.flatten(
        F.transform(
            repeated,
            lambda ngram: F.sequence(ngram.first, ngram.first + _WINDOW_WORDS - 1),
        )
    )
    return F.size(F.array_distinct(positions))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be the leading part of the items' sort order."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return _let(F.sort_array(items), select_duplicates)
