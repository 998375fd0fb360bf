"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then fits a scaling factor for each cell by rescaling to
each dimension's targets in turn until convergence. Sampling is without replacement, so the factor is
capped at one and other cells compensate for saturated ones. The capped factor is the sampling
probability of each document in the cell.

Uses only built-in Spark functions and never shuffles the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.corpus import split_words
from gatehouse.llm.tasks import workspace
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize

# Up to this many cells, raking uses window functions in a single task. Above it, it uses equivalent aggregations and joins.
CELLS_PER_TASK = 100_000

_SWEEPS_PER_CHECK = 5
_DRAW_BITS = 53
_MIN_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class TemperedTargets:
    """Temperature-scaled targets: each observed share is raised to `exponent`, with its boost capped near `max_boost`."""

    exponent: float = 0.5
    max_boost: float = 1.5


class Mixture(NamedTuple):
    """Per-document sampling decisions, with expected and target token counts for comparison.

    `documents`: doc_id, the dimensions, n_tokens, probability, selected.
    `marginals`: dimension, value, available_tokens, target_tokens, expected_tokens.
    `sample` filters the corpus to the selected rows, preserving all columns, without shuffling them.
    """

    documents: DataFrame
    marginals: DataFrame
    sample: Callable[[DataFrame], DataFrame]


def lexical_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Derive a pseudo-topic for unlabelled text by bucketing the MinHash of its longer words.

    Texts with more shared vocabulary are more likely to get the same topic. Returns null if no word is long enough.
    """
    hashes = F.transform(
        split_words(text),
        lambda word: F.when(
            F.octet_length(word) >= _MIN_TOPIC_WORD_BYTES, F.xxhash64(word)
        ),
    )
    return F.concat(
        F.lit("topic"), F.pmod(F.array_min(hashes), num_topics).cast("string")
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float] | TemperedTargets],
    keep_share: float = 0.5,
    n_tokens: Column | None = None,
    derived: Mapping[str, Column] | None = None,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> Mixture:
    """Sample about `keep_share` of all tokens, matching the distribution given for each column in `targets`.

    A column's targets are either `TemperedTargets` or a mapping of value to weight. Weights are normalized
    over the values present in the data, and values without a weight are not sampled. If the targets cannot
    all be met without repeating documents, `marginals` reports the shortfall. `n_tokens` defaults to the
    word count of the full text, and `derived` supplies expressions for dimensions that are not columns.

    Null dimension values are treated as empty strings. Null or empty texts have zero weight and get their
    cell's probability. Selection is based on a hash of the seed and the id, so the sample is independent of
    partitioning. Duplicate rows each count towards the totals and are selected or dropped together.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "mixing needs at least one dimension, and a keep_share above 0 and at most 1"
        )
    doc_id = F.col("doc_id").cast("bigint")
    dimensions = [f"dimension_{i}" for i in range(len(targets))]
    values = [
        F.coalesce((derived or {}).get(name, F.col(name)).cast("string"), F.lit(""))
        for name in targets
    ]
    tokens = F.greatest(
        (F.size(split_words("text")) if n_tokens is None else n_tokens).cast("bigint"),
        F.lit(0),
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    is_selected = uniform_draw < F.col("probability")

    with workspace(docs.sparkSession) as retain:
        profiles = docs.where(doc_id.isNotNull()).select(doc_id, *values, tokens)
        profiles = materialize(profiles.toDF("doc_id", *dimensions, "tokens"))
        cells = materialize(
            profiles.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens"))
        )
        n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        for dimension, target in zip(dimensions, targets.values()):
            target_counts = materialize(
                _target_token_counts(
                    cells, dimension, target, keep_share * (total_tokens or 0)
                )
            )
            cells = join_lookup(cells, target_counts, [dimension])
        cells = retain(
            _rake(
                cells,
                dimensions,
                n_cells <= CELLS_PER_TASK,
                keep_share,
                tolerance,
                max_sweeps,
            )
        )
        probabilities = cells.select(*dimensions, "probability")

        documents = join_lookup(profiles, probabilities, dimensions)
        documents = documents.select(
            "doc_id", *dimensions, "tokens", "probability", is_selected
        )
        documents = retain(
            documents.toDF("doc_id", *targets, "n_tokens", "probability", "selected")
        )

    def sample(df: DataFrame) -> DataFrame:
        keyed_df = df.where(doc_id.isNotNull()).select(F.struct("*"), doc_id, *values)
        keyed_df = keyed_df.toDF("row", "doc_id", *dimensions)
        return (
            join_lookup(keyed_df, probabilities, dimensions)
            .where(is_selected)
            .select("row.*")
        )

    return Mixture(
        documents,
        union_all(_marginal(cells, *names) for names in zip(dimensions, targets)),
        sample,
    )


def _target_token_counts(
    cells: DataFrame,
    dimension: str,
    target: Mapping[str, float] | TemperedTargets,
    budget: float,
) -> DataFrame:
    """Compute the target token count for each value of a dimension."""
    tokens = F.col("tokens")
    totals = materialize(cells.groupBy(dimension).agg(F.sum(tokens).alias("tokens")))

    def normalize(weight: Column) -> Column:
        return weight / (totals.agg(F.sum(weight)).first()[0] or 1)

    if isinstance(target, TemperedTargets):
        tempered_share = normalize(F.when(tokens > 0, F.pow(tokens, target.exponent)))
        weight = F.least(tempered_share, target.max_boost * normalize(tokens))
    else:
        entries = (
            F.lit(item)
            for value, weight in target.items()
            for item in (str(value), float(weight))
        )
        weight = F.when(tokens > 0, F.create_map(*entries)[F.col(dimension)])
    return totals.select(
        dimension,
        (budget * normalize(F.greatest(weight, F.lit(0.0)))).alias(f"goal_{dimension}"),
    )


def _rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    single_task: bool,
    start: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Add `probability` by iterative proportional fitting, until it converges within `tolerance` or hits `max_sweeps`."""
    factor = F.col("factor")
    probability = F.least(factor, F.lit(1.0))
    expected_tokens = F.sum(F.col("tokens") * probability)

    def fit_dimension(df: DataFrame, dimension: str) -> DataFrame:
        if single_task:
            df = df.coalesce(1).withColumn(
                "expected", expected_tokens.over(Window.partitionBy(dimension))
            )
        else:
            df = materialize(df)
            df = join_lookup(
                df,
                df.groupBy(dimension).agg(expected_tokens.alias("expected")),
                [dimension],
            )
        scale = F.coalesce(F.try_divide(f"goal_{dimension}", "expected"), F.lit(1.0))
        return df.withColumn("factor", factor * scale).drop("expected")

    cells = cells.withColumn("factor", F.lit(float(start)))
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = cells.withColumn("before", probability)
        for dimension in [*dimensions] * min(
            _SWEEPS_PER_CHECK, max_sweeps - completed_sweeps
        ):
            cells = fit_dimension(cells, dimension)
        cells = materialize(cells)
        if cells.where(F.abs(probability - F.col("before")) > tolerance).isEmpty():
            break
    return cells.withColumn("probability", probability)


def _marginal(cells: DataFrame, dimension: str, name: str) -> DataFrame:
    return cells.groupBy(
        F.lit(name).alias("dimension"), F.col(dimension).alias("value")
    ).agg(
        F.sum("tokens").alias("available_tokens"),
        F.max(f"goal_{dimension}").alias("target_tokens"),
        F.sum(F.col("tokens") * F.col("probability")).alias("expected_tokens"),
    )
