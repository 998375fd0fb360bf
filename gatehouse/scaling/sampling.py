"""Seeded, exact-size sampling per run, independent of row order and partitioning.

Each row gets a sampling key (`_draw`): a hash of the seed, the row's values and its index among
duplicate rows. The sample consists of the rows with the smallest keys in each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.scaling.joins import join_lookup, build_key_filter
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize

_COPIES_PER_BLOCK = 10_000
_BUCKET_BITS = 16


def mark_sample_by_count(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Add `pick`: a zero-based index on up to `sample_size` rows per run, null on all other rows.

    Sampling operates on row fingerprints, and Spark applies the rank limit before the shuffle. Full
    rows are shuffled only if they are sampled and have duplicates, to distinguish between the copies.
    """
    fingerprinted_df = _with_fingerprints(df, seed)
    join_keys = ["run_id", "_fingerprint"]
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("_draw"))
    sample_df = materialize(
        _with_sampling_keys(fingerprinted_df.select(join_keys))
        .withColumn("_place", rank)
        .where(F.col("_place") <= sample_size)
    )
    unambiguous_df = join_lookup(fingerprinted_df, sample_df, join_keys, "left").where(
        "_copies IS NULL OR _copies = 1"
    )

    duplicate_keys_df = sample_df.where("_copies > 1")
    duplicates_df = _with_sampling_keys(
        join_lookup(
            build_key_filter(duplicate_keys_df, "run_id")(fingerprinted_df),
            duplicate_keys_df,
            join_keys,
            "left_semi",
        )
    )
    ranked_df = union_all(
        [
            unambiguous_df,
            join_lookup(
                duplicates_df, sample_df, [*join_keys, "_copies", "_draw"], "left"
            ),
        ]
    )
    return ranked_df.selectExpr(*df.columns, "_place - 1 AS pick")


def mark_sample_by_fraction(df: DataFrame, denominator: int, seed: int) -> DataFrame:
    """Add `picked`, true for max(floor(n / `denominator`), 1) rows in each run of n rows.

    To avoid sorting a whole run, a histogram of its sampling keys identifies which of 65,536 buckets
    contains the cutoff key, and only that bucket is ranked.
    """
    keyed_df = materialize(_with_sampling_keys(_with_fingerprints(df, seed)))
    bucketed_df = keyed_df.select(
        "run_id", "_draw", F.shiftright("_draw", 64 - _BUCKET_BITS).alias("bucket")
    )
    run_window = Window.partitionBy("run_id")
    sample_size = F.greatest(
        F.floor(F.sum("count").over(run_window) / denominator), F.lit(1)
    )
    preceding_count = F.sum("count").over(run_window.orderBy("bucket")) - F.col("count")
    boundary_buckets_df = (
        bucketed_df.groupBy("run_id", "bucket")
        .count()
        .withColumn("still_needed", sample_size - preceding_count)
        .where("still_needed BETWEEN 1 AND count")
    )
    cutoffs_df = (
        join_lookup(bucketed_df, boundary_buckets_df, ["run_id", "bucket"])
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("run_id", "bucket").orderBy("_draw")
            ),
        )
        .where("place = still_needed")
        .selectExpr("run_id", "_draw AS _cutoff")
    )
    return join_lookup(keyed_df, cutoffs_df, ["run_id"]).selectExpr(
        *df.columns, "_draw <= _cutoff AS picked"
    )


def _with_fingerprints(df: DataFrame, seed: int) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return df.withColumn(
        "_fingerprint", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    )


def _with_sampling_keys(fingerprinted_df: DataFrame) -> DataFrame:
    """Group duplicate rows, then explode them with one sampling key per copy, splitting large groups across tasks."""
    copy_count = F.col("count")
    first_copy = F.col("first_copy")
    block_size = F.lit(_COPIES_PER_BLOCK)
    zero = F.lit(0).cast("bigint")
    groups_df = fingerprinted_df.groupBy(
        F.struct(*fingerprinted_df.columns).alias("row")
    ).count()
    small_groups_df = groups_df.where(copy_count <= block_size).withColumn(
        "first_copy", zero
    )
    large_groups_df = (
        groups_df.where(copy_count > block_size)
        .withColumn(
            "first_copy", F.explode(F.sequence(zero, copy_count - 1, block_size))
        )
        .repartition(
            fingerprinted_df.sparkSession.sparkContext.defaultParallelism, first_copy
        )
    )
    return (
        small_groups_df.unionByName(large_groups_df)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + block_size, copy_count) - 1)
            ),
        )
        .selectExpr(
            "row.*", "count AS _copies", "xxhash64(row._fingerprint, copy) AS _draw"
        )
    )
