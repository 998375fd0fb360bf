"""Ranking by a count column without sorting all rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.scaling.joins import join_lookup


def with_ranks(
    df: DataFrame, count_col: str, **rank_partitions: Sequence[str]
) -> DataFrame:
    """Add one rank column per keyword argument, equivalent to `rank()` ordered by `count_col` descending.

    Each keyword maps an output column to its partition columns; an empty sequence ranks all rows.
    The running total is computed over distinct counts only. Counts that sum to n have fewer than
    sqrt(2n) distinct values, about a million for a trillion appointments. `df` is scanned once per
    rank column, plus once for the output rows.
    """
    ranked_df = df
    for rank_col, partition_cols in rank_partitions.items():
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(count_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ranks = (
            df.groupBy(*partition_cols, count_col)
            .agg(F.count("*").alias("_tied"))
            .select(
                *partition_cols,
                count_col,
                (F.coalesce(F.sum("_tied").over(preceding_window), F.lit(0)) + 1).alias(
                    rank_col
                ),
            )
        )
        # A struct join key makes the comparison of partition values null-safe.
        join_key = F.struct(*partition_cols, count_col).alias("_place")
        ranked_df = join_lookup(
            ranked_df.select("*", join_key),
            ranks.select(join_key, rank_col),
            ["_place"],
        ).drop("_place")
    return ranked_df
