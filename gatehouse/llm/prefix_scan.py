"""Distributed prefix scan over numbered blocks that avoids a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_PER_GROUP = 1 << 14


def with_exclusive_scan(
    blocks: DataFrame,
    index_col: str,
    within: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_before`: the running sum or maximum of a column over blocks with a smaller `index_col`.

    Values must be non-negative, and the first block gets zero. The scan runs at two levels, within each
    group of blocks and across the group totals, and then combines the results. `blocks` is read twice.
    """

    def build_scan_columns(
        partition_cols: Sequence[str], order_col: str, suffix: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            f"{name}_{suffix}": F.coalesce(agg_fn(name).over(window), F.lit(0))
            for name, agg_fn in agg_fns.items()
        }

    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    group_cols = [*within, "scan_group"]
    grouped = blocks.withColumn(
        "scan_group", F.floor(F.col(index_col) / BLOCKS_PER_GROUP)
    )
    group_prefixes = (
        grouped.groupBy(group_cols)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .withColumns(build_scan_columns(within, "scan_group", "carried"))
        .drop(*agg_fns)
    )
    return (
        grouped.withColumns(build_scan_columns(group_cols, index_col, "before"))
        .join(group_prefixes, group_cols)
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_carried")
                for name in sums
            }
        )
        .withColumns(
            {
                f"{name}_before": F.greatest(f"{name}_before", f"{name}_carried")
                for name in maxima
            }
        )
        .select(*blocks.columns, *(f"{name}_before" for name in agg_fns))
    )
