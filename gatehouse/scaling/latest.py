"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import alias_columns


def get_latest_rows(
    df: DataFrame, key: str, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `loaded_at`, breaking ties by the highest `run_id`, then `columns`.

    The ordering is total, so the result is deterministic regardless of partitioning. Using an aggregate
    instead of a window means each task shuffles one candidate per key, however often the key repeats.
    `aggregates` are additional aggregations computed over all rows for each key.
    """
    latest = F.max(F.struct("loaded_at", "run_id", *columns)).alias("_latest")
    return (
        df.groupBy(key)
        .agg(latest, *alias_columns(aggregates))
        .select(key, "_latest.*", *aggregates)
    )
