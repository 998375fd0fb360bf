"""Skew-aware joins for row-level results where a single key may account for most rows.

When only totals are needed, the library pre-aggregates by the join key and uses a regular join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.scaling.storage import materialize

# Size estimates are based on compressed files, so allow for underestimation by up to this factor.
_SIZE_ESTIMATE_MARGIN = 4

# A key is hot if its rows exceed this fraction of an average task's input. Any key outside the top
# 1,000 accounts for less than 0.1% of the rows and is left to Spark's adaptive skew handling.
_HOT_KEY_TASK_FRACTION = 0.25
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.01

_MAX_PUSHDOWN_VALUES = 1000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key; `how` must be inner or a left join type.

    The lookup is broadcast if it fits within `spark.sql.autoBroadcastJoinThreshold`. Unless its estimate
    is well below that threshold, it is materialized and measured first, since it is often a small subset
    of a large table. If it is still too large, both sides are shuffled and hot keys are salted.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if (
        0
        <= broadcast_threshold
        < _estimate_size_bytes(lookup_df) * _SIZE_ESTIMATE_MARGIN
    ):
        lookup_df = materialize(lookup_df)
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across tasks.

    Sampling only determines which keys are salted and does not affect the result. The salt is derived
    from the input partition ID, so it also distributes identical rows and is stable across task retries.
    """
    key_hash = F.xxhash64(*join_keys)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_hashes = _find_frequent_values(
        df.select(key_hash.alias("value")), share=_HOT_KEY_TASK_FRACTION / num_salts
    )
    if not hot_key_hashes:
        return df.join(lookup_df, list(join_keys), how)

    is_hot = key_hash.isin(hot_key_hashes)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps rows whose `key` appears in `keys_df`.

    A small key set becomes an IN filter, which lets the scan prune partitions and row groups.
    A large one uses a left semi join.
    """
    non_null_keys = keys_df.select(key).dropna()
    key_values = [
        row[key] for row in non_null_keys.orderBy(key).take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(key_values) > _MAX_PUSHDOWN_VALUES:
        return lambda df: join_lookup(df, non_null_keys, [key], "left_semi").select(
            *df.columns
        )
    predicate = F.col(key).isin(key_values) if key_values else F.lit(False)
    return lambda df: df.where(predicate)


def _find_frequent_values(values_df: DataFrame, share: float) -> list[int]:
    """Return the non-null values whose relative frequency in a sample exceeds `share`."""
    counts = (
        values_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .agg(F.count("*").alias("rows"))
    )
    top_counts = (
        counts.where("rows > 1").orderBy(F.desc("rows")).take(_MAX_HOT_KEYS + 1)
    )
    # The rollup's grand total row sorts first and gives the sample size.
    return [
        row.value
        for row in top_counts
        if row.value is not None and row.rows > share * top_counts[0].rows
    ]


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores reductions from filters and aggregations."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
