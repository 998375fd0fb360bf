"""Find the individual rows that fail a check, so the source file can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import Dataset
from gatehouse.functions.columns import any_of, matching_names_csv
from gatehouse.operators.checks import (
    ROW_CHECKS,
    Policy,
    breaks,
    is_absent,
    row_rules,
    rule_roles,
)
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import filter_without_pushdown


def duplicate_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return all rows whose key is duplicated within a run, with the row count per key (group_size)."""
    return _with_key_count(df, dataset, "inner")


def find_failing_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return all rows that fail a check under the strict policy, with comma-separated failed_checks."""
    failure_conditions = {
        check: any_of(breaks(rule, Policy.STRICT) for rule in row_rules(dataset, check))
        for check in ROW_CHECKS
    }
    failure_conditions["duplicates"] = F.isnotnull("group_size")
    role_cols = {role: F.col(column) for role, column in rule_roles(dataset).items()}
    checked_df = (
        _with_key_count(df, dataset, "left")
        .withColumns({"dataset": F.lit(dataset.name), **role_cols})
        .select(
            *df.columns, matching_names_csv(failure_conditions).alias("failed_checks")
        )
    )
    return filter_without_pushdown(checked_df, F.col("failed_checks") != "")


def _with_key_count(df: DataFrame, dataset: Dataset, how: str) -> DataFrame:
    """Count duplicate keys and join the counts back; a window would send all rows of a hot key to one task."""
    key_cols = {
        f"_{name}": F.when(is_absent(name, Policy.STRICT), "").otherwise(F.col(name))
        for name in dataset.key
    }
    keyed_df = df.withColumns(key_cols)
    duplicate_keys_df = (
        keyed_df.groupBy("run_id", *key_cols)
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return join_lookup(keyed_df, duplicate_keys_df, ["run_id", *key_cols], how).drop(
        *key_cols
    )
