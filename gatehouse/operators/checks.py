"""Record-level data quality checks.

Datasets declare the same kinds of rules on different columns. Those columns are therefore aliased to
generic role names, such as "first mandatory column", and validated together in one DataFrame. A batch
of any number of files needs one pass over the checked columns and one shuffle of the keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import DATASETS, FILE_KEY, Dataset, header_names
from gatehouse.functions.columns import alias_columns, dataset_setting, sums
from gatehouse.functions.text import is_blank, is_missing, is_uuid
from gatehouse.functions.times import ends_before_start

ROW_CHECKS = ("mandatory_fields", "id_format", "allowed_values", "chronology")

_RULE_TYPE = (
    "STRUCT<check STRING, columns ARRAY<STRING>, headers ARRAY<STRING>, counter INT>"
)


class Policy(Enum):
    """Controls how the declared rules are evaluated.

    STRICT rejects missing ids and compares times as instants. EXPECTATION treats blank strings as
    missing, lets missing keys pass the id and duplicate checks, and compares times as strings.
    """

    STRICT = "strict"
    EXPECTATION = "expectation"


@dataclass(frozen=True)
class RowRule:
    """One of the `ROW_CHECKS` applied to specific columns of a dataset.

    `place` is the rule's index among the dataset's rules for that check. Rules from different datasets
    with the same `check` and `place` are evaluated together, so they compare equal.
    """

    check: str
    place: int
    columns: tuple[str, ...] = field(compare=False)

    @property
    def name(self) -> str:
        return f"{self.check}_{self.place}"

    @property
    def roles(self) -> dict[str, str]:
        """A mapping from each role name that the rule reads to the dataset's source column."""
        return {
            f"{self.name}_value_{index}": column
            for index, column in enumerate(self.columns)
        }


def row_rules(dataset: Dataset, *checks: str) -> list[RowRule]:
    """Return the rules that a dataset declares, optionally limited to the given checks."""
    columns_by_check = {
        "mandatory_fields": [(column,) for column in dataset.mandatory],
        "id_format": [dataset.key] if dataset.has_id else [],
        "allowed_values": [(column,) for column in dataset.allowed],
        "chronology": [dataset.ordered_pair] if dataset.ordered_pair else [],
    }
    return [
        RowRule(check, *args)
        for check in checks or ROW_CHECKS
        for args in enumerate(columns_by_check[check])
    ]


def rule_roles(dataset: Dataset, *checks: str) -> dict[str, str]:
    """Return the dataset's role-to-column mapping for `violation_conditions`."""
    return {
        role: column
        for rule in row_rules(dataset, *checks)
        for role, column in rule.roles.items()
    }


def key_roles(dataset: Dataset) -> dict[str, str]:
    """Return the dataset's role-to-column mapping for `count_duplicates`."""
    return {f"key_{index}": column for index, column in enumerate(dataset.key)}


def violation_conditions(policy: Policy, *checks: str) -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates the rule."""
    return {
        rule.name: breaks(rule, policy)
        for dataset in DATASETS
        for rule in row_rules(dataset, *checks)
    }


# Cache these large expressions, since every column operation is a JVM call.
@cache
def breaks(rule: RowRule, policy: Policy) -> Column:
    """Return whether a record violates the rule. The result is undefined for datasets that do not declare it."""
    role, *other_roles = rule.roles
    value = F.col(role)
    is_strict = policy is Policy.STRICT
    if rule.check == "mandatory_fields":
        return is_absent(role, Policy.EXPECTATION)
    if rule.check == "id_format":
        return (
            ~is_uuid(value) if is_strict else ~is_uuid(value) & ~is_absent(role, policy)
        )
    if rule.check == "allowed_values":
        allowed = F.get(
            dataset_setting(
                lambda dataset: list(dataset.allowed.values()), "ARRAY<ARRAY<STRING>>"
            ),
            rule.place,
        )
        return ~F.array_contains(allowed, value) & ~is_absent(role, policy)
    (end_role,) = other_roles
    if is_strict:
        return ends_before_start(value, F.col(end_role))
    return (
        (F.col(end_role) < value)
        & ~is_absent(role, policy)
        & ~is_absent(end_role, policy)
    )


@cache
def is_absent(column: str, policy: Policy) -> Column:
    """Return whether the column's value counts as missing under the policy."""
    if policy is Policy.STRICT:
        return is_missing(F.col(column))
    return is_absent(column, Policy.STRICT) | is_blank(F.col(column))


def count_records(records: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each file's row_count and the number of records that match each named condition."""
    return records.groupBy(*FILE_KEY).agg(*_count_aggregates(conditions))


def count_duplicates(
    records: DataFrame, policy: Policy, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute the `count_records` metrics plus duplicate_rows and duplicate_keys in a single pass.

    Records are partially aggregated by key before the shuffle, so a hot key shuffles only one row per task.
    Missing ids can add to duplicate_rows but not duplicate_keys; a composite key counts even with missing parts.
    """
    key_columns = [name for name in records.columns if name.startswith("key_")]
    normalised_key = {
        name: F.when(~is_absent(name, policy), F.col(name)) for name in key_columns
    }
    row_count = F.col("row_count")
    has_key = F.isnotnull(F.coalesce(*key_columns))
    is_duplicate = (
        row_count > 1 if policy is Policy.STRICT else (row_count > 1) & has_key
    )
    is_composite = dataset_setting(lambda dataset: not dataset.has_id, "BOOLEAN")
    return (
        records.groupBy(*FILE_KEY, *alias_columns(normalised_key))
        .agg(*_count_aggregates(conditions))
        .groupBy(*FILE_KEY)
        .agg(
            *sums(["row_count", *conditions]),
            F.sum(F.when(is_duplicate, row_count).otherwise(0)).alias("duplicate_rows"),
            F.count(F.when(is_duplicate & (has_key | is_composite), True)).alias(
                "duplicate_keys"
            ),
        )
    )


def count_duplicates_by_policy(records: DataFrame) -> DataFrame:
    """Compute strict_duplicate_rows and expectation_duplicate_rows per file in a single scan.

    The policies produce different keys only when a key part is blank. Such a record is exploded into one
    row per policy; any other record stays a single row that counts for both.
    """
    key_columns = [name for name in records.columns if name.startswith("key_")]
    key = F.col("key")
    strict_key, expectation_key = (
        F.array(
            *(F.when(~is_absent(name, policy), F.col(name)) for name in key_columns)
        )
        for policy in Policy
    )
    conditions = {
        "strict": key == strict_key,
        "expectation": (key == expectation_key) & F.exists(key, F.isnotnull),
    }
    duplicate_counts = {
        f"{name}_duplicate_rows": F.sum(
            F.when(F.col(name) > 1, F.col(name)).otherwise(0)
        )
        for name in conditions
    }
    return (
        records.withColumn(
            "key", F.explode(F.array_distinct(F.array(strict_key, expectation_key)))
        )
        .groupBy(*FILE_KEY, key)
        .agg(*_count_aggregates(conditions))
        .groupBy(*FILE_KEY)
        .agg(*alias_columns(duplicate_counts))
    )


def with_rule_results(counts: DataFrame, *checks: str) -> DataFrame:
    """Replace each file's `violation_conditions` counts with a `rules` array column.

    The array has a struct with check, columns, headers and bad_rows for each rule that the file's dataset declares.
    """
    count_columns = sorted(
        {rule.name for dataset in DATASETS for rule in row_rules(dataset, *checks)}
    )

    def describe_rule(rule: RowRule) -> dict:
        column_metadata = {
            "columns": rule.columns,
            "headers": header_names(rule.columns),
        }
        return {
            "check": rule.check,
            **column_metadata,
            "counter": count_columns.index(rule.name),
        }

    rules = dataset_setting(
        lambda dataset: [*map(describe_rule, row_rules(dataset, *checks))],
        f"ARRAY<{_RULE_TYPE}>",
    )
    results = F.transform(
        rules,
        lambda rule: rule.withField(
            "bad_rows", F.get(F.array(*count_columns), rule.counter)
        ),
    )
    return counts.select(
        *(name for name in counts.columns if name not in count_columns),
        results.alias("rules"),
    )


def count_disallowed_values(records: DataFrame, policy: Policy) -> DataFrame:
    """Count the records with a disallowed value (bad_rows) per file, column_name and bad_value."""
    rules = dict.fromkeys(
        rule for dataset in DATASETS for rule in row_rules(dataset, "allowed_values")
    )
    bad_values = F.array(
        *(F.when(breaks(rule, policy), F.col(*rule.roles)) for rule in rules)
    )
    column_name = F.get(dataset_setting(lambda dataset: list(dataset.allowed)), "place")
    return (
        records.select(*FILE_KEY, F.posexplode(bad_values).alias("place", "bad_value"))
        .where("bad_value IS NOT NULL")
        .groupBy(*FILE_KEY, column_name.alias("column_name"), "bad_value")
        .agg(F.count("*").alias("bad_rows"))
    )


def _count_aggregates(conditions: Mapping[str, Column]) -> list[Column]:
    # Unlike count_if, count(when(...)) references the condition once, so an expensive one is not re-evaluated.
    counts = {
        name: F.count(F.when(condition, True)) for name, condition in conditions.items()
    }
    return alias_columns({"row_count": F.count("*"), **counts})
