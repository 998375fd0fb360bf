"""Helpers for composing column expressions and exposing dataset definitions as columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.datasets import DATASETS, Dataset


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sums(names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def struct_of(**fields: Any) -> Column:
    """Build a struct from columns and literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def switch(key: Column, cases: Mapping[str, Any]) -> Column:
    """Build a CASE expression that maps `key` to its value in `cases`, or null if none matches."""
    (name, value), *remaining_cases = cases.items()
    case_expr = F.when(key == name, value)
    for name, value in remaining_cases:
        case_expr = case_expr.when(key == name, value)
    return case_expr


def typed_literal(value: Any, ddl: str) -> Column:
    """Convert nested lists and dictionaries to a literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def string_array(values: Iterable[str]) -> Column:
    return typed_literal(list(values), "ARRAY<STRING>")


def dataset_setting(
    get_setting: Callable[[Dataset], Any], ddl: str = "ARRAY<STRING>"
) -> Column:
    """Look up a dataset setting by each row's `dataset` column."""
    settings = typed_literal(
        {dataset.name: get_setting(dataset) for dataset in DATASETS},
        f"MAP<STRING, {ddl}>",
    )
    return settings[F.col("dataset")]


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(F.array(*_conditional_names(conditions)))


def matching_names_csv(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(",", *_conditional_names(conditions))


def joined(array_col: Column | str, separator: str = ",") -> Column:
    """Join the non-null elements of an array into a string, or return null if there are none."""
    return F.when(
        F.array_size(F.array_compact(array_col)) > 0, F.array_join(array_col, separator)
    )


def _conditional_names(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]
