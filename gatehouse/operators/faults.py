"""Fault injection for verifying that the quality gate catches invalid data.

Each fault function corrupts one dataset's rows in every run. The result has all input columns plus an
`injected` flag; if a column is modified, `original_<column>` preserves its previous value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import DATASET_NAMES, FILE_KEY, Dataset
from gatehouse.functions.columns import string_array
from gatehouse.operators.checks import Policy
from gatehouse.operators.gate import validate_landed
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.sampling import mark_sample_by_count, mark_sample_by_fraction
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize
from gatehouse.session import run_in_parallel
from gatehouse.sources.deliveries import (
    LandedFiles,
    to_csv_lines,
    build_header_lines,
    identity_mapper,
)

Fault = Callable[[DataFrame, Dataset, int], DataFrame]

SEED = 42
_FAULTY_ROW_COUNT = 3
_FAULT_RATE_DENOMINATOR = 5

# Mandatory non-id columns, which can be set to null without failing any other check. Every dataset has one.
_BLANKABLE_COLUMNS = ("birthdate", "name", "start_time")


def blank_mandatory(rows: DataFrame, dataset: Dataset, seed: int = SEED) -> DataFrame:
    """Set a mandatory column to null in one fifth of the rows (at least one row)."""
    column = next(name for name in dataset.mandatory if name in _BLANKABLE_COLUMNS)
    return _inject_value(
        mark_sample_by_fraction(rows, _FAULT_RATE_DENOMINATOR, seed),
        column,
        F.lit(None),
        F.col("picked"),
    ).drop("picked")


def malform_ids(rows: DataFrame, dataset: Dataset, seed: int = SEED) -> DataFrame:
    """Replace the ids of three sampled rows with not-a-uuid-0, -1 and -2."""
    malformed_id = F.format_string("not-a-uuid-%d", "pick")
    return _inject_value(
        mark_sample_by_count(rows, _FAULTY_ROW_COUNT, seed),
        dataset.key[0],
        malformed_id,
        F.isnotnull("pick"),
    ).drop("pick")


def reverse_chronology(
    rows: DataFrame, dataset: Dataset, seed: int = SEED
) -> DataFrame:
    """Set the end date of three sampled rows to 1900-01-01. Injects nothing if the dataset has no `ordered_pair`."""
    if not dataset.ordered_pair:
        return rows.withColumn("injected", F.lit(False))
    marked_rows = mark_sample_by_count(rows, _FAULTY_ROW_COUNT, seed)
    return _inject_value(
        marked_rows, dataset.ordered_pair[1], F.lit("1900-01-01"), F.isnotnull("pick")
    ).drop("pick")


def repeat_rows(rows: DataFrame, _: Dataset, seed: int = SEED) -> DataFrame:
    """Duplicate three sampled rows."""
    duplicate_flags = F.when(F.isnull("pick"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return (
        mark_sample_by_count(rows, _FAULTY_ROW_COUNT, seed)
        .withColumn("injected", F.explode(duplicate_flags))
        .drop("pick")
    )


def keep_first(rows: DataFrame, *_: object) -> DataFrame:
    """Keep only the first record of each run. Requires a line_no column."""
    first_records = rows.groupBy("run_id").agg(
        F.min_by(F.struct(*rows.columns), "line_no").alias("row")
    )
    return first_records.select("row.*", F.lit(False).alias("injected"))


ROW_FAULTS: dict[str, Fault] = {
    "missing_required": blank_mandatory,
    "malformed_ids": malform_ids,
    "duplicate_rows": repeat_rows,
    "bad_chronology": reverse_chronology,
}

# Fault injection strategies that can be applied to a single file in a delivery.
STRATEGIES: dict[str, Fault] = {
    "missing_required": blank_mandatory,
    "bad_id_format": malform_ids,
    "duplicate_ids": repeat_rows,
    "bad_chronology": reverse_chronology,
    "truncated": keep_first,
}


def build_faulty_deliveries(
    landed: LandedFiles, dataset: Dataset, strategies: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return a copy of each delivery's lines per `strategy`, with the fault injected into the file for `dataset`.

    The corrupted file gets the declared header. Files that have no records, are unparseable or do not match
    the declared columns pass through unchanged, as do the files of other datasets.
    """
    files = landed.files.where(F.col("dataset").isin(*DATASET_NAMES))
    validation_results = validate_landed(
        landed.narrowed_to(files.where(F.col("dataset") == dataset.name)), Policy.STRICT
    )
    target_files = materialize(
        validation_results.where(
            "row_count > 0 AND array_size(header_faults) = 0"
        ).select(*FILE_KEY)
    )
    records = landed.only(target_files).records(identity_mapper(dataset.columns))
    rows = materialize(records.select("run_id", "line_no", *dataset.columns))

    def apply_strategy(strategy: str) -> DataFrame:
        lines = to_csv_lines(
            STRATEGIES[strategy](rows, dataset, seed), dataset, F.col("line_no")
        )
        return lines.withColumn("strategy", F.lit(strategy))

    shared_lines = landed.verbatim(
        files.join(target_files, FILE_KEY, "left_anti")
    ).unionByName(build_header_lines(target_files))
    corrupted_lines = run_in_parallel(
        rows.sparkSession,
        [partial(apply_strategy, strategy) for strategy in strategies],
    )
    return union_all(
        [
            shared_lines.withColumn("strategy", F.explode(string_array(strategies))),
            *corrupted_lines,
        ]
    )


def truncate_files(landed: LandedFiles) -> LandedFiles:
    """Truncate every file after its first record, adding the original record count as `rows_before`."""
    records = landed.lines.where("line <> ''")
    first_lines = records.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("rows_before")
    )
    return replace(
        landed,
        lines=join_lookup(records, first_lines, ["file_id", "line_no"]).distinct(),
    )


def _inject_value(
    rows: DataFrame, column: str, value: Column, is_sampled: Column
) -> DataFrame:
    original = F.col(column)
    return rows.withColumns(
        {
            column: F.when(is_sampled, value).otherwise(original),
            f"original_{column}": original,
            "injected": is_sampled,
        }
    )
