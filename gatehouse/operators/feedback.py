"""Validation feedback for the senders of landed CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import FILE_KEY, header_names
from gatehouse.functions.columns import dataset_setting, joined, switch, string_array
from gatehouse.operators.checks import Policy, count_disallowed_values, rule_roles
from gatehouse.operators.gate import FILE_CHECKS, validate_landed, get_row_count_bounds
from gatehouse.scaling.storage import materialize
from gatehouse.sources.deliveries import LandedFiles

# Error message fragment for each row-level check.
_CHECK_ERROR_PHRASES = {
    "mandatory_fields": "missing or blank",
    "id_format": "without a UUID",
    "allowed_values": "with a disallowed value",
    "chronology": "out of order",
}


def malformed_records(landed: LandedFiles) -> DataFrame:
    """Return the malformed records in files with a readable header, with the reason each failed to parse."""
    reason = (
        F.when(F.isnull("record_fields"), "broken_quote")
        .otherwise("too_many_fields")
        .alias("reason")
    )
    malformed_df = landed.records().where("malformed")
    return malformed_df.select(
        *FILE_KEY, "line_no", reason, "header_fields", "record_fields", "line"
    )


def build_check_report(
    landed: LandedFiles, policy: Policy = Policy.STRICT
) -> DataFrame:
    """Return the pass flag, failure count (n_bad) and error message for each landed file and check.

    An unparseable file reports only the parseability check.
    """
    files_df = materialize(validate_landed(landed, policy))
    check = F.col("check_name")
    passed = F.col("passed")
    evaluated_checks = F.when(F.col("parseable"), string_array(FILE_CHECKS)).otherwise(
        F.col("failed_checks")
    )
    return (
        files_df.join(
            _count_distinct_invalid_values(landed, files_df, policy), FILE_KEY, "left"
        )
        .withColumn("check_name", F.explode(evaluated_checks))
        .withColumns(
            {
                "passed": ~F.array_contains("failed_checks", check),
                "broken": F.filter(
                    "rules", lambda rule: (rule.check == check) & (rule.bad_rows > 0)
                ),
            }
        )
        .select(
            *FILE_KEY,
            check,
            passed,
            F.when(passed, 0)
            .otherwise(switch(check, _failure_count_exprs()))
            .alias("n_bad"),
            F.when(
                ~passed,
                F.concat_ws(
                    "; ",
                    switch(check, _file_error_messages()),
                    _record_error_messages(),
                ),
            ).alias("errors"),
        )
    )


def _count_distinct_invalid_values(
    landed: LandedFiles, files_df: DataFrame, policy: Policy
) -> DataFrame:
    """Count distinct disallowed values per file, reparsing only the files that failed allowed_values."""
    failed_files = landed.only(
        files_df.where(F.array_contains("failed_checks", "allowed_values"))
    )
    records_df = failed_files.records(
        lambda dataset: rule_roles(dataset, "allowed_values")
    )
    return (
        count_disallowed_values(records_df, policy)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("bad_values"))
    )


def _failure_count_exprs() -> dict[str, Column | int]:
    bad_rows = F.aggregate(
        "broken.bad_rows", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    has_id = dataset_setting(lambda dataset: dataset.has_id, "BOOLEAN")
    return {
        "parseability": 1,
        "schema": F.array_size("header_faults"),
        "mandatory_fields": bad_rows,
        "id_format": bad_rows,
        "allowed_values": F.col("bad_values"),
        "chronology": bad_rows,
        "duplicates": F.when(has_id, F.col("duplicate_keys")).otherwise(
            F.col("duplicate_rows")
        ),
        "row_count_sanity": 1,
    }


def _file_error_messages() -> dict[str, Column]:
    """Build file-level error messages. They include column names and counts, never data values."""

    def columns_message(label: str, array_col: str) -> Column:
        return F.concat(F.lit(f"{label} column(s): "), joined(array_col, ", "))

    malformed_message = F.format_string("%d malformed record(s)", "malformed_rows")
    key_headers = dataset_setting(
        lambda dataset: ", ".join(header_names(dataset.key)), "STRING"
    )
    return {
        "parseability": F.when(F.col("has_header"), malformed_message).otherwise(
            "0 readable header lines"
        ),
        "schema": F.concat_ws(
            "; ",
            *(
                columns_message(label, label)
                for label in ("lacking", "undeclared", "repeated")
            ),
        ),
        "mandatory_fields": columns_message("lacking", "lacking_mandatory"),
        "id_format": columns_message("lacking", "lacking_key"),
        "duplicates": F.format_string(
            "%s: %d record(s) share %d key(s)",
            key_headers,
            "duplicate_rows",
            "duplicate_keys",
        ),
        "row_count_sanity": F.format_string(
            "%d record(s), expected %d to %d", "row_count", *get_row_count_bounds()
        ),
    }


def _record_error_messages() -> Column:
    """Build one error message for each violated rule of the check."""

    def format_message(rule: Column) -> Column:
        headers = F.array_join(rule.headers, ", ")
        error_phrase = switch(rule.check, _CHECK_ERROR_PHRASES)
        return F.format_string(
            "%s: %d record(s) %s", headers, rule.bad_rows, error_phrase
        )

    return F.transform("broken", format_message)
