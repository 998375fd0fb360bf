"""The quality gate: validate each file and mark it VALID, REJECTED or SKIPPED.

A single invalid record rejects the whole file. A file that passes its checks is skipped if an upstream
dataset is rejected in the same run, because its rows would reference parents that were never loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.datasets import DATASET_NAMES, FILE_KEY, Dataset, header_names
from gatehouse.functions.columns import (
    dataset_setting,
    matching_names,
    struct_of,
    string_array,
)
from gatehouse.operators.checks import (
    ROW_CHECKS,
    Policy,
    count_records,
    count_duplicates,
    count_duplicates_by_policy,
    key_roles,
    violation_conditions,
    rule_roles,
    with_rule_results,
)
from gatehouse.scaling.shaping import union_all
from gatehouse.sources.deliveries import DeliveredTables, Deliveries, LandedFiles

# All checks, in the order in which failures are reported. The first two apply to CSV files only.
FILE_CHECKS = ("parseability", "schema", *ROW_CHECKS, "duplicates", "row_count_sanity")


def judge(deliveries: Deliveries, policy: Policy = Policy.STRICT) -> DataFrame:
    """Validate the deliveries and return one verdict per run and declared dataset.

    Columns: run_id, dataset, status, row_count, failed_checks (array), blocked_by (array of the
    rejected upstream datasets) and quarantine_path (where a rejected file is stored).
    A missing CSV file fails with file_missing; a table with no rows for a run is treated as an empty file.
    """
    if isinstance(deliveries, LandedFiles):
        files_df = union_all([validate_landed(deliveries, policy), deliveries.runs()])
        return _resolve_statuses(files_df, when_absent=string_array(["file_missing"]))
    empty_file_failures = matching_names({"row_count_sanity": ~in_bounds(F.lit(0))})
    return _resolve_statuses(
        validate_delivered(deliveries, policy), when_absent=empty_file_failures
    )


def find_release_runs(verdicts_df: DataFrame) -> DataFrame:
    """Return the SKIPPED verdicts with released_by, the first later run with no upstream rejections.

    Each window partition holds one row per run, regardless of file size.
    """
    later_runs_window = (
        Window.partitionBy("dataset")
        .orderBy(F.desc("run_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unblocked_run = F.when(F.array_size("blocked_by") == 0, F.col("run_id"))
    return verdicts_df.withColumn(
        "released_by", F.min(unblocked_run).over(later_runs_window)
    ).where("status = 'SKIPPED'")


def validate_delivered(delivered: DeliveredTables, policy: Policy) -> DataFrame:
    """Return row_count, rules, duplicate_rows, duplicate_keys and failed_checks for each non-empty file.

    The tables are columnar, so the keys are scanned separately to keep other columns out of the shuffle.
    """
    violations_df = count_records(
        delivered.records(rule_roles), violation_conditions(policy)
    )
    duplicates_df = count_duplicates(delivered.records(key_roles), policy, {})
    return with_rule_results(
        violations_df.join(duplicates_df.drop("row_count"), FILE_KEY)
    ).withColumn("failed_checks", _failed_checks())


def validate_by_policy(delivered: DeliveredTables) -> DataFrame:
    """Return failed_checks per file and `policy`. Both policies share the two scans used by `validate_delivered`."""
    policy_conditions = {policy: violation_conditions(policy) for policy in Policy}
    conditions = {
        f"{policy.value}_{rule}": condition
        for policy in Policy
        for rule, condition in policy_conditions[policy].items()
    }
    counts_df = count_records(delivered.records(rule_roles), conditions)
    counts_df = counts_df.join(
        count_duplicates_by_policy(delivered.records(key_roles)), FILE_KEY
    )

    def build_policy_metrics(policy: Policy) -> Column:
        metrics = {
            name: F.col(f"{policy.value}_{name}")
            for name in (*policy_conditions[policy], "duplicate_rows")
        }
        return struct_of(policy=policy.value, **metrics)

    by_policy_df = counts_df.select(
        *FILE_KEY, "row_count", F.inline(F.array(*map(build_policy_metrics, Policy)))
    )
    return with_rule_results(by_policy_df).withColumn("failed_checks", _failed_checks())


def validate_landed(landed: LandedFiles, policy: Policy) -> DataFrame:
    """Like `validate_delivered`, but parse each landed file once and add its layout and malformed_rows.

    A column missing from the header fails the mandatory and id checks; the other checks ignore it.
    A file that is not `parseable` fails only the parseability check and gets a row count of zero.
    """
    records_df = landed.records(
        lambda dataset: rule_roles(dataset) | key_roles(dataset)
    )
    violations_df = count_duplicates(
        records_df,
        policy,
        {**violation_conditions(policy), "malformed_rows": F.col("malformed")},
    )
    counts_df = with_rule_results(
        landed.layouts().join(violations_df, FILE_KEY, "left").fillna(0)
    )

    missing_headers = F.col("lacking")
    key_headers = dataset_setting(lambda dataset: header_names(dataset.key))
    has_key = F.array_size(F.array_except(key_headers, missing_headers)) > 0
    is_parseable = F.col("has_header") & (F.col("malformed_rows") == 0)
    files_df = counts_df.withColumns(
        {
            "parseable": is_parseable,
            "row_count": F.when(is_parseable, F.col("row_count")).otherwise(0),
            "rules": F.filter(
                "rules", lambda rule: ~F.arrays_overlap(rule.headers, missing_headers)
            ),
            "duplicate_rows": F.when(has_key, F.col("duplicate_rows")).otherwise(0),
            "header_faults": F.array_distinct(
                F.concat(missing_headers, "undeclared", "repeated")
            ),
            "lacking_mandatory": F.array_intersect(
                missing_headers,
                dataset_setting(lambda dataset: header_names(dataset.mandatory)),
            ),
            "lacking_key": F.array_intersect(missing_headers, key_headers),
        }
    )
    failed_checks = _failed_checks(
        schema=F.array_size("header_faults") > 0,
        mandatory_fields=F.array_size("lacking_mandatory") > 0,
        id_format=F.array_size("lacking_key") > 0,
    )
    return files_df.withColumn(
        "failed_checks",
        F.when(F.col("parseable"), failed_checks).otherwise(
            string_array(["parseability"])
        ),
    )


def get_row_count_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum row count allowed per file for the row's dataset.

    The session config `spark.gatehouse.maxRows.<dataset>` overrides the declared maximum.
    """
    conf = SparkSession.active().conf

    def get_max_rows(dataset: Dataset) -> int:
        return int(
            conf.get(f"spark.gatehouse.maxRows.{dataset.name}", str(dataset.max_rows))
        )

    return dataset_setting(lambda dataset: dataset.min_rows, "BIGINT"), dataset_setting(
        get_max_rows, "BIGINT"
    )


def in_bounds(row_count: Column) -> Column:
    """Check whether `row_count` is within the bounds for the row's dataset."""
    return row_count.between(*get_row_count_bounds())


def _failed_checks(**header_failures: Column) -> Column:
    row_failures = F.filter("rules", lambda rule: rule.bad_rows > 0).check
    file_failures = {
        "duplicates": F.col("duplicate_rows") > 0,
        "row_count_sanity": ~in_bounds(F.col("row_count")),
    }
    return F.array_intersect(
        string_array(FILE_CHECKS),
        F.concat(row_failures, matching_names(file_failures | header_failures)),
    )


def _resolve_statuses(files_df: DataFrame, when_absent: Column) -> DataFrame:
    """Expand each run to all declared datasets and propagate rejections downstream as skips."""
    dataset = F.col("dataset")
    result_entry = F.when(
        F.isnotnull(dataset), F.struct(dataset, F.struct("row_count", "failed_checks"))
    )
    file_result = F.col("findings")[dataset]
    expected_files_df = (
        files_df.groupBy("run_id")
        .agg(F.map_from_entries(F.collect_list(result_entry)).alias("findings"))
        .withColumn("dataset", F.explode(string_array(DATASET_NAMES)))
        .withColumns(
            {
                "delivered": F.isnotnull(file_result),
                "row_count": F.coalesce(file_result.row_count, F.lit(0)),
                "failed_checks": F.coalesce(file_result.failed_checks, when_absent),
            }
        )
    )

    is_rejected = F.array_size("failed_checks") > 0
    rejected_in_run = F.collect_list(F.when(is_rejected, dataset)).over(
        Window.partitionBy("run_id")
    )
    status = (
        F.when(is_rejected, "REJECTED")
        .when(F.array_size("blocked_by") > 0, "SKIPPED")
        .otherwise("VALID")
    )
    quarantine_path = F.format_string("quarantine/%s/%s.csv", *FILE_KEY)
    return expected_files_df.withColumn(
        "blocked_by",
        F.array_intersect(
            dataset_setting(lambda dataset: dataset.upstream), rejected_in_run
        ),
    ).select(
        *FILE_KEY,
        status.alias("status"),
        "row_count",
        "failed_checks",
        "blocked_by",
        F.when(F.col("delivered") & is_rejected, quarantine_path).alias(
            "quarantine_path"
        ),
    )
