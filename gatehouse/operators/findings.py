"""Data quality reports on delivered tables: check results and failure counts per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.datasets import DATASET_NAMES, FILE_KEY
from gatehouse.functions.columns import dataset_setting, joined, struct_of, switch
from gatehouse.functions.text import is_uuid
from gatehouse.functions.times import utc_instant
from gatehouse.operators.checks import (
    Policy,
    count_records,
    count_duplicates,
    count_disallowed_values,
    is_absent,
    key_roles,
    violation_conditions,
    rule_roles,
    with_rule_results,
)
from gatehouse.operators.gate import (
    in_bounds,
    validate_by_policy,
    validate_delivered,
    get_row_count_bounds,
)
from gatehouse.sources.deliveries import DeliveredTables, identity_mapper

# The name of each row-level check under the expectation policy.
_EXPECTATION_NAMES = {
    "mandatory_fields": "not_null",
    "id_format": "match_regex",
    "allowed_values": "in_set",
    "chronology": "pair_order",
}


def mandatory_fields(delivered: DeliveredTables) -> DataFrame:
    """Count missing or blank values per file and mandatory column."""
    check = "mandatory_fields"
    records_df = delivered.records(lambda dataset: rule_roles(dataset, check))
    return (
        with_rule_results(
            count_records(records_df, violation_conditions(Policy.STRICT, check)), check
        )
        .select(*FILE_KEY, "row_count", F.inline("rules"))
        .selectExpr(
            "dataset",
            "run_id",
            "columns[0] AS column_name",
            "row_count",
            "bad_rows",
            "bad_rows = 0 AS passed",
        )
    )


def count_invalid_ids(delivered: DeliveredTables) -> DataFrame:
    """Count the ids in each file that are not valid UUIDs, and how many of those are missing."""
    conditions = {
        "malformed_rows": ~is_uuid(F.col("id")),
        "missing_rows": is_absent("id", Policy.STRICT),
    }
    counts_df = count_records(delivered.records(identity_mapper(["id"])), conditions)
    return counts_df.selectExpr(
        "dataset", "run_id", "row_count", *conditions, "malformed_rows = 0 AS passed"
    )


def category_values(delivered: DeliveredTables) -> DataFrame:
    """Count the occurrences of each disallowed categorical value per file."""
    counts_df = count_disallowed_values(
        delivered.records(lambda dataset: rule_roles(dataset, "allowed_values")),
        Policy.STRICT,
    )
    return counts_df.select("dataset", "run_id", "column_name", "bad_value", "bad_rows")


def chronology(delivered: DeliveredTables) -> DataFrame:
    """Count the rows in each file where both timestamps parse, and those where the end precedes the start."""
    return (
        delivered.records(
            lambda dataset: dict(zip(("begins", "ends"), dataset.ordered_pair))
        )
        .withColumn(
            "reversed", utc_instant(F.col("ends")) < utc_instant(F.col("begins"))
        )
        .groupBy("dataset", "run_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("reversed").alias("compared_rows"),
            F.count_if("reversed").alias("violations"),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def duplicates(delivered: DeliveredTables) -> DataFrame:
    """Count the duplicate keys in each file and the rows that share them."""
    counts_df = count_duplicates(delivered.records(key_roles), Policy.STRICT, {})
    return counts_df.selectExpr(
        "dataset",
        "run_id",
        "duplicate_rows",
        "duplicate_keys",
        "duplicate_rows = 0 AS passed",
    )


def summarize_row_counts(delivered: DeliveredTables) -> DataFrame:
    """Return the row count, its bounds and the dataset mean per run and dataset, including empty files."""
    dataset_counts = [
        F.sum(F.when(F.col("dataset") == name, F.col("row_count"))).alias(name)
        for name in DATASET_NAMES
    ]
    min_rows, max_rows = get_row_count_bounds()
    return (
        count_records(delivered.records(), {})
        .groupBy("run_id")
        .agg(*dataset_counts)
        .fillna(0)
        .unpivot("run_id", DATASET_NAMES, "dataset", "row_count")
        .select(
            "dataset",
            "run_id",
            "row_count",
            min_rows.alias("min_rows"),
            max_rows.alias("max_rows"),
            in_bounds(F.col("row_count")).alias("passed"),
            F.avg("row_count").over(Window.partitionBy("dataset")).alias("mean_rows"),
        )
    )


def evaluate_expectations(delivered: DeliveredTables) -> DataFrame:
    """Count unexpected rows per file and declared expectation under the expectation policy."""

    def build_result(
        expectation: Column | str, target: Column | str, unexpected_count: Column
    ) -> Column:
        return struct_of(
            expectation=expectation, target=target, unexpected_count=unexpected_count
        )

    def build_rule_result(rule: Column) -> Column:
        return build_result(
            switch(rule.check, _EXPECTATION_NAMES),
            F.array_join(rule.columns, ","),
            rule.bad_rows,
        )

    file_results = F.array(
        build_result(
            "unique",
            dataset_setting(lambda dataset: ",".join(dataset.key), "STRING"),
            F.col("duplicate_rows"),
        ),
        build_result("row_count", "*", (~in_bounds(F.col("row_count"))).cast("bigint")),
    )
    return (
        validate_delivered(delivered, Policy.EXPECTATION)
        .select(
            "dataset",
            "run_id",
            F.inline(F.concat(F.transform("rules", build_rule_result), file_results)),
        )
        .withColumn("success", F.col("unexpected_count") == 0)
    )


def compare_policies(delivered: DeliveredTables) -> DataFrame:
    """Return each file's failed checks under both policies, and whether the policies agree."""

    def failed_checks_expr(policy: Policy) -> Column:
        return F.max(
            F.when(F.col("policy") == policy.value, joined("failed_checks"))
        ).alias(f"{policy.value}_failed")

    return (
        validate_by_policy(delivered)
        .groupBy(*FILE_KEY)
        .agg(*map(failed_checks_expr, Policy))
        .selectExpr(
            "dataset",
            "run_id",
            "strict_failed",
            "expectation_failed",
            "strict_failed <=> expectation_failed AS same_checks",
            "(strict_failed IS NULL) = (expectation_failed IS NULL) AS same_verdict",
        )
    )
