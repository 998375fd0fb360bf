"""Data quality jobs for historical deliveries: individual checks, profiling, validation and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import (
    CONDITIONS,
    DATASETS,
    ENCOUNTERS,
    FILE_KEY,
    SNAPSHOT_DATASETS,
)
from gatehouse.functions.columns import joined
from gatehouse.models.staging import STG_CONDITIONS, STG_ENCOUNTERS, STG_PATIENTS
from gatehouse.operators import findings, offenders, profiling
from gatehouse.operators.checks import Policy
from gatehouse.operators.gate import judge, find_release_runs
from gatehouse.operators.links import count_orphan_keys
from gatehouse.scaling.storage import materialize
from gatehouse.sources.deliveries import DeliveredTables
from gatehouse.sources.tables import read_table
from gatehouse.sources.warehouse import Warehouse


def check_mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values per file and mandatory column."""
    return findings.mandatory_fields(DeliveredTables.read(spark, data_dir))


def check_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs in each file that are not valid UUIDs."""
    id_datasets = [dataset for dataset in DATASETS if dataset.has_id]
    return findings.count_invalid_ids(
        DeliveredTables.read(spark, data_dir, id_datasets)
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each disallowed categorical value per file."""
    categorical_datasets = [dataset for dataset in DATASETS if dataset.allowed]
    return findings.category_values(
        DeliveredTables.read(spark, data_dir, categorical_datasets)
    )


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per file whose end time precedes their start time, handling mixed timestamp formats."""
    interval_datasets = [dataset for dataset in DATASETS if dataset.ordered_pair]
    return findings.chronology(
        DeliveredTables.read(spark, data_dir, interval_datasets, spread=True)
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys within each file."""
    return findings.duplicates(DeliveredTables.read(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's row count with its declared bounds and the dataset's mean row count."""
    return findings.summarize_row_counts(DeliveredTables.read(spark, data_dir))


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each declared expectation on every file and count the unexpected rows."""
    return findings.evaluate_expectations(DeliveredTables.read(spark, data_dir))


def validation_policy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file fails the same checks under both policies. Use before switching policies."""
    return findings.compare_policies(DeliveredTables.read(spark, data_dir))


def mark_duplicate_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all diagnoses with a duplicate (patient, encounter, code) key within their file."""
    duplicates = offenders.duplicate_rows(
        read_table(spark, data_dir, CONDITIONS.name), CONDITIONS
    )
    return duplicates.select(
        "run_id",
        *CONDITIONS.key,
        "start_time",
        "stop_time",
        "description",
        "group_size",
    )


def failing_encounter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters that cause their file to be rejected, with the checks each one fails."""
    failing_rows = offenders.find_failing_rows(
        read_table(spark, data_dir, ENCOUNTERS.name, spread=True), ENCOUNTERS
    )
    return failing_rows.select(
        "run_id",
        "id",
        "start_time",
        "stop_time",
        "patient",
        "encounterclass",
        "failed_checks",
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign keys with no matching row in the parent file of the same run."""
    orphan_counts = count_orphan_keys(DeliveredTables.read(spark, data_dir))
    return orphan_counts.where("parent_rows > 0 AND child_rows > 0").drop(
        "parent_rows", "child_rows"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings, missing-value markers and whitespace-only values per column."""
    return profiling.profile_missing_values(DeliveredTables.read(spark, data_dir))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps and amounts per run that safe casting silently converts to null."""
    parsers = {
        model.dataset: model.parsed_columns
        for model in (STG_ENCOUNTERS, STG_CONDITIONS, STG_PATIENTS)
    }
    return profiling.count_cast_failures(
        DeliveredTables.read(spark, data_dir, parsers), parsers
    )


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs added and dropped in each weekly snapshot to detect truncated files that pass validation."""
    return profiling.compute_id_turnover(
        DeliveredTables.read(spark, data_dir, SNAPSHOT_DATASETS)
    )


def gate_delivered_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    policy: Policy = Policy.STRICT,
) -> DataFrame:
    """Validate all historical deliveries and write the status manifest for each run."""
    statuses = materialize(judge(DeliveredTables.read(spark, data_dir), policy))
    Warehouse.open(spark, warehouse_dir).manifest.replace_partitions(statuses)
    return statuses.select(
        *FILE_KEY, "row_count", joined("failed_checks").alias("failed_checks"), "status"
    )


def backfill_skipped_files(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill skipped files under their original run ID once a later run delivers valid upstream data."""
    delivered = DeliveredTables.read(spark, data_dir)
    skipped = materialize(find_release_runs(judge(delivered)))
    unblocked = skipped.where("released_by IS NOT NULL").selectExpr(
        *FILE_KEY, "'VALID' AS status", "row_count"
    )
    stages.load(Warehouse.open(spark, warehouse_dir), delivered, unblocked)
    return skipped.select(
        *FILE_KEY,
        joined("blocked_by").alias("blocked_by"),
        "row_count",
        "released_by",
        F.nvl2("released_by", "row_count", F.lit(0)).alias("rows_backfilled"),
    )
