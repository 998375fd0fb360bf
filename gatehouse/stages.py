"""Stages of the weekly pipeline. Each writes its output to the warehouse and records audit entries.

A stage processes any number of runs at once and is safe to retry after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import DATASETS, FILE_KEY, Dataset
from gatehouse.functions.columns import sums
from gatehouse.models.marts import MARTS, Mart
from gatehouse.models.operations import run_summaries, summary_alerts
from gatehouse.models.refresh import Refreshed, refresh_marts
from gatehouse.operators.alerts import build_alerts, build_task_error_alerts
from gatehouse.operators.arrivals import (
    SLA_MINUTES,
    against_deadlines,
    candidates,
    newest,
)
from gatehouse.operators.checks import Policy
from gatehouse.operators.gate import judge
from gatehouse.operators.trust import Scope, apply_rules
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import repartition_by_run, union_all
from gatehouse.scaling.storage import materialize, scratch_scope
from gatehouse.session import run_in_parallel
from gatehouse.sources.audit_trail import (
    LOAD,
    MODEL_BUILD,
    POST_VALIDATION,
    PRE_VALIDATION,
    SENSING,
    AuditTrail,
    entries,
)
from gatehouse.sources.deliveries import Deliveries
from gatehouse.sources.manifest import Manifest
from gatehouse.sources.warehouse import Warehouse


def sense_arrivals(
    warehouse: Warehouse,
    schedule: DataFrame,
    manifest: Manifest,
    listing: DataFrame,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Check each expected file against its arrival SLA. An SLA miss raises an alert but does not block the run."""
    arrivals = materialize(
        against_deadlines(
            schedule, manifest, newest(candidates(listing, manifest)), sla_minutes
        )
    )
    results = arrivals.selectExpr(
        *FILE_KEY,
        "status",
        """map('sla_deadline', string(sla_deadline), 'arrived_at', string(arrived_at),
               'minutes_late', string(minutes_late)) AS notes""",
    )
    _log_and_alert(warehouse, entries(results, SENSING))
    return arrivals


def prevalidate(
    warehouse: Warehouse,
    deliveries: Deliveries,
    policy: Policy = Policy.STRICT,
    segment: str | None = None,
) -> DataFrame:
    """Validate the files with `judge`, persist the results with `record_verdicts`, and return them."""
    verdicts = materialize(judge(deliveries, policy))
    record_verdicts(warehouse, deliveries, verdicts, segment)
    return verdicts


def record_verdicts(
    warehouse: Warehouse,
    deliveries: Deliveries,
    verdicts: DataFrame,
    segment: str | None = None,
) -> None:
    """Quarantine rejected files and write the status manifest, audit entries and alerts.

    A skipped file gets two audit entries: VALID, immediately followed by SKIPPED.
    """
    transitions = verdicts.selectExpr(
        "* EXCEPT (status)",
        "posexplode(IF(status = 'SKIPPED', array('VALID', status), array(status))) AS (step, status)",
    )
    audit_entries = entries(transitions, PRE_VALIDATION).withColumns(
        {
            "failed_checks": F.expr(
                "CASE status WHEN 'REJECTED' THEN failed_checks WHEN 'SKIPPED' THEN array('cascade_skip') END"
            ),
            "recorded_at": F.expr("recorded_at + step * INTERVAL '0.000001' SECOND"),
        }
    )
    write_quarantine = partial(_update_quarantine, warehouse, deliveries, verdicts)
    write_manifest = partial(
        warehouse.manifest.replace_partitions, repartition_by_run(verdicts)
    )
    write_audit = partial(_log_and_alert, warehouse, audit_entries, segment)
    run_in_parallel(warehouse.spark, [write_quarantine, write_manifest, write_audit])


def load(
    warehouse: Warehouse,
    deliveries: Deliveries,
    verdicts: DataFrame,
    append: bool = False,
    segment: str | None = None,
) -> None:
    """Load VALID files into the raw tables and write an audit entry for every file, loaded or not.

    Overwrites each run's partition (see `overwrite_raw_runs`), or appends to it if `append` is set.
    """

    def write_raw(dataset: Dataset, df: DataFrame) -> None:
        if append:
            warehouse.raw_table(dataset).append(df)
        else:
            overwrite_raw_runs(warehouse, dataset, df, verdicts)

    with scratch_scope(warehouse.spark):
        tables = deliveries.raw_rows(verdicts.where("status = 'VALID'"))
        run_in_parallel(
            warehouse.spark, [partial(write_raw, *table) for table in tables.items()]
        )
    results = verdicts.selectExpr(
        *FILE_KEY,
        "IF(status = 'VALID', 'SUCCESS', status) AS status",
        "IF(status = 'VALID', row_count, 0) AS row_count",
        "IF(status = 'VALID', NULL, array('not_loaded')) AS failed_checks",
    )
    AuditTrail(warehouse).append(entries(results, LOAD), segment)


def overwrite_raw_runs(
    warehouse: Warehouse, dataset: Dataset, valid_df: DataFrame, verdicts: DataFrame
) -> None:
    """Overwrite the raw partitions of the runs in `verdicts` with `valid_df`, the rows from VALID files.

    A redelivery that is rejected, skipped or empty therefore removes the rows loaded from the earlier file.
    """
    table = warehouse.raw_table(dataset)
    table.clear(
        verdicts.where(F.col("dataset") == dataset.name).where(
            "status <> 'VALID' OR row_count = 0"
        )
    )
    table.replace_partitions(valid_df)


def compute_raw_table_stats(warehouse: Warehouse) -> DataFrame:
    """Compute rows_loaded, null_values and chars_loaded for each run and dataset in the raw tables."""

    def compute_row_stats(dataset: Dataset) -> DataFrame:
        nulls = F.expr(" + ".join(f"int({name} IS NULL)" for name in dataset.columns))
        characters = F.length(F.concat_ws("", *dataset.columns))
        return (
            warehouse.raw(dataset)
            .select("run_id", F.lit(dataset.name), nulls, characters)
            .toDF(*FILE_KEY, *metrics)
        )

    metrics = ["null_values", "chars_loaded"]
    return (
        union_all(map(compute_row_stats, DATASETS))
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("rows_loaded"), *sums(metrics))
    )


def build(warehouse: Warehouse, runs: DataFrame) -> Refreshed:
    """Refresh marts and reports to reflect all raw data, and write audit entries for `runs`."""
    refreshed = refresh_marts(warehouse)
    write_reports(warehouse, refreshed.reports)
    AuditTrail(warehouse).append(
        entries(runs.withColumn("status", F.lit("SUCCESS")), MODEL_BUILD)
    )
    return refreshed


def write_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> None:
    """Persist reports as tables so dashboards can read them outside this session."""
    writes = [
        partial(warehouse.table(f"reports/{name}").replace, df)
        for name, df in reports.items()
    ]
    run_in_parallel(warehouse.spark, writes)


def get_stored_mart_columns(
    warehouse: Warehouse, run_ids: Collection[str] | None = None
) -> dict[Mart, list[str]]:
    """Return the column names in each mart's files. `run_ids` limits the scan of the fact and detail tables."""
    scans = [partial(mart.table(warehouse).stored_columns, run_ids) for mart in MARTS]
    return dict(zip(MARTS, run_in_parallel(warehouse.spark, scans)))


def postvalidate(warehouse: Warehouse, metrics: DataFrame, scope: Scope) -> DataFrame:
    """Apply the post-build rules to the runs requested from `measure_runs`, and write audit entries and alerts.

    Returns the `apply_rules` output for those runs.
    """
    verdicts = materialize(apply_rules(metrics, scope).where("asked > 0"))
    failures = F.filter("rules", lambda rule: ~rule.passed)
    observations = F.transform(
        failures, lambda rule: F.format_string("observed %d", rule.observed)
    )
    record_postvalidation(
        warehouse, verdicts, notes=F.map_from_arrays(failures.rule, observations)
    )
    return verdicts


def record_postvalidation(
    warehouse: Warehouse, verdicts: DataFrame, notes: Column
) -> None:
    """Write post-validation audit entries and alerts from each run's failed_rules and the `notes` map column."""
    results = verdicts.withColumn("notes", notes).selectExpr(
        "run_id",
        "IF(size(failed_rules) = 0, 'SUCCESS', 'FAILED') AS status",
        "IF(size(failed_rules) = 0, NULL, failed_rules) AS failed_checks",
        "notes",
    )
    _log_and_alert(warehouse, entries(results, POST_VALIDATION))


def publish_run_summaries(
    warehouse: Warehouse, audit: DataFrame, job_failed: bool = False
) -> DataFrame:
    """Publish a summary alert for each run in `audit` and return the summaries.

    If `job_failed` is set, no summary reports success, even if the earlier stages succeeded.
    """
    summaries = run_summaries(audit)
    summaries = materialize(
        summaries.withColumn("event", F.lit("POST_VALIDATION_FAILED"))
        if job_failed
        else summaries
    )
    AuditTrail(warehouse).announce(summary_alerts(summaries))
    return summaries


def report_stage_failure(
    warehouse: Warehouse, runs: DataFrame, stage: str, error: Exception
) -> None:
    """Record a stage failure in the audit trail and publish a TASK_ERROR alert for each run.

    Post-validation only gets the alert, since a FAILED audit entry would be mistaken for a validation result.
    """
    audit_trail = AuditTrail(warehouse)
    failed_entries = entries(runs.withColumn("status", F.lit("FAILED")), stage)
    if stage != POST_VALIDATION:
        audit_trail.append(failed_entries)
    audit_trail.announce(build_task_error_alerts(failed_entries, error))


def _update_quarantine(
    warehouse: Warehouse, deliveries: Deliveries, verdicts: DataFrame
) -> None:
    """Keep only currently rejected files in quarantine for the validated runs, archiving superseded versions."""
    rejected = verdicts.where("quarantine_path IS NOT NULL")
    if warehouse.quarantine.exists():
        existing = warehouse.quarantined_in(
            run_id for (run_id,) in verdicts.select("run_id").distinct().collect()
        )
        if not existing.isEmpty():
            checksum = F.hex(F.bit_xor(F.xxhash64("line_no", "line"))).alias("version")
            versions = materialize(existing.groupBy(*FILE_KEY).agg(checksum))
            rejected_again = deliveries.verbatim(
                rejected.join(versions, FILE_KEY, "left_semi")
            )
            superseded = versions.subtract(
                rejected_again.groupBy(*FILE_KEY).agg(checksum)
            )
            warehouse.superseded.replace_partitions(
                join_lookup(existing, superseded, FILE_KEY)
            )
            warehouse.quarantine.clear(
                verdicts.where("quarantine_path IS NULL").join(
                    versions, FILE_KEY, "left_semi"
                )
            )
    warehouse.quarantine.replace_partitions(deliveries.verbatim(rejected))


def _log_and_alert(
    warehouse: Warehouse, audit: DataFrame, segment: str | None = None
) -> None:
    audit_trail = AuditTrail(warehouse)
    writes = [
        lambda: audit_trail.append(audit, segment),
        lambda: audit_trail.announce(build_alerts(audit), segment),
    ]
    run_in_parallel(warehouse.spark, writes)
