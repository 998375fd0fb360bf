"""Jobs that derive summaries, alerts and weekly run health metrics from the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.models import operations
from gatehouse.operators.alerts import build_alerts, format_messages
from gatehouse.operators.cascade import find_root_causes
from gatehouse.sources.audit_trail import STAGES, AuditTrail
from gatehouse.sources.manifest import read_manifest
from gatehouse.sources.tables import read_table
from gatehouse.sources.warehouse import Warehouse


def append_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append audit rows to the warehouse's audit log and table in stage order, then return the log."""
    audit_df = _read_audit(spark, data_dir, run_id)
    trail = AuditTrail(Warehouse.open(spark, warehouse_dir))
    for stage in STAGES:
        trail.append(audit_df.where(F.col("stage") == stage))
    trail.append(audit_df.where(~F.coalesce("stage", F.lit("")).isin(*STAGES)))
    return trail.read_log(run_id)


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish each run's summary: pre-validation status and row count per dataset, plus post-validation status."""
    return stages.publish_run_summaries(
        Warehouse.open(spark, warehouse_dir), _read_audit(spark, data_dir, run_id)
    )


def alert_events(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the alerts table from the stage results in the audit trail."""
    table = Warehouse.open(spark, warehouse_dir).table("reports/alerts")
    alerts = build_alerts(_read_audit(spark, data_dir)).drop("detail")
    table.replace(alerts)
    return table.read(alerts.schema)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a ready-to-send chat message and email for each alert."""
    return format_messages(build_alerts(_read_audit(spark, data_dir)))


def rejected_or_skipped_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audit entries for rejected or skipped datasets, newest first."""
    return operations.rejected_or_skipped(_read_audit(spark, data_dir))


def sla_on_time_rate(
    spark: SparkSession, data_dir: str, *, recent_runs: int = 20
) -> DataFrame:
    """Report each dataset's on-time delivery rate across all runs and across the most recent runs."""
    return operations.on_time_rates(_read_audit(spark, data_dir), recent_runs)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SLA misses, rejections, skips, loads and failures per week and dataset."""
    return operations.weekly_health(_read_audit(spark, data_dir))


def failed_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and last failure time for each check and post-validation rule."""
    return operations.failures_by_check(_read_audit(spark, data_dir))


def runs_to_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that stopped before post-validation and the stage from which to restart each."""
    return operations.unfinished_runs(_read_audit(spark, data_dir))


def cascade_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each skipped dataset back to the rejected upstream datasets that caused the skip."""
    return find_root_causes(
        operations.gate_statuses(_read_audit(spark, data_dir)),
        read_manifest(spark, data_dir),
    )


def approx_row_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row count bounds for each dataset from its historical valid files."""
    return operations.file_size_stats(_read_audit(spark, data_dir))


def _read_audit(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "run_audit", run_id)
