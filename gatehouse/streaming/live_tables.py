"""Warehouse tables updated incrementally from streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import alias_columns, sums
from gatehouse.functions.times import week_start
from gatehouse.models.incremental import latest_patients, patient_versions
from gatehouse.models.marts import FCT_APPOINTMENTS
from gatehouse.models.operations import latest_audit_entry
from gatehouse.models.reports import join_dimension_labels
from gatehouse.operators.arrivals import (
    SLA_MINUTES,
    against_deadlines,
    candidates,
    newest,
)
from gatehouse.sources.manifest import Manifest
from gatehouse.sources.merged_table import MergedTable
from gatehouse.sources.tables import run_day
from gatehouse.sources.warehouse import Warehouse
from gatehouse.streaming.sinks import drain, merge_stream

LATE_AFTER_DAYS = 14


def append_appointment_fact(encounters: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cast raw encounters and append them to the fact table. The file sink's log ensures exactly-once writes."""
    fact = FCT_APPOINTMENTS.build(encounters)
    table = warehouse.table(f"current/{FCT_APPOINTMENTS.name}", ["run_id"])
    writer = (
        fact.writeStream.format("parquet")
        .partitionBy("run_id")
        .option("path", table.path)
    )
    drain(writer, warehouse, FCT_APPOINTMENTS.name)
    return table.read(fact.schema)


def upsert_patient_dimension(
    patients: DataFrame, warehouse: Warehouse, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Upsert the latest version of each patient. A late-arriving older record only increments rows_seen."""

    def combine(versions: DataFrame) -> DataFrame:
        return latest_patients(versions, tiebreakers, rows_seen=F.sum("rows_seen"))

    changes = patient_versions(patients).selectExpr("*", "1L AS rows_seen")
    return merge_stream(
        changes,
        MergedTable(warehouse, "live_patients", ["patient_key"]),
        combine,
        as_deltas=True,
    )


def clinic_activity(
    encounters: DataFrame, clinics: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Aggregate appointments, claim cost and late-arriving records by known clinic and week.

    The stored table also keeps totals for unknown clinics, which are reported once the clinic record arrives.
    Stored rows have the clinic names as of their week's last merge; the result uses the current names.
    """
    group_keys = ["clinic_key", "appointment_week"]
    is_late = (
        F.datediff(F.col("loaded_at").cast("date"), "appointment_week")
        >= LATE_AFTER_DAYS
    )
    metrics = {
        "appointment_count": F.lit(1).cast("bigint"),
        "total_claim_cost": F.col("total_claim_cost").cast("decimal(38, 2)"),
        "late_count": F.when(is_late, 1).otherwise(0).cast("bigint"),
    }
    changes = (
        FCT_APPOINTMENTS.build(
            encounters, "clinic_key", "start_ts", "total_claim_cost", "loaded_at"
        )
        .withColumn("appointment_week", week_start(F.col("start_ts")))
        .select(*group_keys, *alias_columns(metrics))
    )
    clinic_names = clinics.selectExpr("clinic_key", "clinic_name", "true AS is_known")

    def combine(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*group_keys)
            .agg(*sums(metrics))
            .join(clinic_names, "clinic_key", "left")
        )

    report = merge_stream(
        changes,
        MergedTable(warehouse, "clinic_activity", ["appointment_week"]),
        combine,
    )
    return join_dimension_labels(
        report.select(*group_keys, *metrics), clinics, "clinic_key", "clinic_name"
    )


def track_arrivals(
    listing: DataFrame,
    schedule: DataFrame,
    manifest: Manifest,
    warehouse: Warehouse,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Check the latest file for each scheduled run and dataset against its SLA deadline.

    The stored table covers runs with at least one arrival, including their missing files, and each micro-batch
    rewrites only the weeks of its own runs. The result also includes runs with no arrivals.
    """

    def combine(files: DataFrame) -> DataFrame:
        return against_deadlines(
            schedule.join(files, "run_id", "left_semi"),
            manifest,
            newest(files),
            sla_minutes,
        )

    arrivals = merge_stream(
        candidates(listing, manifest),
        MergedTable(warehouse, "arrivals", period=run_day()),
        combine,
    )
    missing_runs = schedule.join(arrivals, "run_id", "left_anti")
    return arrivals.unionByName(
        against_deadlines(
            missing_runs, manifest, newest(arrivals.limit(0)), sla_minutes
        )
    )


def track_run_status(audit: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain the latest audit entry and entry count for each run, stage and dataset, partitioned by week."""
    group_keys = ["run_id", "stage", "dataset"]

    def combine(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*group_keys).agg(
            latest_audit_entry().alias("last"), F.sum("entries").alias("entries")
        )
        return latest.select(*group_keys, "last.*", "entries")

    changes = audit.selectExpr(
        *group_keys, "status", "row_count", "recorded_at", "1L AS entries"
    )
    return merge_stream(
        changes, MergedTable(warehouse, "run_status", period=run_day()), combine
    )
