"""Streaming jobs that consume the input tables and resume when rerun against the same warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import ENCOUNTERS, FILE_KEY, LINEAGE_COLUMNS, PATIENTS
from gatehouse.functions.columns import joined
from gatehouse.functions.numbers import exact_sum
from gatehouse.intake import landed_files
from gatehouse.models.marts import DIM_CLINICS, build_mart_from_input
from gatehouse.models.staging import STG_ENCOUNTERS, STG_PATIENTS
from gatehouse.operators.checks import Policy
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import tune_for_small_files, materialize
from gatehouse.sources.deliveries import LandedFiles
from gatehouse.sources.manifest import read_manifest
from gatehouse.sources.tables import read_table
from gatehouse.sources.warehouse import Warehouse
from gatehouse.streaming import live_tables
from gatehouse.streaming.landing_gate import follow_drop_folder, gate_deliveries
from gatehouse.streaming.replay import replay_table

_LIVE_PATIENT_COLUMNS = (
    "birthdate",
    "deathdate",
    "gender",
    "city",
    "state",
    "zip",
    "healthcare_coverage",
)


def stream_landing_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    policy: Policy = Policy.STRICT,
) -> DataFrame:
    """Validate and load each run's files as they arrive, and return the status and row counts per file."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    files = replay_table(warehouse, data_dir, "landing_files", together=["run_id"])
    gate_deliveries(
        files, partial(LandedFiles.read, spark, data_dir), warehouse, policy
    )
    load_summary = warehouse.statuses().join(
        stages.compute_raw_table_stats(warehouse), FILE_KEY, "left"
    )
    return load_summary.select(*FILE_KEY, "status", "row_count", "rows_loaded").fillna(
        0
    )


def stream_drop_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_dir: str,
    warehouse_dir: str | None = None,
    policy: Policy = Policy.STRICT,
) -> DataFrame:
    """Watch a CSV drop folder and keep the raw tables in sync as late or resent files change a run's validation status.

    Files are ingested into the data directory, which must be retained along with the warehouse.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    follow_drop_folder(drop_dir, data_dir, warehouse, policy)
    with tune_for_small_files(spark):
        statuses = warehouse.statuses()
        files = landed_files(spark, data_dir)
        raw_stats = stages.compute_raw_table_stats(warehouse)
    return (
        statuses.withColumn("failed_checks", joined("failed_checks"))
        .join(files, FILE_KEY, "left")
        .join(raw_stats, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "file_name",
            "status",
            "failed_checks",
            "rows_loaded",
            "chars_loaded",
        )
        .fillna(0)
    )


def stream_delivery_deadlines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Track drop folder arrivals and count on-time, late and missing files for each scheduled run."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    schedule = read_table(spark, data_dir, "run_schedule")
    listing = replay_table(
        warehouse, data_dir, "drop_listing", together=["modified_at"]
    )
    arrivals = live_tables.track_arrivals(
        listing, schedule, read_manifest(spark, data_dir), warehouse
    )
    return (
        union_all([arrivals, schedule.select("run_id")])
        .groupBy("run_id")
        .agg(
            F.expr("count_if(status = 'ON_TIME') AS on_time"),
            F.expr("count_if(arrived_at > sla_deadline) AS late"),
            F.expr("count(dataset) - count(arrived_at) AS absent"),
            F.expr("max(arrived_at) AS last_arrival"),
        )
    )


def stream_fact_append(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append encounters to the fact table as they are loaded, and reconcile it with the source by run."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    encounters = replay_table(
        warehouse,
        data_dir,
        ENCOUNTERS.name,
        LINEAGE_COLUMNS,
        STG_ENCOUNTERS.raw_columns,
    )
    fact_stats = (
        live_tables.append_appointment_fact(encounters, warehouse)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("encounter_id").alias("distinct_encounters"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            exact_sum("total_claim_cost").alias("total_claim_cost"),
        )
    )
    source_counts = (
        read_table(spark, data_dir, ENCOUNTERS.name)
        .groupBy("run_id")
        .agg(F.count("*").alias("raw_rows"))
    )
    return source_counts.join(fact_stats, "run_id", "left").fillna(
        0, ["fact_rows", "distinct_encounters"]
    )


def stream_patient_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert snapshot rows, which may arrive out of order, into the patient dimension."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    patients = replay_table(
        warehouse, data_dir, PATIENTS.name, LINEAGE_COLUMNS, STG_PATIENTS.raw_columns
    )
    dimension = live_tables.upsert_patient_dimension(
        patients, warehouse, _LIVE_PATIENT_COLUMNS
    )
    return dimension.select(
        "patient_key", *_LIVE_PATIENT_COLUMNS, *LINEAGE_COLUMNS, "rows_seen"
    )


def stream_clinic_activity(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update weekly encounter volume and cost per clinic, with no cutoff for late data."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    clinics = materialize(
        build_mart_from_input(spark, data_dir, DIM_CLINICS, "clinic_key", "clinic_name")
    )
    required_columns = [
        "organization",
        "start_time",
        "total_claim_cost",
        *LINEAGE_COLUMNS,
    ]
    encounters = replay_table(
        warehouse, data_dir, ENCOUNTERS.name, LINEAGE_COLUMNS, required_columns
    )
    return live_tables.clinic_activity(encounters, clinics, warehouse)


def stream_run_status(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the audit log and track the latest status per run, stage and dataset."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return live_tables.track_run_status(
        replay_table(warehouse, data_dir, "run_audit", together=["recorded_at"]),
        warehouse,
    )
