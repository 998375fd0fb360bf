"""Jobs that monitor the drop folders: file arrivals, SLA status and skips caused by missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse import stages
from gatehouse.datasets import FILE_KEY
from gatehouse.operators.arrivals import SLA_MINUTES, candidates, newest
from gatehouse.operators.cascade import propagate_skips
from gatehouse.sources.manifest import read_manifest
from gatehouse.sources.tables import read_table
from gatehouse.sources.warehouse import Warehouse


def sense_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Find the expected files for each scheduled run and check their arrival times against the SLA deadline."""
    arrivals_df = stages.sense_arrivals(
        Warehouse.open(spark, warehouse_dir),
        read_table(spark, data_dir, "run_schedule", run_id),
        read_manifest(spark, data_dir),
        read_table(spark, data_dir, "drop_listing", run_id),
        sla_minutes,
    )
    return arrivals_df.select(
        *FILE_KEY, "file_name", "arrived_at", "sla_deadline", "status", "minutes_late"
    )


def cascade_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject missing and empty files and propagate skips through the manifest's dependency graph."""
    manifest = read_manifest(spark, data_dir)
    latest_files_df = newest(
        candidates(read_table(spark, data_dir, "drop_listing"), manifest)
    )
    runs_df = read_table(spark, data_dir, "run_schedule").select("run_id")
    return propagate_skips(
        runs_df, latest_files_df.where("size_bytes IS DISTINCT FROM 0"), manifest
    )
