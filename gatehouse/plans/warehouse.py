"""Jobs that build the warehouse from the raw tables: staging views, marts and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.datasets import ENCOUNTERS, LINEAGE_COLUMNS, PATIENTS
from gatehouse.functions.columns import typed_literal
from gatehouse.models import history, incremental, marts, staging
from gatehouse.models.dashboard import daily_appointment_counts
from gatehouse.models.reports import standard_reports
from gatehouse.scaling.shaping import count_table_rows
from gatehouse.sources.merged_table import MergedTable
from gatehouse.sources.tables import get_latest_run_ids, read_table
from gatehouse.sources.warehouse import Warehouse

_UPSERT_COLUMNS = (
    "birthdate",
    "deathdate",
    "gender",
    "marital_status",
    "city",
    "zip",
    "healthcare_expenses",
)


def stg_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast clinic snapshots to the staging schema and keep the latest row per clinic."""
    return _build_staging_model(spark, data_dir, staging.STG_ORGANIZATIONS)


def stg_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast provider snapshots to the staging schema and keep the latest row per provider."""
    return _build_staging_model(spark, data_dir, staging.STG_PROVIDERS)


def stg_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payer snapshots to the staging schema and keep the latest row per payer."""
    return _build_staging_model(spark, data_dir, staging.STG_PAYERS)


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast patient snapshots to the staging schema and keep the latest row per patient, without direct identifiers."""
    return _build_staging_model(spark, data_dir, staging.STG_PATIENTS)


def stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast encounters to the staging schema without filtering or deduplicating."""
    return _build_staging_model(spark, data_dir, staging.STG_ENCOUNTERS)


def stg_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast diagnoses to the staging schema without filtering or deduplicating."""
    return _build_staging_model(spark, data_dir, staging.STG_CONDITIONS)


def fct_appointments(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the appointment fact table, partitioned by run."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.FCT_APPOINTMENTS)


def conditions_detail(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the diagnosis detail table, a child of the appointment fact table, partitioned by run."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.CONDITIONS_DETAIL)


def dim_patients(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the patient dimension, without direct identifiers."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.DIM_PATIENTS)


def dim_providers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the provider dimension, including each provider's clinic key."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.DIM_PROVIDERS)


def dim_clinics(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the clinic dimension."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.DIM_CLINICS)


def dim_payers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the payer dimension."""
    return _write_mart(spark, data_dir, warehouse_dir, marts.DIM_PAYERS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's date dimension, covering every day from the first appointment to the last."""
    return daily_appointment_counts(
        marts.build_mart_from_input(
            spark, data_dir, marts.FCT_APPOINTMENTS, "start_ts", spread=True
        )
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all seventeen models from the raw tables and return their row counts.

    Builds staging views, then mart tables, then report views. Each is registered as a temp view under its model name.
    """
    read_raw = marts.raw_input_reader(spark, data_dir)
    staging_views = {
        model.name: model.build(read_raw(model.dataset))
        for model in staging.STAGING_MODELS
    }
    star_schema = marts.write_star_schema(
        Warehouse.open(spark, warehouse_dir), read_raw
    )
    layers = {
        "staging": staging_views,
        "mart": {mart.name: df for mart, df in star_schema.items()},
        "report": standard_reports(star_schema),
    }
    models = {name: df for layer in layers.values() for name, df in layer.items()}
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    layer_by_model = typed_literal(
        {name: layer for layer, names in layers.items() for name in names},
        "MAP<STRING, STRING>",
    )
    counts = count_table_rows(models, "model", "row_count")
    return counts.select(
        "model", layer_by_model[F.col("model")].alias("layer"), "row_count"
    )


def upsert_dim_patients(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into the stored patient dimension and return each row with its merge action.

    Older unmerged snapshots are merged first; previously merged ones are skipped.
    """
    latest_run_ids = get_latest_run_ids(spark, data_dir, PATIENTS.name)
    snapshots = read_table(spark, data_dir, PATIENTS.name, spread=True)
    is_latest_run = F.col("run_id").isin(latest_run_ids)
    table = MergedTable(
        Warehouse.open(spark, warehouse_dir), "dim_patients", ["patient_key"]
    )
    merged_df = incremental.merge_patients(table, snapshots, _UPSERT_COLUMNS)
    action = (
        F.when(F.col("first_run_id").isin(latest_run_ids), "inserted")
        .when(is_latest_run, "updated")
        .otherwise("kept")
    )
    return merged_df.select(
        "patient_key", *_UPSERT_COLUMNS, *LINEAGE_COLUMNS, action.alias("action")
    )


def refresh_monthly_trends(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest run into the stored monthly report, updating months affected by late-arriving rows.

    Older unmerged runs are merged first; previously merged ones are skipped.
    """
    table = MergedTable(Warehouse.open(spark, warehouse_dir), "monthly_trends")
    return incremental.merge_monthly_trends(
        table, read_table(spark, data_dir, ENCOUNTERS.name, spread=True)
    )


def patient_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 patient history to support point-in-time reporting on past runs."""
    table = Warehouse.open(spark, warehouse_dir).table("marts/patient_history")
    versions = history.patient_history(read_table(spark, data_dir, PATIENTS.name))
    table.replace(versions)
    return table.read(versions.schema)


def _build_staging_model(
    spark: SparkSession, data_dir: str, model: staging.StagingModel
) -> DataFrame:
    return model.expose(read_table(spark, data_dir, model.dataset.name))


def _write_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: marts.Mart
) -> DataFrame:
    return mart.write(
        Warehouse.open(spark, warehouse_dir),
        marts.raw_input_reader(spark, data_dir)(mart.dataset),
    )
