"""Reports and dashboard metrics, each computed directly from the raw tables in a single query plan.

To report from a built warehouse instead, pass the output of `read_star_schema` to the same `gatehouse.models` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.datasets import ENCOUNTERS, ORGANIZATIONS
from gatehouse.models import dashboard, diagnoses, reports
from gatehouse.models.marts import (
    CONDITIONS_DETAIL,
    DIM_CLINICS,
    DIM_PATIENTS,
    DIM_PAYERS,
    DIM_PROVIDERS,
    FCT_APPOINTMENTS,
    build_mart_from_input,
)
from gatehouse.operators.gate import judge
from gatehouse.scaling.storage import materialize
from gatehouse.sources.deliveries import DeliveredTables
from gatehouse.sources.tables import get_latest_run_ids


def rpt_clinic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly appointment volume and claim cost for each clinic."""
    return reports.clinic_activity(
        _read_fact(spark, data_dir), _read_clinic_names(spark, data_dir)
    )


def rpt_provider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the appointment count, mean claim cost, and first and last appointment for each provider."""
    providers = build_mart_from_input(
        spark, data_dir, DIM_PROVIDERS, "provider_key", "provider_name", "speciality"
    )
    return reports.provider_workload(_read_fact(spark, data_dir), providers)


def rpt_payer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the claim cost each payer covers."""
    payers = build_mart_from_input(
        spark, data_dir, DIM_PAYERS, "payer_key", "payer_name", "ownership"
    )
    return reports.payer_coverage(_read_fact(spark, data_dir), payers)


def rpt_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly appointment volume and claim cost by encounter class."""
    return reports.monthly_trends(_read_fact(spark, data_dir))


def rpt_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all diagnoses by frequency, with the number of patients affected."""
    return reports.top_diagnoses(
        build_mart_from_input(spark, data_dir, CONDITIONS_DETAIL)
    )


def gated_clinic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly clinic activity using only deliveries that pass validation."""
    delivered = DeliveredTables.read(
        spark, data_dir, [*ENCOUNTERS.depends_on, ENCOUNTERS]
    )
    valid_files = materialize(judge(delivered)).where("status = 'VALID'")
    return reports.clinic_activity(
        FCT_APPOINTMENTS.build(delivered.rows(ENCOUNTERS, valid_files)),
        DIM_CLINICS.build(
            delivered.rows(ORGANIZATIONS, valid_files), "clinic_key", "clinic_name"
        ),
    )


def appointments_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by clinic name to identify the busiest clinics."""
    fact = build_mart_from_input(spark, data_dir, FCT_APPOINTMENTS)
    clinics = _read_clinic_names(spark, data_dir)
    return dashboard.appointments_by_name(fact, clinics, "clinic_key", "clinic_name")


def provider_appointments_for_run(
    spark: SparkSession, data_dir: str, *, run_id: str | None = None
) -> DataFrame:
    """Count appointments by provider name for one run, defaulting to the latest."""
    run_ids = (
        get_latest_run_ids(spark, data_dir, ENCOUNTERS.name)
        if run_id is None
        else [run_id]
    )
    appointments = build_mart_from_input(spark, data_dir, FCT_APPOINTMENTS).where(
        F.col("run_id").isin(run_ids)
    )
    providers = build_mart_from_input(
        spark, data_dir, DIM_PROVIDERS, "provider_key", "provider_name"
    )
    return dashboard.appointments_by_name(
        appointments, providers, "provider_key", "provider_name"
    )


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down appointments, covered cost and claim cost by payer name."""
    payers = build_mart_from_input(
        spark, data_dir, DIM_PAYERS, "payer_key", "payer_name"
    )
    return dashboard.payer_mix(_read_fact(spark, data_dir), payers)


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's all-time and monthly KPIs."""
    return dashboard.executive_overview(_read_fact(spark, data_dir))


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by appointment volume, across the network and within their clinic."""
    providers = build_mart_from_input(
        spark, data_dir, DIM_PROVIDERS, "provider_key", "provider_name", "clinic_key"
    )
    return dashboard.provider_ranking(_read_fact(spark, data_dir), providers)


def top_diagnoses_by_clinic(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Find the most common diagnoses per clinic by joining diagnoses to their appointments."""
    conditions, fact = (
        build_mart_from_input(spark, data_dir, mart)
        for mart in (CONDITIONS_DETAIL, FCT_APPOINTMENTS)
    )
    return diagnoses.top_by_clinic(
        conditions, fact, _read_clinic_names(spark, data_dir), top
    )


def utilization_by_patient_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down appointments and claim cost by patient age band, gender and payer ownership."""
    patients = build_mart_from_input(
        spark, data_dir, DIM_PATIENTS, "patient_key", "birthdate", "gender"
    )
    payers = build_mart_from_input(
        spark, data_dir, DIM_PAYERS, "payer_key", "ownership"
    )
    return dashboard.utilization(_read_fact(spark, data_dir), patients, payers)


def approx_diagnosis_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count per diagnosis code, by run and across all runs."""
    return dashboard.approx_distinct_patients(
        build_mart_from_input(spark, data_dir, CONDITIONS_DETAIL)
    )


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the appointments fact table for reports that parse its timestamps or amounts."""
    return build_mart_from_input(spark, data_dir, FCT_APPOINTMENTS, spread=True)


def _read_clinic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart_from_input(
        spark, data_dir, DIM_CLINICS, "clinic_key", "clinic_name"
    )
