"""Expected results of the `warehouse` jobs, expressed in DuckDB SQL."""

from gatehouse.datasets import ORGANIZATIONS, PATIENTS, PAYERS, PROVIDERS
from gatehouse.models.history import TRACKED_COLUMNS
from gatehouse.plans import reporting_sql
from gatehouse.plans.common_sql import (
    TYPED_ENCOUNTERS,
    amount,
    trim_to_null,
    parse_date,
    latest_records,
    parse_number,
    time,
    union,
    parse_integer,
)


def _trimmed_columns(*columns: str) -> str:
    return ", ".join(f"{trim_to_null(name)} AS {name}" for name in columns)


STG_ORGANIZATIONS = f"""
SELECT id AS organization_id, {trim_to_null("name")} AS organization_name, {_trimmed_columns("address", "city", "state", "zip")},
    {parse_number("lat")} AS latitude, {parse_number("lon")} AS longitude, {_trimmed_columns("phone")}, {amount("revenue")} AS revenue,
    {parse_integer("utilization")} AS utilization, {_trimmed_columns("npi")}, run_id, loaded_at
FROM {latest_records(ORGANIZATIONS)}
"""

STG_PROVIDERS = f"""
SELECT id AS provider_id, organization AS organization_id, {trim_to_null("name")} AS provider_name,
    upper({trim_to_null("gender")}) AS gender, {_trimmed_columns("speciality", "city", "state", "zip")},
    {parse_integer("encounters")} AS lifetime_encounters, {parse_integer("procedures")} AS lifetime_procedures,
    {_trimmed_columns("npi")}, run_id, loaded_at
FROM {latest_records(PROVIDERS)}
"""

STG_PAYERS = f"""
SELECT id AS payer_id, {trim_to_null("name")} AS payer_name, upper({trim_to_null("ownership")}) AS ownership,
    {_trimmed_columns("state_headquartered")}, {amount("amount_covered")} AS amount_covered,
    {amount("amount_uncovered")} AS amount_uncovered, {parse_integer("covered_encounters")} AS covered_encounters,
    {parse_integer("uncovered_encounters")} AS uncovered_encounters,
    {parse_integer("unique_customers")} AS unique_customers, run_id, loaded_at
FROM {latest_records(PAYERS)}
"""

_PATIENT_ATTRIBUTES = f"""{parse_date("birthdate")} AS birthdate, {parse_date("deathdate")} AS deathdate,
    upper({trim_to_null("marital")}) AS marital_status, {_trimmed_columns("race", "ethnicity")},
    upper({trim_to_null("gender")}) AS gender, {_trimmed_columns("city", "state", "county", "fips", "zip")},
    {amount("healthcare_expenses")} AS healthcare_expenses, {amount("healthcare_coverage")} AS healthcare_coverage,
    run_id, loaded_at"""

PATIENT_VERSIONS = f"(SELECT id AS patient_key, {_PATIENT_ATTRIBUTES} FROM patients)"

STG_PATIENTS = (
    f"SELECT id AS patient_id, {_PATIENT_ATTRIBUTES} FROM {latest_records(PATIENTS)}"
)

STG_ENCOUNTERS = f"""
SELECT id AS encounter_id, start_ts, stop_ts, patient AS patient_id, organization AS organization_id,
    provider AS provider_id, payer AS payer_id, encounter_class, {trim_to_null("code")} AS encounter_code,
    {trim_to_null("description")} AS encounter_description, base AS base_encounter_cost, claim AS total_claim_cost,
    coverage AS payer_coverage, run_id, loaded_at
FROM {TYPED_ENCOUNTERS}
"""

STG_CONDITIONS = f"""
SELECT {time("start_time")} AS start_ts, {time("stop_time")} AS stop_ts, patient AS patient_id,
    encounter AS encounter_id, {_trimmed_columns("code_system")}, {trim_to_null("code")} AS condition_code,
    {trim_to_null("description")} AS condition_description, run_id, loaded_at
FROM conditions
"""

FCT_APPOINTMENTS = f"""
SELECT encounter_id, patient_id AS patient_key, provider_id AS provider_key, organization_id AS clinic_key,
    payer_id AS payer_key, start_ts, stop_ts, encounter_class, encounter_code, encounter_description,
    base_encounter_cost, total_claim_cost, payer_coverage, run_id
FROM ({STG_ENCOUNTERS})
"""

CONDITIONS_DETAIL = f"""
SELECT encounter_id, patient_id AS patient_key, start_ts, stop_ts, code_system, condition_code,
    condition_description, run_id
FROM ({STG_CONDITIONS})
"""

DIM_PATIENTS = f"SELECT * EXCLUDE (run_id, loaded_at) RENAME (patient_id AS patient_key) FROM ({STG_PATIENTS})"

DIM_PROVIDERS = f"""
SELECT * EXCLUDE (run_id, loaded_at) RENAME (provider_id AS provider_key, organization_id AS clinic_key)
FROM ({STG_PROVIDERS})
"""

DIM_CLINICS = f"""
SELECT * EXCLUDE (run_id, loaded_at) RENAME (organization_id AS clinic_key, organization_name AS clinic_name)
FROM ({STG_ORGANIZATIONS})
"""

DIM_PAYERS = f"SELECT * EXCLUDE (run_id, loaded_at) RENAME (payer_id AS payer_key) FROM ({STG_PAYERS})"

DIM_DATE = f"""
WITH daily AS (SELECT start_ts::DATE AS calendar_date, count(*) AS n FROM {TYPED_ENCOUNTERS} GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM daily
)
SELECT calendar_date, year(calendar_date)::INT AS calendar_year, quarter(calendar_date)::INT AS calendar_quarter,
    month(calendar_date)::INT AS calendar_month, date_trunc('week', calendar_date)::DATE AS week_start,
    date_trunc('month', calendar_date)::DATE AS month_start, isodow(calendar_date)::INT AS day_of_week,
    coalesce(n, 0) AS appointment_count
FROM days LEFT JOIN daily USING (calendar_date)
"""

_MODELS = {
    "staging": {
        "stg_organizations": STG_ORGANIZATIONS,
        "stg_providers": STG_PROVIDERS,
        "stg_payers": STG_PAYERS,
        "stg_patients": STG_PATIENTS,
        "stg_encounters": STG_ENCOUNTERS,
        "stg_conditions": STG_CONDITIONS,
    },
    "mart": {
        "fct_appointments": FCT_APPOINTMENTS,
        "conditions_detail": CONDITIONS_DETAIL,
        "dim_patients": DIM_PATIENTS,
        "dim_providers": DIM_PROVIDERS,
        "dim_clinics": DIM_CLINICS,
        "dim_payers": DIM_PAYERS,
    },
    "report": {
        "rpt_clinic_activity": reporting_sql.RPT_CLINIC_ACTIVITY,
        "rpt_provider_workload": reporting_sql.RPT_PROVIDER_WORKLOAD,
        "rpt_payer_coverage": reporting_sql.RPT_PAYER_COVERAGE,
        "rpt_monthly_trends": reporting_sql.RPT_MONTHLY_TRENDS,
        "rpt_top_diagnoses": reporting_sql.RPT_TOP_DIAGNOSES,
    },
}

BUILD_WAREHOUSE = union(
    f"SELECT '{name}' AS model, '{layer}' AS layer, count(*) AS row_count FROM ({statement})"
    for layer, models in _MODELS.items()
    for name, statement in models.items()
)

_UPSERT_COLUMNS = (
    "birthdate deathdate gender marital_status city zip healthcare_expenses".split()
)

UPSERT_DIM_PATIENTS = f"""
SELECT patient_key, {", ".join(_UPSERT_COLUMNS)}, run_id, loaded_at,
    CASE WHEN bool_and(is_new) OVER (PARTITION BY patient_key) THEN 'inserted'
         WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, run_id = (SELECT max(run_id) FROM patients) AS is_new FROM {PATIENT_VERSIONS})
QUALIFY row_number() OVER (
    PARTITION BY patient_key
    ORDER BY loaded_at DESC, run_id DESC, {", ".join(f"{name} DESC NULLS LAST" for name in _UPSERT_COLUMNS)}
) = 1
"""

REFRESH_MONTHLY_TRENDS = f"""
SELECT date_trunc('month', start_ts)::DATE AS appointment_month, encounter_class, count(*) AS appointment_count,
    sum(claim) AS total_claim_cost, sum(claim)::DOUBLE / count(claim) AS avg_claim_cost,
    count(*) FILTER (WHERE run_id = (SELECT max(run_id) FROM encounters)) AS new_appointments
FROM {TYPED_ENCOUNTERS} GROUP BY ALL
"""

PATIENT_HISTORY = f"""
WITH snapshots AS (SELECT id AS patient_key, {_PATIENT_ATTRIBUTES} FROM {latest_records(PATIENTS, within="id, run_id")}),
versions AS (
    SELECT * FROM snapshots WHERE patient_key IS NOT NULL
    WINDOW runs AS (PARTITION BY patient_key ORDER BY run_id)
    QUALIFY row_number() OVER runs = 1
        OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER runs" for name in TRACKED_COLUMNS)}
)
SELECT patient_key, (row_number() OVER runs)::INT AS version_no, run_id AS valid_from_run,
    lead(run_id) OVER runs AS valid_to_run, valid_to_run IS NULL AS is_current, {", ".join(TRACKED_COLUMNS)}
FROM versions WINDOW runs AS (PARTITION BY patient_key ORDER BY run_id)
"""
