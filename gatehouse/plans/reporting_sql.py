"""Expected results of the `reporting` jobs, expressed in DuckDB SQL."""

from gatehouse.datasets import ENCOUNTERS, ORGANIZATIONS, PATIENTS, PAYERS, PROVIDERS
from gatehouse.plans.common_sql import (
    TYPED_ENCOUNTERS,
    trim_to_null,
    parse_date,
    latest_records,
    table_gate_ctes,
    typed_encounters,
)

_MEAN_CLAIM = "sum(claim)::DOUBLE / count(claim)"
_COVERAGE_RATIO = "IF(sum(claim) = 0, 0, sum(coverage)::DOUBLE / sum(claim)::DOUBLE)"

CLINIC_WEEK_COLUMNS = f"""o.id AS clinic_key, {trim_to_null("o.name")} AS clinic_name,
    date_trunc('week', start_ts)::DATE AS appointment_week, count(*) AS appointment_count,
    sum(claim) AS total_claim_cost"""

RPT_CLINIC_ACTIVITY = f"""
SELECT {CLINIC_WEEK_COLUMNS} FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(ORGANIZATIONS)} o ON o.id = v.organization GROUP BY ALL
"""

RPT_PROVIDER_WORKLOAD = f"""
SELECT p.id AS provider_key, {trim_to_null("p.name")} AS provider_name, {trim_to_null("p.speciality")} AS speciality,
    count(*) AS appointment_count, {_MEAN_CLAIM} AS avg_claim_cost,
    min(start_ts) AS first_appointment, max(start_ts) AS last_appointment
FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(PROVIDERS)} p ON p.id = v.provider GROUP BY ALL
"""

RPT_PAYER_COVERAGE = f"""
SELECT p.id AS payer_key, {trim_to_null("p.name")} AS payer_name, upper({trim_to_null("p.ownership")}) AS ownership,
    count(*) AS appointment_count, sum(claim) AS total_claim_cost, sum(coverage) AS total_payer_coverage,
    {_COVERAGE_RATIO} AS coverage_ratio
FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(PAYERS)} p ON p.id = v.payer GROUP BY ALL
"""

RPT_MONTHLY_TRENDS = f"""
SELECT date_trunc('month', start_ts)::DATE AS appointment_month, encounter_class, count(*) AS appointment_count,
    sum(claim) AS total_claim_cost, {_MEAN_CLAIM} AS avg_claim_cost
FROM {TYPED_ENCOUNTERS} GROUP BY ALL
"""

RPT_TOP_DIAGNOSES = f"""
SELECT {trim_to_null("code")} AS condition_code, {trim_to_null("description")} AS condition_description,
    count(*) AS diagnosis_count, count(DISTINCT patient) AS distinct_patients
FROM conditions GROUP BY ALL ORDER BY diagnosis_count DESC
"""


def _loaded_rows(table: str) -> str:
    return f"(FROM {table} WHERE run_id IN (SELECT run_id FROM gate WHERE dataset = '{table}' AND status = 'VALID'))"


GATED_CLINIC_ACTIVITY = f"""
WITH {table_gate_ctes([*ENCOUNTERS.depends_on, ENCOUNTERS])}
SELECT {CLINIC_WEEK_COLUMNS}
FROM {typed_encounters(_loaded_rows("encounters"))} v
JOIN {latest_records(ORGANIZATIONS, _loaded_rows("organizations"))} o ON o.id = v.organization GROUP BY ALL
"""

APPOINTMENTS_BY_CLINIC = f"""
SELECT {trim_to_null("o.name")} AS clinic_name, count(*) AS appointments
FROM encounters v JOIN {latest_records(ORGANIZATIONS)} o ON o.id = v.organization GROUP BY ALL ORDER BY appointments DESC
"""

PROVIDER_APPOINTMENTS_FOR_RUN = f"""
SELECT {trim_to_null("p.name")} AS provider_name, count(*) AS appointments
FROM encounters v JOIN {latest_records(PROVIDERS)} p ON p.id = v.provider
WHERE v.run_id = (SELECT max(run_id) FROM encounters) GROUP BY ALL ORDER BY appointments DESC
"""

PAYER_MIX = f"""
SELECT *, total_claimed::DOUBLE / nullif(sum(total_claimed) OVER (), 0)::DOUBLE AS claim_share FROM (
    SELECT {trim_to_null("p.name")} AS payer_name, count(*) AS appointments, sum(coverage) AS total_covered,
        sum(claim) AS total_claimed
    FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(PAYERS)} p ON p.id = v.payer GROUP BY ALL
) ORDER BY appointments DESC
"""

_OVERVIEW_METRICS = f"""count(*) AS appointment_count, count(DISTINCT patient) AS distinct_patients,
    count(DISTINCT provider) AS distinct_providers, count(DISTINCT organization) AS distinct_clinics,
    sum(claim) AS total_claim_cost, sum(coverage) AS total_payer_coverage, {_MEAN_CLAIM} AS avg_claim_cost,
    {_COVERAGE_RATIO} AS coverage_ratio"""

EXECUTIVE_OVERVIEW = f"""
WITH visits AS {TYPED_ENCOUNTERS}
SELECT 'all' AS period, {_OVERVIEW_METRICS} FROM visits
UNION ALL
SELECT coalesce(strftime(start_ts, '%Y-%m'), 'unknown') AS period, {_OVERVIEW_METRICS} FROM visits GROUP BY period
"""

PROVIDER_RANKING = f"""
SELECT *, rank() OVER (ORDER BY appointment_count DESC) AS network_rank,
    rank() OVER (PARTITION BY clinic_key ORDER BY appointment_count DESC) AS clinic_rank
FROM (
    SELECT p.id AS provider_key, {trim_to_null("p.name")} AS provider_name, p.organization AS clinic_key,
        count(*) AS appointment_count, {_MEAN_CLAIM} AS avg_claim_cost
    FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(PROVIDERS)} p ON p.id = v.provider GROUP BY ALL
)
"""

TOP_DIAGNOSES_BY_CLINIC = f"""
SELECT clinic_key, clinic_name,
    row_number() OVER (PARTITION BY clinic_key ORDER BY diagnosis_count DESC, condition_code)::INT AS diagnosis_rank,
    condition_code, diagnosis_count, distinct_patients
FROM (
    SELECT o.id AS clinic_key, {trim_to_null("o.name")} AS clinic_name, {trim_to_null("c.code")} AS condition_code,
        count(*) AS diagnosis_count, count(DISTINCT c.patient) AS distinct_patients
    FROM conditions c JOIN (SELECT DISTINCT id, organization FROM encounters) v ON v.id = c.encounter
    JOIN {latest_records(ORGANIZATIONS)} o ON o.id = v.organization
    WHERE condition_code IS NOT NULL GROUP BY ALL
) QUALIFY diagnosis_rank <= 5
"""

UTILIZATION_BY_PATIENT_GROUP = f"""
SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 44 THEN '18-44'
            WHEN age BETWEEN 45 AND 64 THEN '45-64' WHEN age > 64 THEN '65+' ELSE 'unknown' END AS age_band,
    gender, ownership, count(*) AS appointment_count, count(DISTINCT patient) AS distinct_patients,
    sum(claim) AS total_claim_cost
FROM (
    SELECT patient, claim, upper({trim_to_null("p.gender")}) AS gender, upper({trim_to_null("i.ownership")}) AS ownership,
        {parse_date("p.birthdate")} AS born,
        year(start_ts) - year(born) - (strftime(start_ts, '%m%d') < strftime(born, '%m%d'))::INT AS age
    FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(PATIENTS)} p ON p.id = v.patient LEFT JOIN {latest_records(PAYERS)} i ON i.id = v.payer
) GROUP BY ALL
"""

# The exact counts that `approx_diagnosis_patients` estimates.
EXACT_DIAGNOSIS_PATIENTS = f"""
SELECT {trim_to_null("code")} AS condition_code, run_id, count(*) AS diagnosis_count, count(DISTINCT patient) AS patients
FROM conditions GROUP BY GROUPING SETS ((condition_code, run_id), (condition_code))
"""
