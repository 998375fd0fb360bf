"""Expected results of the `streams` jobs after their streams finish, expressed in DuckDB SQL."""

from gatehouse.datasets import ORGANIZATIONS
from gatehouse.plans.common_sql import (
    ARRIVALS_CTE,
    TYPED_ENCOUNTERS,
    count_where,
    landing_gate,
    latest_records,
)
from gatehouse.plans.monitoring_sql import LATEST_FIRST_ORDER
from gatehouse.plans.reporting_sql import CLINIC_WEEK_COLUMNS
from gatehouse.plans.warehouse_sql import PATIENT_VERSIONS

STREAM_LANDING_GATE = f"""
WITH {landing_gate()}
SELECT run_id, dataset, status, row_count, IF(status = 'VALID', row_count, 0) AS rows_loaded FROM gate
"""

STREAM_DELIVERY_DEADLINES = f"""
WITH {ARRIVALS_CTE}
SELECT run_id, {count_where("arrived_at <= sla_deadline")} AS on_time, {count_where("arrived_at > sla_deadline")} AS late,
    count(dataset) - count(arrived_at) AS absent, max(arrived_at) AS last_arrival
FROM run_schedule LEFT JOIN arrivals USING (run_id) GROUP BY run_id
"""

STREAM_FACT_APPEND = f"""
SELECT run_id, count(*) AS raw_rows, count(*) AS fact_rows, count(DISTINCT id) AS distinct_encounters,
    min(start_ts) AS first_start, max(start_ts) AS last_start, sum(claim) AS total_claim_cost
FROM {TYPED_ENCOUNTERS} GROUP BY run_id
"""

_PATIENT_OUTPUT_COLUMNS = (
    "birthdate deathdate gender city state zip healthcare_coverage".split()
)

STREAM_PATIENT_UPSERT = f"""
SELECT patient_key, {", ".join(_PATIENT_OUTPUT_COLUMNS)}, run_id, loaded_at, count(*) OVER (PARTITION BY patient_key) AS rows_seen
FROM {PATIENT_VERSIONS}
QUALIFY row_number() OVER (
    PARTITION BY patient_key
    ORDER BY loaded_at DESC, run_id DESC, {", ".join(f"{name} DESC NULLS LAST" for name in _PATIENT_OUTPUT_COLUMNS)}
) = 1
"""

STREAM_CLINIC_ACTIVITY = f"""
SELECT {CLINIC_WEEK_COLUMNS},
    count(*) FILTER (WHERE v.loaded_at >= date_trunc('week', start_ts) + INTERVAL 14 DAY) AS late_count
FROM {TYPED_ENCOUNTERS} v JOIN {latest_records(ORGANIZATIONS)} o ON o.id = v.organization GROUP BY ALL
"""

STREAM_RUN_STATUS = f"""
SELECT run_id, stage, dataset, status, row_count, recorded_at,
    count(*) OVER (PARTITION BY run_id, stage, dataset) AS entries
FROM run_audit QUALIFY row_number() OVER (PARTITION BY run_id, stage, dataset ORDER BY {LATEST_FIRST_ORDER}) = 1
"""
