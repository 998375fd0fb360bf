"""DuckDB reference queries for the jobs in `assurance`."""

from gatehouse.datasets import (
    DATASET_NAMES,
    ENCOUNTER_CLASSES,
    ENCOUNTERS,
    IDENTITY_COLUMNS,
    PATIENTS,
)
from gatehouse.plans import warehouse_sql
from gatehouse.plans.common_sql import (
    INVALID_METRIC,
    VIOLATION_CONDITIONS,
    TYPED_ENCOUNTERS,
    all_runs,
    count_where,
    concat_matching_names,
    missing,
    parse_number,
    quoted_list,
    union,
)

_PATIENT_EXISTS = "EXISTS (FROM patients p WHERE p.id = v.patient)"

POSTVALIDATE_WAREHOUSE = f"""
WITH visits AS MATERIALIZED {TYPED_ENCOUNTERS}, runs AS {all_runs()},
observations(run_id, rule, observed) AS (
    SELECT run_id, 'no_orphan_keys', (SELECT count(*) FROM visits v WHERE NOT {_PATIENT_EXISTS}) FROM runs
    UNION ALL SELECT run_id, unnest(['no_phi_columns', 'no_duplicate_natural_keys', 'reconciliation']), 0 FROM runs
    UNION ALL SELECT run_id, 'row_count_bounds', (SELECT count(*) FROM visits) FROM runs
    UNION ALL SELECT run_id, 'freshness', (SELECT count(*) FROM visits WHERE run_id = runs.run_id) FROM runs
    UNION ALL SELECT run_id, 'metric_validity', (SELECT count(*) FROM visits WHERE {INVALID_METRIC}) FROM runs
    UNION ALL
    SELECT run_id, 'categorical_conformance', (SELECT count(*) FROM visits WHERE {VIOLATION_CONDITIONS["bad_class"]}) FROM runs
)
SELECT *, bool_and(passed) OVER (PARTITION BY run_id) AS trusted
FROM (SELECT *, rule = 'row_count_bounds' OR (rule = 'freshness') = (observed > 0) AS passed FROM observations)
"""

_RUN_FAILURE_CONDITIONS = {
    "no_orphan_keys": "orphan_rows > 0",
    "metric_validity": f"{count_where(INVALID_METRIC)} > 0",
    "categorical_conformance": "bad_class_rows > 0",
    "freshness": "fact_rows = 0",
}
_VIOLATION_COUNTS = ", ".join(
    f"{count_where(condition)} AS {'bad_class_rows' if name == 'bad_class' else name}"
    for name, condition in VIOLATION_CONDITIONS.items()
)

POSTVALIDATE_RUN_SCOPED = f"""
SELECT run_id, count(loaded_at) AS fact_rows, {count_where("orphaned")} AS orphan_rows, {_VIOLATION_COUNTS},
    {concat_matching_names(_RUN_FAILURE_CONDITIONS)} AS failed_rules, failed_rules IS NULL AS trusted
FROM {all_runs([ENCOUNTERS, PATIENTS])}
LEFT JOIN (SELECT *, patient IS NOT NULL AND NOT {_PATIENT_EXISTS} AS orphaned FROM {TYPED_ENCOUNTERS} v) USING (run_id)
GROUP BY run_id
"""

_NEGATIVE_VALUE_COUNT = " + ".join(
    count_where(f"{parse_number(column)} < 0")
    for column in ("base_encounter_cost", "total_claim_cost", "payer_coverage")
)

# Compare as both types: DECIMAL catches differences below DOUBLE precision, and DOUBLE handles DECIMAL overflow.
_OVER_COVERED = "({})".format(
    " OR ".join(
        f"{parse_number('payer_coverage', sql_type)} > {parse_number('total_claim_cost', sql_type)}"
        for sql_type in ("DOUBLE", "DECIMAL(38, 18)")
    )
)

POSTVALIDATE_RAW_FILES = f"""
SELECT *, orphan_rows + duplicate_patient_rows + negative_values + over_covered + bad_classes = 0 AS passed
FROM (
    SELECT run_id,
        (SELECT count(*) FROM encounters v
         WHERE v.run_id = runs.run_id AND v.run_id IN (SELECT run_id FROM patients) AND (
            {missing("patient")} OR NOT EXISTS (FROM patients p WHERE p.run_id = v.run_id AND p.id = v.patient))
        ) AS orphan_rows,
        (SELECT count(*)
         FROM (FROM patients QUALIFY count(*) OVER (PARTITION BY run_id, IF({missing("id")}, NULL, id)) > 1)
         WHERE run_id = runs.run_id) AS duplicate_patient_rows,
        (SELECT {_NEGATIVE_VALUE_COUNT} FROM encounters WHERE run_id = runs.run_id) AS negative_values,
        (SELECT count(*) FROM encounters
         WHERE run_id = runs.run_id AND {_OVER_COVERED}) AS over_covered,
        (SELECT count(DISTINCT encounterclass) FROM encounters WHERE run_id = runs.run_id
         AND NOT {missing("encounterclass")} AND encounterclass NOT IN ({quoted_list(ENCOUNTER_CLASSES)})) AS bad_classes
    FROM {all_runs([ENCOUNTERS, PATIENTS])} runs
)
"""

_MARTS = {
    "fct_appointments": warehouse_sql.FCT_APPOINTMENTS,
    "conditions_detail": warehouse_sql.CONDITIONS_DETAIL,
    "dim_patients": warehouse_sql.DIM_PATIENTS,
    "dim_providers": warehouse_sql.DIM_PROVIDERS,
    "dim_clinics": warehouse_sql.DIM_CLINICS,
    "dim_payers": warehouse_sql.DIM_PAYERS,
}

PHI_COLUMN_SCAN = union(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name,
        string_agg(lower(column_name), ',' ORDER BY lower(column_name)) AS phi_columns,
        count(*)::INT AS phi_count, layer = 'raw' OR phi_count = 0 AS passed
        FROM (DESCRIBE {query}) WHERE lower(column_name) IN ({quoted_list(IDENTITY_COLUMNS)})"""
    for layer, tables in (
        ("raw", {name: f"FROM {name}" for name in DATASET_NAMES}),
        ("mart", _MARTS),
    )
    for name, query in tables.items()
)

# (dimension, primary key, raw table, foreign key column in encounters)
_DIMENSIONS = (
    ("dim_patients", "patient_key", "patients", "patient"),
    ("dim_providers", "provider_key", "providers", "provider"),
    ("dim_clinics", "clinic_key", "organizations", "organization"),
    ("dim_payers", "payer_key", "payers", "payer"),
)
_PRIMARY_KEYS = [
    ("fct_appointments", "encounter_id"),
    *(dimension[:2] for dimension in _DIMENSIONS),
]
_NOT_NULL_COLUMNS = [
    *_PRIMARY_KEYS,
    ("fct_appointments", "patient_key"),
    ("conditions_detail", "encounter_id"),
    ("conditions_detail", "patient_key"),
]
_FOREIGN_KEYS = [
    *(("fct_appointments", key, parent) for parent, key, _, _ in _DIMENSIONS),
    ("conditions_detail", "encounter_id", "fct_appointments"),
]
_FAILING_ROW_QUERIES = [
    *(
        (m, c, "unique", f"SELECT {c} FROM {m} GROUP BY {c} HAVING count({c}) > 1")
        for m, c in _PRIMARY_KEYS
    ),
    *((m, c, "not_null", f"FROM {m} WHERE {c} IS NULL") for m, c in _NOT_NULL_COLUMNS),
    *(
        (
            m,
            c,
            "relationships",
            f"FROM {m} ANTI JOIN {p} USING ({c}) WHERE {c} IS NOT NULL",
        )
        for m, c, p in _FOREIGN_KEYS
    ),
]

MODEL_TESTS = "WITH {}\n{}".format(
    ", ".join(f"{name} AS ({query})" for name, query in _MARTS.items()),
    union(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, count(*) AS failures,
            failures = 0 AS passed FROM ({query})"""
        for model, column, test, query in _FAILING_ROW_QUERIES
    ),
)

ORPHAN_APPOINTMENTS = union(
    f"""SELECT run_id, id AS encounter_id, '{name}' AS dimension, {column} AS orphan_key FROM encounters v
        WHERE NOT EXISTS (FROM {table} d WHERE d.id = v.{column}) AND ({column} IS NOT NULL OR {table == "patients"})"""
    for name, _, table, column in _DIMENSIONS
)

INVALID_FACT_ROWS = f"""
SELECT run_id, id AS encounter_id, encounter_class, start_ts, stop_ts, base AS base_encounter_cost,
    claim AS total_claim_cost, coverage AS payer_coverage, {concat_matching_names(VIOLATION_CONDITIONS)} AS faults
FROM {TYPED_ENCOUNTERS} WHERE faults IS NOT NULL
"""

REPEATED_ENCOUNTERS = f"""
SELECT id AS encounter_id, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    first(claim ORDER BY loaded_at DESC, claim DESC NULLS LAST) AS latest_claim,
    (coalesce(sum(claim), 0) - coalesce(latest_claim, 0))::DECIMAL(38, 2) AS excess_claim
FROM {TYPED_ENCOUNTERS} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

# The rows scored by `expected_claim_cost`, each with the median-markup baseline that the model must outperform.
MEDIAN_MARKUP_CLAIMS = f"""
WITH usable AS (
    SELECT *, run_id IN (SELECT DISTINCT run_id FROM encounters ORDER BY run_id DESC LIMIT 4) AS scored
    FROM {TYPED_ENCOUNTERS} WHERE base > 0 AND claim > 0
)
SELECT run_id, id AS encounter_id, claim AS total_claim_cost,
    base * (SELECT median(claim / base) FROM usable WHERE NOT scored) AS guess
FROM usable WHERE scored AND EXISTS (FROM usable WHERE NOT scored)
"""
