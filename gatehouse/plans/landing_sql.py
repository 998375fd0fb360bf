"""DuckDB SQL equivalents of the `landing` jobs."""

from gatehouse.datasets import DATASETS, ENCOUNTERS, Dataset, header_name
from gatehouse.plans.common_sql import (
    LANDED_CTES,
    csv_rules,
    union_per_dataset,
    count_where,
    instant,
    joined,
    landing_gate,
    missing,
    missing_or_blank,
    quoted_list,
    union,
    is_uuid,
)

_PATIENT_COLUMNS = "id birthdate deathdate first_name last_name marital gender address city zip income".split()

READ_LANDING_PATIENTS = f"""
WITH {LANDED_CTES}
SELECT run_id, line_no, {", ".join(f"IF({missing(name)}, NULL, {name}) AS {name}" for name in _PATIENT_COLUMNS)}
FROM landed_patients
"""

UNPACK_EXPORT = f"""
WITH {LANDED_CTES}
SELECT run_id, dataset, (SELECT count(*) FROM records WHERE file_id = files.file_id) AS row_count, parseable AS unpacked
FROM files
"""

MALFORMED_RECORDS = f"""
WITH {LANDED_CTES}
SELECT run_id, dataset, line_no, IF(fields IS NULL, 'broken_quote', 'too_many_fields') AS reason,
    len(names)::INT AS header_fields, len(fields)::INT AS record_fields, line
FROM records WHERE malformed
"""


def _check_outcomes_sql(dataset: Dataset) -> str:
    def count_if_present(column: str, count_expr: str) -> str:
        return f"IF(list_contains(any_value(names), '{header_name(column)}'), {count_expr}, 0)"

    key_expr = ", ".join(f"IF({missing(name)}, NULL, {name})" for name in dataset.key)
    duplicate_headers = "list_filter(any_value(names), lambda n, i: list_position(any_value(names), n) < i)"
    violation_counts = {
        "schema": f"len(list_distinct(any_value(lacking || undeclared) || {duplicate_headers}))",
        "mandatory_fields": " + ".join(
            count_if_present(c, count_where(f"is_record AND {missing_or_blank(c)}"))
            for c in dataset.mandatory
        ),
        "id_format": (
            count_if_present("id", count_where(f"is_record AND NOT {is_uuid('id')}"))
            if dataset.has_id
            else "0"
        ),
        "allowed_values": " + ".join(
            f"count(DISTINCT {c}) FILTER (WHERE NOT {missing(c)} AND {c} NOT IN ({quoted_list(values)}))"
            for c, values in dataset.allowed.items()
        )
        or "0",
        "chronology": count_where(
            " > ".join(map(instant, dataset.ordered_pair)) or "false"
        ),
        "duplicates": (
            f"count(DISTINCT id) FILTER (WHERE sharing > 1 AND NOT {missing('id')})"
            if dataset.has_id
            else count_where("sharing > 1")
        ),
        "row_count_sanity": "1",
    }
    outcomes = ", ".join(
        f"{{'check_name': '{check}', 'passed': NOT ({failed}), 'n_bad': IF({failed}, {violation_counts[check]}, 0)::BIGINT}}"
        for check, failed in csv_rules(dataset).items()
    )
    return f"""SELECT run_id, dataset, unnest(outcomes, recursive := true) FROM (
        SELECT files.run_id, dataset, [{outcomes}] AS outcomes
        FROM files LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY file_id, {key_expr}) AS sharing
                              FROM landed_{dataset.name}) USING (file_id)
        WHERE parseable AND dataset = '{dataset.name}' GROUP BY files.run_id, dataset)"""


# Omits the check report's error messages, since their exact wording is unspecified.
LANDING_CHECK_OUTCOMES = f"""
WITH {LANDED_CTES}
SELECT run_id, dataset, 'parseability' AS check_name, parseable AS passed, (NOT parseable)::BIGINT AS n_bad FROM files
UNION ALL {union_per_dataset(_check_outcomes_sql)}
"""

_ORPHAN_COUNTS = union(
    f"""SELECT child.file_id, (
            SELECT count(*) FROM landed_{d.name} c WHERE c.file_id = child.file_id AND IF(
                {missing(f"c.{fk.column}")}, {not fk.optional},
                NOT EXISTS (FROM landed_{fk.parent} p WHERE p.run_id = c.run_id AND p.id = c.{fk.column}))
        ) AS orphans
        FROM files child JOIN files parent USING (run_id)
        WHERE child.dataset = '{d.name}' AND list_contains(child.names, '{header_name(fk.column)}')
          AND parent.dataset = '{fk.parent}' AND parent.parseable AND list_contains(parent.names, 'Id')"""
    for d in DATASETS
    for fk in d.foreign_keys
)

PROFILE_EXPORT = f"""
WITH {LANDED_CTES}, orphans AS ({_ORPHAN_COUNTS}),
sized AS (SELECT *, (SELECT count(*) FROM records WHERE file_id = files.file_id) AS row_count FROM files)
SELECT run_id, dataset, {joined("lacking")} AS missing_columns, {joined("undeclared")} AS unexpected_columns,
    row_count, row_count BETWEEN min_rows AND max_rows AS in_bounds,
    (SELECT sum(orphans)::BIGINT FROM orphans WHERE file_id = sized.file_id) AS orphan_references
FROM sized WHERE parseable
"""

PREVALIDATE_LANDING = f"""
WITH {landing_gate()}
SELECT run_id, dataset, status, row_count, failed_checks,
    IF(status = 'REJECTED' AND file_id IS NOT NULL, 'quarantine/' || run_id || '/' || dataset || '.csv', NULL)
        AS quarantine_path
FROM gate
"""

PREVALIDATE_EXPECTATIONS = f"""
WITH {landing_gate(strict=False)}
SELECT run_id, dataset, status, row_count, failed_checks FROM gate
"""

QUARANTINE_REJECTED_FILES = f"""
WITH {landing_gate()}
SELECT run_id, dataset, line_no, line
FROM gate JOIN (SELECT * FROM landing_lines UNION ALL SELECT file_id, NULL, header FROM landing_files) USING (file_id)
WHERE status = 'REJECTED'
"""

_NULL_COUNTS = union_per_dataset(
    lambda d: f"SELECT file_id, {' + '.join(f'({c} IS NULL)::INT' for c in d.columns)} AS n FROM loaded_{d.name}"
)

LOAD_RAW = f"""
WITH {landing_gate()}
SELECT run_id, dataset, IF(status = 'VALID', 'SUCCESS', status) AS status,
    count(n) AS rows_loaded, coalesce(sum(n), 0)::BIGINT AS null_values
FROM gate LEFT JOIN ({_NULL_COUNTS}) USING (file_id) GROUP BY ALL
"""

# Omits the raw encounters table's load timestamp, since it depends on the wall clock.
LOADED_ENCOUNTER_TEXT = f"""
WITH {landing_gate()}
SELECT run_id, {", ".join(ENCOUNTERS.columns)} FROM loaded_encounters
"""

_DIMENSION_SOURCES = {
    "dim_clinics": "organizations",
    "dim_providers": "providers",
    "dim_payers": "payers",
    "dim_patients": "patients",
}

RELOAD_RUNS_APPEND = f"""
WITH {landing_gate()}
SELECT 'fct_appointments' AS mart, count(*) AS raw_rows_first, count(*) AS mart_rows_first,
    2 * count(*) AS raw_rows_second, 2 * count(*) AS mart_rows_second FROM loaded_encounters
UNION ALL SELECT 'conditions_detail', count(*), count(*), 2 * count(*), 2 * count(*) FROM loaded_conditions
UNION ALL
""" + union(
    f"SELECT '{mart}', count(*), count(DISTINCT id), 2 * count(*), count(DISTINCT id) FROM loaded_{source}"
    for mart, source in _DIMENSION_SOURCES.items()
)
