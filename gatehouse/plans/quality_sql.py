"""DuckDB SQL equivalents of the `quality` jobs."""

from gatehouse.datasets import (
    CONDITIONS,
    DATASETS,
    ENCOUNTER_CLASSES,
    ENCOUNTERS,
    SNAPSHOT_DATASETS,
    Dataset,
)
from gatehouse.plans.common_sql import (
    DECLARED_DATASETS_CTE,
    all_runs,
    amount,
    blank,
    trim_to_null,
    union_per_dataset,
    count_where,
    instant,
    concat_matching_names,
    missing,
    missing_or_blank,
    quoted_list,
    record_rules,
    table_gate_ctes,
    time,
    union,
    is_uuid,
)


def _with_key_count(dataset: Dataset, is_missing=missing) -> str:
    """Build a subquery that adds each row's key (missing parts as empty strings) and that key's row count per run."""
    key_expr = "[{}]".format(
        ", ".join(f"IF({is_missing(name)}, '', {name})" for name in dataset.key)
    )
    return f"(SELECT *, {key_expr} AS key, count(*) OVER (PARTITION BY run_id, {key_expr}) AS sharing FROM {dataset.name})"


CHECK_MANDATORY_FIELDS = union(
    f"""SELECT '{d.name}' AS dataset, run_id, '{name}' AS column_name, count(*) AS row_count,
        {count_where(missing_or_blank(name))} AS bad_rows, bad_rows = 0 AS passed FROM {d.name} GROUP BY run_id"""
    for d in DATASETS
    for name in d.mandatory
)

CHECK_ID_FORMAT = union(
    f"""SELECT '{d.name}' AS dataset, run_id, count(*) AS row_count, {count_where("NOT " + is_uuid("id"))} AS malformed_rows,
        {count_where(missing("id"))} AS missing_rows, malformed_rows = 0 AS passed FROM {d.name} GROUP BY run_id"""
    for d in DATASETS
    if d.has_id
)

CHECK_ALLOWED_VALUES = union(
    f"""SELECT '{d.name}' AS dataset, run_id, '{name}' AS column_name, {name} AS bad_value, count(*) AS bad_rows
        FROM {d.name} WHERE NOT {missing(name)} AND {name} NOT IN ({quoted_list(values)}) GROUP BY ALL"""
    for d in DATASETS
    for name, values in d.allowed.items()
)

CHECK_CHRONOLOGY = union(
    f"""SELECT '{d.name}' AS dataset, run_id, count(*) AS row_count, count(reversed) AS compared_rows,
        {count_where("reversed")} AS violations, violations = 0 AS passed
        FROM (SELECT run_id, {" > ".join(map(instant, d.ordered_pair))} AS reversed FROM {d.name}) GROUP BY run_id"""
    for d in DATASETS
    if d.ordered_pair
)

CHECK_DUPLICATES = union_per_dataset(
    lambda d: f"""SELECT '{d.name}' AS dataset, run_id, {count_where("sharing > 1")} AS duplicate_rows,
        count(DISTINCT key) FILTER (WHERE sharing > 1 AND key <> ['']) AS duplicate_keys, duplicate_rows = 0 AS passed
        FROM {_with_key_count(d)} GROUP BY run_id"""
)

_FILE_ROW_COUNTS = union_per_dataset(
    lambda d: f"""SELECT '{d.name}' AS dataset, run_id, count(loaded_at) AS row_count
        FROM runs LEFT JOIN {d.name} USING (run_id) GROUP BY run_id"""
)

CHECK_ROW_COUNTS = f"""
WITH {DECLARED_DATASETS_CTE}, runs AS {all_runs()}
SELECT dataset, run_id, row_count, min_rows, max_rows, row_count BETWEEN min_rows AND max_rows AS passed,
    avg(row_count) OVER (PARTITION BY dataset) AS mean_rows
FROM ({_FILE_ROW_COUNTS}) JOIN declared USING (dataset)
"""


def _expectations(dataset: Dataset) -> list[tuple[str, str, str]]:
    def all_present(*columns: str) -> str:
        return " AND ".join(f"NOT {missing_or_blank(name)}" for name in columns)

    pair = dataset.ordered_pair
    return [
        *(
            ("not_null", name, count_where(missing_or_blank(name)))
            for name in dataset.mandatory
        ),
        *(
            [
                (
                    "match_regex",
                    "id",
                    count_where(f"{all_present('id')} AND NOT {is_uuid('id')}"),
                )
            ]
            if dataset.has_id
            else []
        ),
        *(
            (
                "in_set",
                name,
                count_where(
                    f"{all_present(name)} AND {name} NOT IN ({quoted_list(values)})"
                ),
            )
            for name, values in dataset.allowed.items()
        ),
        *(
            [
                (
                    "pair_order",
                    ",".join(pair),
                    count_where(f"{all_present(*pair)} AND {' > '.join(pair)}"),
                )
            ]
            if pair
            else []
        ),
        (
            "unique",
            ",".join(dataset.key),
            count_where("sharing > 1 AND list_max(key) <> ''"),
        ),
        (
            "row_count",
            "*",
            f"(count(*) NOT BETWEEN {dataset.min_rows} AND {dataset.max_rows})::BIGINT",
        ),
    ]


EXPECTATION_SUITE = union(
    f"""SELECT '{d.name}' AS dataset, run_id, '{name}' AS expectation, '{target}' AS target,
        {count_expr} AS unexpected_count, unexpected_count = 0 AS success
        FROM {_with_key_count(d, missing_or_blank)} GROUP BY run_id"""
    for d in DATASETS
    for name, target, count_expr in _expectations(d)
)

VALIDATION_POLICY_PARITY = """
SELECT *, strict_failed IS NOT DISTINCT FROM expectation_failed AS same_checks,
    (strict_failed IS NULL) = (expectation_failed IS NULL) AS same_verdict
FROM ({})
""".format(
    union_per_dataset(
        lambda d: f"""SELECT '{d.name}' AS dataset, run_id, {concat_matching_names(record_rules(d))} AS strict_failed,
            {concat_matching_names(record_rules(d, strict=False))} AS expectation_failed
            FROM (SELECT *, true AS is_record FROM {d.name}) GROUP BY run_id"""
    )
)

MARK_DUPLICATE_CONDITIONS = f"""
SELECT run_id, patient, encounter, code, start_time, stop_time, description, sharing AS group_size
FROM {_with_key_count(CONDITIONS)} WHERE sharing > 1
"""

_ENCOUNTER_FAILURE_CONDITIONS = {
    "mandatory_fields": " OR ".join(map(missing_or_blank, ENCOUNTERS.mandatory)),
    "id_format": f"NOT {is_uuid('id')}",
    "allowed_values": f"NOT {missing('encounterclass')} AND encounterclass NOT IN ({quoted_list(ENCOUNTER_CLASSES)})",
    "chronology": f"{instant('stop_time')} < {instant('start_time')}",
    "duplicates": "sharing > 1",
}

FAILING_ENCOUNTER_ROWS = f"""
SELECT run_id, id, start_time, stop_time, patient, encounterclass, {concat_matching_names(_ENCOUNTER_FAILURE_CONDITIONS)} AS failed_checks
FROM {_with_key_count(ENCOUNTERS)} WHERE failed_checks IS NOT NULL
"""

REFERENTIAL_INTEGRITY_REPORT = union(
    f"""SELECT run_id, '{d.name}' AS child, '{fk.column}' AS column_name, '{fk.parent}' AS parent,
        {count_where("checked")} AS checked_rows, {count_where("checked AND NOT found")} AS orphan_rows,
        count(DISTINCT value) FILTER (WHERE NOT found) AS orphan_keys
        FROM (
            SELECT *, value IS NOT NULL OR {not fk.optional} AS checked,
                EXISTS (FROM {fk.parent} p WHERE p.run_id = c.run_id AND p.id = c.value) AS found
            FROM (SELECT run_id, IF({missing(fk.column)}, NULL, {fk.column}) AS value FROM {d.name}) c
        ) WHERE run_id IN (SELECT run_id FROM {fk.parent}) GROUP BY run_id"""
    for d in DATASETS
    for fk in d.foreign_keys
)

MISSING_VALUE_PROFILE = union_per_dataset(
    lambda d: f"""SELECT '{d.name}' AS dataset, column_name, count(*) AS row_count,
        {count_where("value IS NULL")} AS null_rows, {count_where("length(value) = 0")} AS empty_rows,
        {count_where("length(value) > 0 AND " + missing("value"))} AS marker_rows,
        {count_where(blank("value"))} AS blank_rows, {count_where("NOT " + missing_or_blank("value"))} AS present_rows
        FROM (SELECT unnest([{quoted_list(d.columns)}]) AS column_name, unnest([{", ".join(d.columns)}]) AS value
              FROM {d.name} delivered)
        GROUP BY column_name"""
)

_TYPED_COLUMNS = (
    ("encounters", time, ("start_time", "stop_time")),
    (
        "encounters",
        amount,
        ("base_encounter_cost", "total_claim_cost", "payer_coverage"),
    ),
    ("conditions", time, ("start_time", "stop_time")),
    ("patients", time, ("birthdate", "deathdate")),
    ("patients", amount, ("healthcare_expenses", "healthcare_coverage")),
)

CAST_LOSS_REPORT = union(
    f"""SELECT '{table}' AS dataset, run_id, '{name}' AS column_name, count(given) AS given_rows,
        count(given) FILTER (WHERE typed IS NULL) AS lost_rows,
        min({name}) FILTER (WHERE given IS NOT NULL AND typed IS NULL) AS first_lost
        FROM (SELECT *, {trim_to_null(name)} AS given, {parse(name)} AS typed FROM {table}) GROUP BY run_id"""
    for table, parse, columns in _TYPED_COLUMNS
    for name in columns
)

SNAPSHOT_TURNOVER = union_per_dataset(
    lambda d: f"""SELECT '{d.name}' AS dataset, run_id, previous_run_id, len(these) AS ids,
        len(list_filter(these, lambda id: NOT list_contains(those, id))) AS new_ids,
        len(list_filter(those, lambda id: NOT list_contains(these, id))) AS dropped_ids,
        dropped_ids / nullif(len(those), 0) AS dropped_share
        FROM (
            SELECT run_id, list(DISTINCT id) AS these, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
                lag(these, 1, []) OVER (ORDER BY run_id) AS those
            FROM {d.name} WHERE NOT {missing("id")} GROUP BY run_id
        )""",
    SNAPSHOT_DATASETS,
)

GATE_DELIVERED_HISTORY = f"""
WITH {table_gate_ctes()}
SELECT run_id, dataset, row_count, failed_checks, status FROM gate
"""

BACKFILL_SKIPPED_FILES = f"""
WITH {table_gate_ctes()}
SELECT *, IF(released_by IS NULL, 0, row_count) AS rows_backfilled FROM (
    SELECT run_id, dataset, blocked_by, row_count, (
        SELECT min(later.run_id) FROM gate later
        WHERE later.dataset = gate.dataset AND later.run_id > gate.run_id AND later.blocked_by IS NULL
    ) AS released_by
    FROM gate WHERE status = 'SKIPPED'
)
"""
