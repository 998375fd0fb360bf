"""Shared SQL fragments for the DuckDB reference queries that accompany each job module.

The queries serve as an independent test oracle. They share only the dataset definitions with the
Spark code, and they favour readability over performance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from gatehouse.datasets import (
    DATASETS,
    ENCOUNTER_CLASSES,
    ENCOUNTERS,
    Dataset,
    header_name,
    header_names,
)
from gatehouse.functions.text import MISSING_MARKERS


def quoted_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def union_per_dataset(
    build_query: Callable[[Dataset], str], datasets: Iterable[Dataset] = DATASETS
) -> str:
    return union(build_query(dataset) for dataset in datasets)


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {case_exprs}), '')"


def joined(list_expr: str, separator: str = ",") -> str:
    return f"list_aggregate({list_expr}, 'string_agg', '{separator}')"


def trim_to_null(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def missing(text: str) -> str:
    return f"(coalesce({text}, '') IN ('', {quoted_list(MISSING_MARKERS)}))"


def blank(text: str) -> str:
    return rf"regexp_full_match({text}, '[\t-\r\x{{85}}\p{{Z}}]+')"


def missing_or_blank(text: str) -> str:
    return f"({missing(text)} OR {blank(text)})"


def is_uuid(text: str) -> str:
    return f"regexp_full_match(coalesce({text}, ''), '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')"


def _offset_minutes(text: str) -> str:
    offset = rf"regexp_extract({text}, '([+-]\d\d:\d\d) *$', 1)"
    return f"coalesce(TRY_CAST({offset}[1:3] AS INT) * 60 + TRY_CAST({offset}[1] || {offset}[5:6] AS INT), 0)"


def time(text: str) -> str:
    value = f"trim({text}, ' ')"
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    return rf"""(CASE
        WHEN regexp_full_match({value}, '{iso_pattern}') AND {value}[1:4] <> '0000' AND abs({_offset_minutes(text)}) <= 1080
        THEN TRY_CAST(regexp_replace({value}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        WHEN regexp_full_match({value}, '\d\d/\d\d/\d{{4}}') AND {value}[7:10] <> '0000'
        THEN TRY_CAST({value}[7:10] || '-' || {value}[1:2] || '-' || {value}[4:5] AS TIMESTAMP)
    END)"""


def parse_date(text: str) -> str:
    return f"{time(text)}::DATE"


def instant(text: str) -> str:
    return f"({time(text)} - to_minutes({_offset_minutes(text)}))"


def parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""(CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') AND isfinite(TRY_CAST({text} AS DOUBLE))
        THEN TRY_CAST({text} AS {sql_type}) END)"""


def amount(text: str) -> str:
    return parse_number(text, "DECIMAL(18, 2)")


def parse_integer(text: str) -> str:
    return parse_number(text, "DECIMAL(38, 0)")


def latest_records(
    dataset: Dataset, source: str | None = None, within: str = "id"
) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("loaded_at", "run_id", *dataset.columns)
    )
    return f"(FROM {source or dataset.name} QUALIFY row_number() OVER (PARTITION BY {within} ORDER BY {order_by}) = 1)"


def typed_encounters(source: str = "encounters") -> str:
    return f"""(SELECT *, {time("start_time")} AS start_ts, {time("stop_time")} AS stop_ts,
        lower({trim_to_null("encounterclass")}) AS encounter_class, {amount("base_encounter_cost")} AS base,
        {amount("total_claim_cost")} AS claim, {amount("payer_coverage")} AS coverage FROM {source})"""


TYPED_ENCOUNTERS = typed_encounters()
INVALID_METRIC = (
    "(base < 0 OR claim < 0 OR coverage < 0 OR coverage > claim OR stop_ts < start_ts)"
)
VIOLATION_CONDITIONS = {
    "negative_base": "base < 0",
    "negative_claim": "claim < 0",
    "negative_coverage": "coverage < 0",
    "over_covered": "coverage > claim",
    "negative_duration": "stop_ts < start_ts",
    "bad_class": f"encounter_class NOT IN ({quoted_list(ENCOUNTER_CLASSES)})",
}

DECLARED_DATASETS_CTE = "declared(dataset, headers, upstream, min_rows, max_rows) AS (VALUES {})".format(
    ", ".join(
        f"('{d.name}', [{quoted_list(d.headers)}], [{quoted_list(d.upstream)}]::VARCHAR[], "
        f"{d.min_rows}::BIGINT, {d.max_rows}::BIGINT)"
        for d in DATASETS
    )
)


def all_runs(datasets: Iterable[Dataset] = DATASETS) -> str:
    return "({})".format(
        " UNION ".join(f"SELECT run_id FROM {dataset.name}" for dataset in datasets)
    )


def record_rules(dataset: Dataset, strict: bool = True) -> dict[str, str]:
    """Map each record-level rule to an aggregate expression that is true when a file's rows violate it.

    The input must have an `is_record` column, which is null on the placeholder row of a file with no records.
    """
    is_missing = missing if strict else missing_or_blank

    def any_record_matches(*conditions: str) -> str:
        return (
            count_where("is_record AND ({})".format(" OR ".join(conditions) or "false"))
            + " > 0"
        )

    out_of_order = []
    if dataset.ordered_pair:
        start_column, end_column = dataset.ordered_pair
        string_comparison = f"NOT {is_missing(start_column)} AND NOT {is_missing(end_column)} AND {end_column} < {start_column}"
        out_of_order = [
            (
                f"{instant(end_column)} < {instant(start_column)}"
                if strict
                else string_comparison
            )
        ]
    key_expr = "[{}]".format(
        ", ".join(
            f"CASE WHEN {is_missing(name)} THEN '' ELSE {name} END"
            for name in dataset.key
        )
    )
    key_filter = "is_record" if strict else f"is_record AND list_max({key_expr}) <> ''"
    invalid_id = (
        f"NOT {is_uuid('id')}"
        if strict
        else f"NOT {is_uuid('id')} AND NOT {is_missing('id')}"
    )
    return {
        "mandatory_fields": any_record_matches(
            *map(missing_or_blank, dataset.mandatory)
        ),
        "id_format": any_record_matches(invalid_id) if dataset.has_id else "false",
        "allowed_values": any_record_matches(
            *(
                f"NOT {is_missing(name)} AND {name} NOT IN ({quoted_list(values)})"
                for name, values in dataset.allowed.items()
            )
        ),
        "chronology": any_record_matches(*out_of_order),
        "duplicates": f"{count_where(key_filter)} > count(DISTINCT {key_expr}) FILTER (WHERE {key_filter})",
        "row_count_sanity": f"count(is_record) NOT BETWEEN {dataset.min_rows} AND {dataset.max_rows}",
    }


_CASCADE_CTE = """gate AS MATERIALIZED (
    SELECT *, CASE WHEN failed_checks IS NOT NULL THEN 'REJECTED'
                   WHEN blocked_by IS NOT NULL THEN 'SKIPPED' ELSE 'VALID' END AS status
    FROM (
        SELECT judged.*, (
            SELECT string_agg(parent.dataset, ',' ORDER BY parent.dataset) FROM judged parent
            WHERE parent.run_id = judged.run_id AND parent.failed_checks IS NOT NULL
              AND list_contains(declared.upstream, parent.dataset)
        ) AS blocked_by
        FROM judged JOIN declared USING (dataset)
    )
)"""


def table_gate_ctes(datasets: Iterable[Dataset] = DATASETS) -> str:
    """Build CTEs ending in `gate`, which holds the validation result for each file in the raw string tables."""
    datasets = list(datasets)
    validation_query = union_per_dataset(
        lambda d: f"""SELECT run_id, '{d.name}' AS dataset, count(is_record) AS row_count,
            {concat_matching_names(record_rules(d))} AS failed_checks
            FROM runs LEFT JOIN (SELECT *, true AS is_record FROM {d.name}) USING (run_id) GROUP BY run_id""",
        datasets,
    )
    return f"{DECLARED_DATASETS_CTE}, runs AS {all_runs(datasets)}, judged AS MATERIALIZED ({validation_query}), {_CASCADE_CTE}"


def _fields(record: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",][^,]*|),'
    return f"""CASE WHEN regexp_full_match({record} || ',', '({field_pattern})*') THEN list_transform(
        regexp_extract_all({record} || ',', '{field_pattern}'),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE left(f, length(f) - 1) END) END"""


# `files` holds the landed files of declared datasets with their header names; `records` holds their parsed lines.
LANDED_CTES = f"""{DECLARED_DATASETS_CTE},
headed AS (
    SELECT *, CASE WHEN header <> '' THEN {_fields("header")} END AS names
    FROM landing_files JOIN declared USING (dataset)
),
records AS MATERIALIZED (
    SELECT *, fields IS NULL OR len(fields) > len(names) AS malformed
    FROM (SELECT file_id, run_id, dataset, names, line_no, line, {_fields("line")} AS fields
          FROM headed JOIN landing_lines USING (file_id) WHERE line <> '' AND names IS NOT NULL)
),
files AS MATERIALIZED (
    SELECT *, names IS NOT NULL AND file_id NOT IN (SELECT file_id FROM records WHERE malformed) AS parseable,
        list_sort(list_filter(headers, lambda h: NOT list_contains(names, h))) AS lacking,
        list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(headers, n)))) AS undeclared
    FROM headed
),
""" + ",\n".join(
    f"""landed_{d.name} AS (
        SELECT file_id, run_id, line_no, true AS is_record,
            {", ".join(f"nullif(fields[list_position(names, '{header_name(c)}')], '') AS {c}" for c in d.columns)}
        FROM records WHERE dataset = '{d.name}' AND file_id IN (SELECT file_id FROM files WHERE parseable))"""
    for d in DATASETS
)


def csv_rules(dataset: Dataset, strict: bool = True) -> dict[str, str]:
    """Return `record_rules` extended with the CSV header checks."""
    rules = {
        "schema": "list_sort(any_value(names)) <> list_sort(any_value(headers))",
        **record_rules(dataset, strict),
    }
    for check, columns in (
        ("mandatory_fields", dataset.mandatory),
        ("id_format", dataset.key),
    ):
        rules[
            check
        ] += f" OR list_has_any(any_value(lacking), [{quoted_list(header_names(columns))}])"
    rules[
        "duplicates"
    ] += f" AND list_has_any(any_value(names), [{quoted_list(header_names(dataset.key))}])"
    return rules


def landing_gate(strict: bool = True) -> str:
    """Build CTEs ending in `gate`, which holds the validation result for each CSV file, and `loaded_<dataset>`."""
    validation_query = union_per_dataset(
        lambda d: f"""SELECT runs.run_id, '{d.name}' AS dataset, files.file_id, count(is_record) AS row_count,
            CASE WHEN files.file_id IS NULL THEN 'file_missing' WHEN NOT any_value(parseable) THEN 'parseability'
                 ELSE {concat_matching_names(csv_rules(d, strict))} END AS failed_checks
            FROM (SELECT DISTINCT run_id FROM landing_files) runs
            LEFT JOIN files ON files.run_id = runs.run_id AND files.dataset = '{d.name}'
            LEFT JOIN landed_{d.name} landed ON landed.file_id = files.file_id
            GROUP BY runs.run_id, files.file_id"""
    )
    loaded_ctes = ",\n".join(
        f"""loaded_{d.name} AS (
            SELECT * FROM landed_{d.name} WHERE file_id IN (SELECT file_id FROM gate WHERE status = 'VALID'))"""
        for d in DATASETS
    )
    return f"{LANDED_CTES}, judged AS MATERIALIZED ({validation_query}), {_CASCADE_CTE}, {loaded_ctes}"


LOADED_TYPED_ENCOUNTERS = typed_encounters(f"loaded_{ENCOUNTERS.name}")

# `arrivals` holds the latest matching file, if any, for each scheduled run and manifest dataset.
ARRIVALS_CTE = r"""arrivals AS (
    SELECT s.run_id, m.dataset, m.depends_on, l.file_name, l.size_bytes, l.modified_at AS arrived_at,
        s.scheduled_at + INTERVAL 60 MINUTE AS sla_deadline
    FROM run_schedule s JOIN dataset_manifest m ON true
    LEFT JOIN drop_listing l ON l.run_id = s.run_id AND NOT l.is_dir
        AND l.file_name LIKE translate(regexp_replace(m.file_pattern, '([%_!])', '!\1', 'g'), '*?', '%_') ESCAPE '!'
    QUALIFY row_number() OVER (
        PARTITION BY s.run_id, m.dataset ORDER BY l.modified_at DESC, l.file_name DESC, l.size_bytes DESC NULLS LAST
    ) = 1
)"""
