"""DuckDB reference queries for the jobs in `batches` whose results do not depend on random sampling."""

from gatehouse.datasets import CONDITIONS, ENCOUNTERS, SNAPSHOT_DATASETS, Dataset
from gatehouse.plans.common_sql import (
    DECLARED_DATASETS_CTE,
    TYPED_ENCOUNTERS,
    latest_records,
    table_gate_ctes,
    time,
)

_WEEKLY_ROWS = f"""dated AS (
    SELECT *, date_trunc('week', start_ts)::DATE AS week_start FROM {TYPED_ENCOUNTERS} WHERE start_ts IS NOT NULL
),
sliced AS (
    SELECT week_start, 'encounters' AS dataset, run_id, id AS encounter_id, patient, code, start_time FROM dated
    UNION ALL
    SELECT week_start, 'conditions', run_id, encounter, patient, code, start_time
    FROM conditions JOIN (SELECT DISTINCT id, week_start FROM dated) ON id = encounter
)"""

SLICE_WEEKLY_BATCHES = f"""
WITH {_WEEKLY_ROWS}
SELECT week_start, count(*) FILTER (WHERE dataset = 'encounters') AS encounter_count,
    count(*) FILTER (WHERE dataset = 'conditions') AS condition_count
FROM sliced GROUP BY week_start
"""

SLICE_RECENT_WEEKS = f"""
WITH {_WEEKLY_ROWS}
SELECT * FROM sliced QUALIFY dense_rank() OVER (ORDER BY week_start DESC) <= 8
"""

INJECT_TRUNCATION = f"""
WITH {DECLARED_DATASETS_CTE}
SELECT run_id, dataset, arg_min(line, line_no) AS first_record, count(line) AS rows_before,
    least(count(line), 1) AS rows_after, least(count(line), 1) >= min_rows AS row_count_passes
FROM landing_files JOIN declared USING (dataset) LEFT JOIN (FROM landing_lines WHERE line <> '') USING (file_id)
WHERE header <> '' GROUP BY file_id, run_id, dataset, min_rows
"""

# Regardless of which rows are corrupted, patients and organizations are rejected and only payers can be loaded.
DIRTY_BATCH_DRILL = f"""
WITH {table_gate_ctes()}
SELECT *, IF(status = 'VALID', row_count, 0) AS rows_loaded FROM (
    SELECT run_id, dataset, row_count,
        least(row_count, CASE dataset WHEN 'patients' THEN greatest(row_count // 5, 1)
                                      WHEN 'organizations' THEN 3 ELSE 0 END) AS rows_corrupted,
        CASE WHEN dataset IN ('patients', 'organizations') OR status = 'REJECTED' THEN 'REJECTED'
             WHEN dataset = 'payers' THEN 'VALID' ELSE 'SKIPPED' END AS status
    FROM gate
)
"""


def _valid_file_rows(dataset: Dataset) -> str:
    return f"(FROM {dataset.name} WHERE run_id IN (SELECT run_id FROM sound WHERE dataset = '{dataset.name}'))"


_WEEKLY_SNAPSHOTS = ", ".join(
    f"""{dataset.name} AS MATERIALIZED (
        SELECT * REPLACE (unnest((SELECT list(DISTINCT run_id) FROM dated)) AS run_id)
        FROM {latest_records(dataset, _valid_file_rows(dataset))})"""
    for dataset in SNAPSHOT_DATASETS
)

# The weekly delivery CTEs shadow the six source tables, so the second validation pass runs on the deliveries.
REPLAY_SLICED_WEEKS = f"""
WITH sound AS MATERIALIZED (WITH {table_gate_ctes()} FROM gate WHERE failed_checks IS NULL),
dated AS MATERIALIZED (
    FROM (SELECT * REPLACE (date_trunc('week', {time("start_time")})::DATE::VARCHAR AS run_id)
          FROM {latest_records(ENCOUNTERS, _valid_file_rows(ENCOUNTERS))})
    WHERE run_id IS NOT NULL
),
{_WEEKLY_SNAPSHOTS},
conditions AS MATERIALIZED (
    SELECT c.* REPLACE (dated.run_id AS run_id) FROM {_valid_file_rows(CONDITIONS)} c JOIN dated ON dated.id = c.encounter
),
encounters AS (FROM dated),
{table_gate_ctes()}
SELECT run_id, dataset, row_count, failed_checks, status, IF(status = 'VALID', row_count, 0) AS rows_loaded FROM gate
"""
