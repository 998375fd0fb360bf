"""DuckDB SQL equivalents of the `monitoring` jobs."""

from gatehouse.datasets import DATASET_NAMES
from gatehouse.plans.common_sql import count_where, joined, quoted_list

LATEST_FIRST_ORDER = "recorded_at DESC, status, row_count DESC NULLS LAST"

APPEND_AUDIT_TRAIL = "SELECT * FROM run_audit"

_DATASET_SUMMARIES = ", ".join(
    f"max(status || ' (' || coalesce(row_count, 0) || ' rows)') FILTER (WHERE subject = '{name}') AS {name}_summary"
    for name in DATASET_NAMES
)

RUN_SUMMARY = f"""
WITH last_rows AS (
    SELECT *, CASE WHEN stage = 'POST_VALIDATION' THEN stage
                   WHEN stage = 'PRE_VALIDATION' AND dataset IN ({quoted_list(DATASET_NAMES)}) THEN dataset END AS subject
    FROM run_audit QUALIFY row_number() OVER (PARTITION BY run_id, subject ORDER BY {LATEST_FIRST_ORDER}) = 1
)
SELECT run_id, {_DATASET_SUMMARIES},
    coalesce(max(status) FILTER (WHERE subject = 'POST_VALIDATION'), 'not run') AS post_validation,
    IF(bool_or(IF(subject = 'POST_VALIDATION', status <> 'SUCCESS', status IN ('REJECTED', 'FAILED')))
       FILTER (WHERE subject IS NOT NULL), 'POST_VALIDATION_FAILED', 'RUN_SUCCESS') AS event
FROM last_rows GROUP BY run_id
"""

_RAISED_ALERTS = f"""(
    SELECT *, coalesce({joined("failed_checks", ", ")}, 'unknown') AS names, CASE
        WHEN stage = 'SENSING' AND status = 'SLA_MISSED' THEN 'SLA_MISSED'
        WHEN stage = 'PRE_VALIDATION' AND status = 'REJECTED' THEN 'PRE_VALIDATION_FAILED'
        WHEN stage = 'POST_VALIDATION' AND status = 'SUCCESS' THEN 'RUN_SUCCESS'
        WHEN stage = 'POST_VALIDATION' AND status = 'FAILED' THEN 'POST_VALIDATION_FAILED'
        WHEN status = 'FAILED' THEN 'TASK_ERROR' END AS event
    FROM run_audit WHERE event IS NOT NULL
)"""

ALERT_EVENTS = f"""
SELECT event, run_id, dataset, recorded_at, IF(event = 'PRE_VALIDATION_FAILED', row_count, NULL) AS row_count,
    IF(event IN ('PRE_VALIDATION_FAILED', 'POST_VALIDATION_FAILED'), names, NULL) AS failed_checks,
    IF(event = 'TASK_ERROR', stage, NULL) AS task
FROM {_RAISED_ALERTS}
"""

ALERT_MESSAGES = f"""
WITH templates(event, icon, chat, mail) AS (VALUES
    ('SLA_MISSED', ':alarm_clock:', ['*dataset:* {{0}}'], ['dataset: {{0}}']),
    ('PRE_VALIDATION_FAILED', ':x:', ['*dataset:* {{0}}', '*row_count:* {{1}}', '*failed_checks:* {{2}}'],
        ['dataset: {{0}}', 'row_count: {{1}}', 'failed_checks: {{2}}']),
    ('POST_VALIDATION_FAILED', ':warning:', ['*failed_rules:* {{2}}'], ['failed_rules: {{2}}']),
    ('RUN_SUCCESS', ':white_check_mark:', ['*post_validation:* all checks passed'],
        ['post_validation: all checks passed']),
    ('TASK_ERROR', ':boom:', ['*task:* {{3}}'], ['task: {{3}}'])
),
filled AS (
    SELECT *, list_transform([chat, mail], lambda lines: format(
        array_to_string(lines, chr(10)),
        coalesce(dataset, 'unknown'), coalesce(row_count::VARCHAR, 'unknown'), names, stage)) AS details
    FROM {_RAISED_ALERTS} JOIN templates USING (event)
)
SELECT event, run_id, recorded_at,
    concat_ws(chr(10), icon || ' *Platform: ' || event || '*', 'Run ID: `' || run_id || '`', details[1]) AS chat_text,
    '[Platform] ' || event || ' (run ' || run_id || ')' AS email_subject,
    concat_ws(chr(10), 'Platform: ' || event, 'Run ID: ' || run_id, '', details[2]) AS email_body
FROM filled
"""

REJECTED_OR_SKIPPED_DATASETS = f"""
SELECT run_id, dataset, stage, status, {joined("failed_checks")} AS failed_checks, quarantine_path, recorded_at
FROM run_audit WHERE status IN ('REJECTED', 'SKIPPED') ORDER BY recorded_at DESC
"""

SLA_ON_TIME_RATE = f"""
WITH sensing AS (SELECT *, status = 'ON_TIME' AS punctual FROM run_audit WHERE stage = 'SENSING'),
newest AS (
    SELECT run_id, true AS recent FROM sensing GROUP BY run_id ORDER BY max(recorded_at) DESC, run_id DESC LIMIT 20
)
SELECT dataset, count(*) AS sensed, {count_where("punctual")} AS on_time, on_time / sensed AS pct_on_time,
    count(recent) AS recent_sensed, {count_where("punctual AND recent")} / nullif(recent_sensed, 0) AS recent_pct_on_time
FROM sensing LEFT JOIN newest USING (run_id) GROUP BY dataset
"""

RUN_HEALTH = """
SELECT date_trunc('week', recorded_at)::DATE AS week_start, dataset, count(DISTINCT run_id) AS runs,
    count(*) FILTER (WHERE stage = 'SENSING' AND status = 'SLA_MISSED') AS sla_misses,
    count(*) FILTER (WHERE stage = 'PRE_VALIDATION' AND status = 'REJECTED') AS rejections,
    count(*) FILTER (WHERE stage = 'PRE_VALIDATION' AND status = 'SKIPPED') AS skips,
    count(*) FILTER (WHERE stage = 'LOAD' AND status = 'SUCCESS') AS loads,
    coalesce(sum(row_count) FILTER (WHERE stage = 'LOAD' AND status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
    count(*) FILTER (WHERE stage = 'POST_VALIDATION' AND status = 'FAILED') AS post_failures,
    count(*) FILTER (WHERE stage <> 'POST_VALIDATION' AND status = 'FAILED') AS task_errors
FROM run_audit GROUP BY ALL
"""

FAILED_CHECK_COUNTS = """
SELECT stage, dataset, check_name, count(*) AS failures, count(DISTINCT run_id) AS runs,
    max(recorded_at) AS last_failed_at
FROM (
    SELECT *, unnest(IF(list_count(failed_checks) > 0, list_distinct(failed_checks), ['unknown'])) AS check_name
    FROM run_audit
    WHERE stage = 'PRE_VALIDATION' AND status = 'REJECTED' OR stage = 'POST_VALIDATION' AND status = 'FAILED'
) GROUP BY ALL
"""

RUNS_TO_RESUME = """
WITH staged AS (
    SELECT *, list_position(['SENSING', 'PRE_VALIDATION', 'LOAD', 'DBT', 'POST_VALIDATION'], stage) AS place
    FROM run_audit WHERE place > 0
),
last_rows AS (
    FROM staged QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, place DESC, status) = 1
)
SELECT run_id, stage AS last_stage, status AS last_status, recorded_at AS last_recorded_at,
    status = 'FAILED' AS crashed,
    (SELECT count(DISTINCT dataset) FROM staged
     WHERE run_id = last_rows.run_id AND stage = 'LOAD' AND status = 'SUCCESS') AS datasets_loaded
FROM last_rows WHERE stage <> 'POST_VALIDATION'
"""

CASCADE_ROOT_CAUSES = f"""
WITH RECURSIVE statuses AS (
    SELECT run_id, dataset, first(status ORDER BY {LATEST_FIRST_ORDER}) AS status
    FROM run_audit WHERE stage = 'PRE_VALIDATION' AND dataset IS NOT NULL GROUP BY ALL
),
paths(run_id, dataset, root_cause, hops) AS (
    SELECT run_id, dataset, dataset, 0 FROM statuses WHERE status = 'REJECTED'
    UNION
    SELECT s.run_id, s.dataset, p.root_cause, p.hops + 1
    FROM paths p JOIN statuses s ON s.run_id = p.run_id AND s.status = 'SKIPPED'
    JOIN dataset_manifest m ON m.dataset = s.dataset AND list_contains(m.depends_on, p.dataset)
    WHERE p.hops < (SELECT count(*) FROM dataset_manifest)
)
SELECT run_id, dataset, root_cause, min(hops) AS hops
FROM statuses LEFT JOIN paths USING (run_id, dataset) WHERE status = 'SKIPPED' GROUP BY ALL
"""

# The sorted per-file row counts that `approx_row_count_bounds` summarizes.
VALID_FILE_SIZES = """
SELECT dataset, list(row_count ORDER BY row_count) AS sizes
FROM run_audit WHERE stage = 'PRE_VALIDATION' AND status = 'VALID' AND row_count IS NOT NULL GROUP BY dataset
"""
