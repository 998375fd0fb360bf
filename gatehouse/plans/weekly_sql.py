"""Expected results of the `weekly` jobs, expressed in DuckDB SQL."""

from gatehouse.plans.common_sql import (
    INVALID_METRIC,
    LOADED_TYPED_ENCOUNTERS,
    landing_gate,
    concat_matching_names,
)


def _run_violation_ctes(scope_predicate: str) -> str:
    def concat_dataset_names(status: str) -> str:
        return f"string_agg(dataset, ',' ORDER BY dataset) FILTER (WHERE status = '{status}')"

    return f"""visits AS MATERIALIZED {LOADED_TYPED_ENCOUNTERS},
    runs AS (
        SELECT run_id, {concat_dataset_names("REJECTED")} AS rejected, {concat_dataset_names("SKIPPED")} AS skipped,
            {concat_dataset_names("VALID")} AS loaded, sum(IF(status = 'VALID', row_count, 0))::BIGINT AS rows_loaded
        FROM gate GROUP BY run_id
    ),
    faults AS (
        SELECT *,
            (SELECT count(*) FROM visits v WHERE {scope_predicate}) AS fact_rows,
            (SELECT count(*) FROM visits v WHERE {scope_predicate} AND {INVALID_METRIC}) AS invalid,
            (SELECT count(*) FROM visits v WHERE {scope_predicate} AND NOT EXISTS (
                SELECT 1 FROM loaded_patients p WHERE p.id = v.patient AND p.run_id <= runs.run_id)) AS orphans
        FROM runs
    )"""


WEEKLY_RUN = f"""
WITH {landing_gate()}, {_run_violation_ctes("v.run_id <= runs.run_id")}
SELECT run_id, rejected, skipped, rows_loaded, fact_rows,
    {concat_matching_names({"no_orphan_keys": "orphans > 0", "freshness": "NOT EXISTS (FROM visits WHERE run_id = faults.run_id)",
             "metric_validity": "invalid > 0"})} AS failed_rules,
    orphans + invalid = 0 AND EXISTS (FROM visits WHERE run_id = faults.run_id) AS trusted,
    IF(orphans + invalid = 0 AND rejected IS NULL, 'RUN_SUCCESS', 'POST_VALIDATION_FAILED') AS event
FROM faults
"""

WEEKLY_RUN_EXPECTATIONS = f"""
WITH {landing_gate(strict=False)}, {_run_violation_ctes("v.run_id = runs.run_id")}
SELECT run_id, loaded, fact_rows,
    CASE WHEN loaded IS NOT NULL THEN
        {concat_matching_names({"no_orphan_keys": "orphans > 0", "metric_validity": "invalid > 0", "freshness": "fact_rows = 0"})}
    END AS failed_rules,
    CASE WHEN loaded IS NULL THEN 'not run' WHEN failed_rules IS NULL THEN 'SUCCESS' ELSE 'FAILED' END
        AS post_validation
FROM faults
"""
