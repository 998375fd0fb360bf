"""DuckDB SQL equivalents of the jobs in `arrivals`."""

from gatehouse.plans.common_sql import ARRIVALS_CTE

SENSE_DELIVERIES = f"""
WITH {ARRIVALS_CTE}
SELECT run_id, dataset, file_name, arrived_at, sla_deadline,
    IF(arrived_at <= sla_deadline, 'ON_TIME', 'SLA_MISSED') AS status,
    IF(arrived_at <= sla_deadline, 0, ceil((epoch_us(arrived_at) - epoch_us(sla_deadline)) / 6e7))::BIGINT
        AS minutes_late
FROM arrivals
"""

CASCADE_SKIP = f"""
WITH RECURSIVE {ARRIVALS_CTE},
reached(run_id, dataset, steps) AS (
    SELECT run_id, dataset, 0 FROM arrivals WHERE file_name IS NULL OR size_bytes = 0
    UNION
    SELECT a.run_id, a.dataset, steps + 1
    FROM reached r JOIN arrivals a ON a.run_id = r.run_id AND list_contains(a.depends_on, r.dataset)
    WHERE steps < (SELECT count(*) FROM dataset_manifest)
)
SELECT run_id, dataset,
    CASE WHEN min(steps) = 0 THEN 'REJECTED' WHEN min(steps) > 0 THEN 'SKIPPED' ELSE 'VALID' END AS status,
    min(steps) AS skip_depth
FROM arrivals LEFT JOIN reached USING (run_id, dataset) GROUP BY run_id, dataset
"""
