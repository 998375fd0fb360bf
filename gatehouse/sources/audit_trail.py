"""The warehouse's append-only audit trail and its alerts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import alias_columns, string_array
from gatehouse.functions.times import utc_now
from gatehouse.session import run_in_parallel
from gatehouse.sources.tables import (
    AUDIT_COLUMNS,
    SCHEMAS,
    get_run_day,
    filter_by_run,
    run_day,
)
from gatehouse.sources.warehouse import Warehouse

# Stage names as recorded in the audit trail, in execution order. "DBT" is the model build.
STAGES = ("SENSING", "PRE_VALIDATION", "LOAD", "DBT", "POST_VALIDATION")
SENSING, PRE_VALIDATION, LOAD, MODEL_BUILD, POST_VALIDATION = STAGES

_ALERT_COLUMNS = {
    "event": "STRING",
    "run_id": "STRING",
    "dataset": "STRING",
    "recorded_at": "TIMESTAMP_NTZ",
    "row_count": "BIGINT",
    "failed_checks": "STRING",
    "task": "STRING",
    "detail": "MAP<STRING, STRING>",
}
_ALERT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _ALERT_COLUMNS.items()
)

# The name and file format of each table.
_LOG = ("run_audit.json", "json")
_TABLE = ("run_audit.parquet", "parquet")
_ALERTS = ("alerts", "parquet")


def entries(results_df: DataFrame, stage: str) -> DataFrame:
    """Convert a stage's results to audit rows with the current timestamp.

    Missing audit columns are filled with null, and extra columns are preserved.
    """
    notified = F.lit(False)
    metadata_columns = {
        "stage": F.lit(stage),
        "notified_slack": notified,
        "notified_email": notified,
        "recorded_at": utc_now(),
    }
    return results_df.withColumns(
        _columns_or_nulls(results_df, AUDIT_COLUMNS) | metadata_columns
    )


@dataclass(frozen=True)
class AuditTrail:
    """An audit trail stored in two formats: JSON Lines for log tools and Parquet for queries.

    Rows are partitioned by the date in their run id, so reading one run lists and scans only that week.
    Each append writes its own subpartition. Appends with a `segment` name are idempotent: repeating
    one does not duplicate its rows.
    """

    warehouse: Warehouse

    def append(self, df: DataFrame, segment: str | None = None) -> None:
        """Append rows to both the log and the table, one partition per stage. All audit columns are required."""
        stage_number = F.array_position(
            string_array(STAGES), F.coalesce("stage", F.lit(""))
        )
        stage_segment = F.format_string(
            "%s-stage-%d", F.lit(segment or _new_segment_name()), stage_number
        )
        writes = [
            partial(self._file, *table, df.select(*AUDIT_COLUMNS), stage_segment)
            for table in (_LOG, _TABLE)
        ]
        run_in_parallel(self.warehouse.spark, writes)

    def announce(self, alerts_df: DataFrame, segment: str | None = None) -> None:
        """Append rows to the alerts table, filling missing columns with null."""
        self._file(
            *_ALERTS,
            alerts_df.select(
                *alias_columns(_columns_or_nulls(alerts_df, _ALERT_COLUMNS))
            ),
            F.lit(segment or _new_segment_name()),
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        return self._read(*_TABLE, SCHEMAS["run_audit"], run_id)

    def read_log(self, run_id: str | None = None) -> DataFrame:
        return self._read(*_LOG, SCHEMAS["run_audit"], run_id)

    def read_alerts(self, run_id: str | None = None) -> DataFrame:
        return self._read(*_ALERTS, _ALERT_SCHEMA, run_id)

    def _file(
        self, name: str, file_format: str, df: DataFrame, segment: Column
    ) -> None:
        partition_columns = {"run_day": run_day(), "segment": segment}
        self.warehouse.table(
            f"audit/{name}", list(partition_columns), file_format
        ).replace_partitions(df.withColumns(partition_columns))

    def _read(
        self, name: str, file_format: str, schema: str, run_id: str | None
    ) -> DataFrame:
        folder = (
            f"audit/{name}"
            if run_id is None
            else f"audit/{name}/run_day={get_run_day(run_id)}"
        )
        return filter_by_run(
            self.warehouse.table(folder, file_format=file_format).read(schema), run_id
        )


def _new_segment_name() -> str:
    return f"append-{uuid4().hex}"


def _columns_or_nulls(
    df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Return expressions that cast each column to its type, using a typed null for columns missing from `df`."""
    existing_columns = set(df.columns)
    return {
        name: F.expr(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type})"
        )
        for name, data_type in column_types.items()
    }
