"""Build alerts from the audit trail and format their messages. Sending is handled separately."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import any_of, typed_literal, joined


class _Event(NamedTuple):
    raised_by: str
    icon: str
    details: tuple[str, ...]


# For each event: the audit row predicate that triggers it, its chat icon and its detail keys in display order.
_EVENTS = {
    "SLA_MISSED": _Event(
        "stage = 'SENSING' AND status = 'SLA_MISSED'", ":alarm_clock:", ("dataset",)
    ),
    "PRE_VALIDATION_FAILED": _Event(
        "stage = 'PRE_VALIDATION' AND status = 'REJECTED'",
        ":x:",
        ("dataset", "row_count", "failed_checks"),
    ),
    "POST_VALIDATION_FAILED": _Event(
        "stage = 'POST_VALIDATION' AND status = 'FAILED'",
        ":warning:",
        ("failed_rules",),
    ),
    "RUN_SUCCESS": _Event(
        "stage = 'POST_VALIDATION' AND status = 'SUCCESS'",
        ":white_check_mark:",
        ("post_validation",),
    ),
    "TASK_ERROR": _Event(
        "stage <> 'POST_VALIDATION' AND status = 'FAILED'", ":boom:", ("task",)
    ),
}


def build_alerts(audit: DataFrame) -> DataFrame:
    """Build one alert for each audit row that triggers an event.

    If `audit` has a `notes` map column, its non-null entries are appended to the event's details.
    """
    triggers = {name: F.expr(event.raised_by) for name, event in _EVENTS.items()}
    detail_values = F.expr(
        """map('dataset', dataset, 'row_count', string(row_count), 'failed_checks', check_names,
               'failed_rules', check_names, 'post_validation', 'all checks passed', 'task', stage)"""
    )
    keys = _event_field("details", "ARRAY<STRING>")
    detail = F.map_from_arrays(
        keys,
        F.transform(keys, lambda key: F.coalesce(detail_values[key], F.lit("unknown"))),
    )
    if "notes" in audit.columns:
        detail = F.map_concat(
            detail, F.map_filter("notes", lambda _, value: F.isnotnull(value))
        )
    return (
        audit.where(any_of(triggers.values()))
        .withColumns(
            {
                "event": F.coalesce(
                    *(F.when(condition, name) for name, condition in triggers.items())
                ),
                "check_names": joined("failed_checks", ", "),
            }
        )
        .withColumn("detail", detail)
        .selectExpr(
            "event",
            "run_id",
            "dataset",
            "recorded_at",
            "IF(event = 'PRE_VALIDATION_FAILED', row_count, NULL) AS row_count",
            "IF(endswith(event, 'VALIDATION_FAILED'), coalesce(check_names, 'unknown'), NULL) AS failed_checks",
            "IF(event = 'TASK_ERROR', stage, NULL) AS task",
            "detail",
        )
    )


def build_task_error_alerts(failed_entries: DataFrame, error: Exception) -> DataFrame:
    """Build a TASK_ERROR alert for each audit entry.

    Only the exception type is included, since the message may contain patient data.
    """
    detail = F.create_map(
        F.lit("task"), "stage", F.lit("error"), F.lit(type(error).__name__)
    )
    return failed_entries.withColumns(
        {"event": F.lit("TASK_ERROR"), "task": F.col("stage"), "detail": detail}
    )


def format_messages(alerts: DataFrame) -> DataFrame:
    """Format the chat text, email subject and email body of each alert."""

    def format_body(heading: Column, line_format: str) -> Column:
        lines = F.transform(
            F.map_entries("detail"),
            lambda entry: F.format_string(line_format, entry.key, entry.value),
        )
        return F.concat_ws("\n", heading, lines)

    chat_heading = F.format_string(
        "%s *Platform: %s*\nRun ID: `%s`",
        _event_field("icon", "STRING"),
        "event",
        "run_id",
    )
    return alerts.select(
        "event",
        "run_id",
        "recorded_at",
        format_body(chat_heading, "*%s:* %s").alias("chat_text"),
        F.format_string("[Platform] %s (run %s)", "event", "run_id").alias(
            "email_subject"
        ),
        format_body(
            F.format_string("Platform: %s\nRun ID: %s\n", "event", "run_id"), "%s: %s"
        ).alias("email_body"),
    )


def _event_field(field: str, ddl_type: str) -> Column:
    """Look up a field of the row's event in `_EVENTS`."""
    return typed_literal(
        {name: getattr(event, field) for name, event in _EVENTS.items()},
        f"MAP<STRING, {ddl_type}>",
    )[F.col("event")]
