"""Operational reports on the weekly pipeline runs, built from the audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import DATASET_NAMES, FILE_KEY
from gatehouse.functions.columns import joined, string_array
from gatehouse.functions.times import descending_time_key, utc_now, week_start
from gatehouse.sources.audit_trail import STAGES

_QUANTILE_ACCURACY = 10_000


def latest_audit_entry() -> Column:
    """Return an aggregate that selects (status, row_count, recorded_at) from each group's latest audit row.

    Timestamp ties are broken by the alphabetically first status, so that SKIPPED supersedes a VALID
    logged at the same time, and then by the highest row count.
    """
    row_count_desc = (F.isnull("row_count"), F.bitwise_not("row_count"))
    sort_key = F.struct(
        descending_time_key(F.col("recorded_at")), "status", *row_count_desc
    )
    return F.min_by(F.struct("status", "row_count", "recorded_at"), sort_key)


def gate_statuses(audit: DataFrame) -> DataFrame:
    """Return the final gate status of each dataset in each run."""
    gate_entries = audit.where("stage = 'PRE_VALIDATION' AND dataset IS NOT NULL")
    return gate_entries.groupBy(*FILE_KEY).agg(
        latest_audit_entry().status.alias("status")
    )


def run_summaries(audit: DataFrame) -> DataFrame:
    """Summarise each run: final gate status and row count per dataset, post-validation status and event.

    Only a rejected or failed dataset or a failed post-validation fails a run; skips and late files do not.
    """
    stage = F.col("stage")
    dataset = F.col("dataset")
    subject = F.col("subject")
    is_gate_entry = (stage == "PRE_VALIDATION") & dataset.isin(*DATASET_NAMES)
    subject_expr = F.when(is_gate_entry, dataset).when(
        stage == "POST_VALIDATION", "run"
    )
    summary = F.expr("last.status || ' (' || coalesce(last.row_count, 0) || ' rows)'")
    is_failed = F.expr(
        "IF(subject = 'run', last.status <> 'SUCCESS', last.status IN ('REJECTED', 'FAILED'))"
    )
    return (
        audit.groupBy("run_id", subject_expr.alias("subject"))
        .agg(latest_audit_entry().alias("last"))
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(subject == name, summary)).alias(f"{name}_summary")
                for name in DATASET_NAMES
            ),
            F.expr(
                "coalesce(max(last.status) FILTER (WHERE subject = 'run'), 'not run') AS post_validation"
            ),
            F.when(
                F.bool_or(F.isnotnull(subject) & is_failed), "POST_VALIDATION_FAILED"
            )
            .otherwise("RUN_SUCCESS")
            .alias("event"),
        )
    )


def summary_alerts(summaries: DataFrame) -> DataFrame:
    """Build an end-of-run alert for each row of `run_summaries`."""
    detail_columns = {
        **{name: f"{name}_summary" for name in DATASET_NAMES},
        "post_validation": "post_validation",
    }
    detail_map = F.map_from_arrays(
        string_array(detail_columns), F.array(*detail_columns.values())
    )
    detail = F.map_filter(detail_map, lambda _, value: F.isnotnull(value))
    return summaries.select(
        "event", "run_id", utc_now().alias("recorded_at"), detail.alias("detail")
    )


def rejected_or_skipped(audit: DataFrame) -> DataFrame:
    """Return the REJECTED and SKIPPED audit entries from all stages, newest first.

    A backlog logs many rows with the same timestamp, so ties are broken by input partition to avoid a skewed sort.
    """
    return (
        audit.where("status IN ('REJECTED', 'SKIPPED')")
        .withColumn("failed_checks", joined("failed_checks"))
        .select(
            *FILE_KEY,
            "stage",
            "status",
            "failed_checks",
            "quarantine_path",
            "recorded_at",
        )
        .orderBy(F.desc("recorded_at"), F.spark_partition_id())
    )


def on_time_rates(audit: DataFrame, num_recent_runs: int) -> DataFrame:
    """Compute each dataset's on-time delivery rate over all runs and over the most recently sensed runs."""
    sensing_entries = audit.where("stage = 'SENSING'")
    recent_runs = (
        sensing_entries.groupBy("run_id")
        .agg(F.max("recorded_at").alias("sensed_at"))
        .orderBy(F.desc("sensed_at"), F.desc("run_id"))
        .limit(num_recent_runs)
        .selectExpr("run_id", "true AS recent")
    )
    return (
        sensing_entries.groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("status") == "ON_TIME").alias("punctual"),
        )
        .join(recent_runs, "run_id", "left")
        .groupBy("dataset")
        .agg(
            F.expr("sum(files) AS sensed"),
            F.expr("sum(punctual) AS on_time"),
            F.expr("sum(punctual) / sum(files) AS pct_on_time"),
            F.expr("sum(IF(recent, files, 0)) AS recent_sensed"),
            F.expr(
                "sum(punctual) FILTER (WHERE recent) / sum(files) FILTER (WHERE recent) AS recent_pct_on_time"
            ),
        )
    )


def weekly_health(audit: DataFrame) -> DataFrame:
    """Count SLA misses, rejections, skips, loads and failures per week and dataset."""
    return audit.groupBy(
        week_start(F.col("recorded_at")).alias("week_start"), "dataset"
    ).agg(
        F.expr("count(DISTINCT run_id) AS runs"),
        F.expr("count_if(stage = 'SENSING' AND status = 'SLA_MISSED') AS sla_misses"),
        F.expr(
            "count_if(stage = 'PRE_VALIDATION' AND status = 'REJECTED') AS rejections"
        ),
        F.expr("count_if(stage = 'PRE_VALIDATION' AND status = 'SKIPPED') AS skips"),
        F.expr("count_if(stage = 'LOAD' AND status = 'SUCCESS') AS loads"),
        F.expr(
            "coalesce(sum(IF(stage = 'LOAD' AND status = 'SUCCESS', row_count, 0)), 0) AS rows_loaded"
        ),
        F.expr(
            "count_if(stage = 'POST_VALIDATION' AND status = 'FAILED') AS post_failures"
        ),
        F.expr(
            "count_if(stage <> 'POST_VALIDATION' AND status = 'FAILED') AS task_errors"
        ),
    )


def failures_by_check(audit: DataFrame) -> DataFrame:
    """Return the failure count, affected run count and last failure time of each check or post-validation rule."""
    failures = audit.where(
        "stage = 'PRE_VALIDATION' AND status = 'REJECTED' OR stage = 'POST_VALIDATION' AND status = 'FAILED'"
    )
    return (
        failures.withColumn(
            "check_name",
            F.explode_outer(F.array_distinct(F.array_compact("failed_checks"))),
        )
        .fillna("unknown", ["check_name"])
        .groupBy("stage", "dataset", "check_name")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.max("recorded_at").alias("last_failed_at"),
        )
    )


def unfinished_runs(audit: DataFrame) -> DataFrame:
    """Return the runs whose latest entry is not a post-validation, with the stage to restart each from."""
    stage = F.col("stage")
    stage_desc = -F.array_position(string_array(STAGES), stage)
    entry = F.struct(
        descending_time_key(F.col("recorded_at")),
        stage_desc,
        "status",
        stage,
        "recorded_at",
    )
    return (
        audit.where(stage.isin(*STAGES))
        .groupBy("run_id")
        .agg(
            F.min(entry).alias("last"),
            F.expr(
                "count(DISTINCT IF(stage = 'LOAD' AND status = 'SUCCESS', dataset, NULL)) AS datasets_loaded"
            ),
        )
        .where("last.stage <> 'POST_VALIDATION'")
        .selectExpr(
            "run_id",
            "last.stage AS last_stage",
            "last.status AS last_status",
            "last.recorded_at AS last_recorded_at",
            "last.status = 'FAILED' AS crashed",
            "datasets_loaded",
        )
    )


def file_size_stats(audit: DataFrame) -> DataFrame:
    """Compute the row count range, mean and approximate quantiles per dataset for files that passed the gate."""
    quantiles = F.percentile_approx("row_count", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
    return (
        audit.where(
            "stage = 'PRE_VALIDATION' AND status = 'VALID' AND row_count IS NOT NULL"
        )
        .groupBy("dataset")
        .agg(
            F.count("*").alias("files"),
            F.min("row_count").alias("min_rows"),
            F.max("row_count").alias("max_rows"),
            F.avg("row_count").alias("mean_rows"),
            quantiles[0].alias("p01_rows"),
            quantiles[1].alias("p50_rows"),
            quantiles[2].alias("p99_rows"),
        )
    )
