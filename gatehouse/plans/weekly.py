"""The weekly job: check arrivals, pre-validate, load, build, post-validate and summarize.

Processes a single run or a backlog of runs. A backlog goes through each stage as one batch, and each
run is then validated against the warehouse state as of that run. The results match processing the
runs sequentially, but require only one build.

An incremental run reads its own files and the stored summaries of earlier weeks, not their rows. Any
other data loaded into the raw tables since the last build is also built and counted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import ENCOUNTERS
from gatehouse.functions.columns import joined
from gatehouse.models.refresh import Refreshed
from gatehouse.operators.arrivals import SLA_MINUTES
from gatehouse.operators.checks import Policy
from gatehouse.operators.gate import judge
from gatehouse.operators.trust import Scope, measure_runs
from gatehouse.scaling.storage import materialize, scratch_scope
from gatehouse.session import run_in_parallel
from gatehouse.sources.audit_trail import (
    LOAD,
    MODEL_BUILD,
    POST_VALIDATION,
    PRE_VALIDATION,
    SENSING,
    AuditTrail,
)
from gatehouse.sources.deliveries import LandedFiles
from gatehouse.sources.manifest import read_manifest
from gatehouse.sources.tables import empty_table, of_runs, read_table
from gatehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")

_JUDGEMENT = "run_id STRING, fact_rows BIGINT, failed_rules STRING, trusted BOOLEAN"


@dataclass(frozen=True)
class RunSettings:
    """Weekly job settings. `retries` applies per stage. An idle run is one that loaded no data."""

    policy: Policy = Policy.STRICT
    scope: Scope = Scope.SO_FAR
    retries: int = 0
    judge_idle_runs: bool = True
    sla_minutes: int = SLA_MINUTES


STANDARD = RunSettings()
PRODUCTION = RunSettings(
    Policy.EXPECTATION, Scope.RUN, retries=1, judge_idle_runs=False
)


class WeeklyJob:
    """Processes one or all landed runs into a warehouse. Rerun the job to recover from an interruption."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_id: str | None = None,
        settings: RunSettings = STANDARD,
    ) -> None:
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._settings = settings
        self._trail = AuditTrail(warehouse)
        self._landed = LandedFiles.read(warehouse.spark, data_dir, run_id)
        self._run_ids = {run_id for (run_id,) in self._landed.runs().collect()}

    def run(self) -> DataFrame:
        """Process the runs and return one row per run. The summary is published even if a stage fails.

        Columns: run_id; rejected, skipped and loaded (dataset names); rows_loaded; and fact_rows,
        failed_rules and trusted, which are null for a run that was not post-validated.
        """
        aborted = True
        with scratch_scope(self._warehouse.spark) as retain:
            try:
                run_results = retain(self._process())
                aborted = False
            finally:
                audit = of_runs(self._trail.read(self._landed.run_id), self._run_ids)
                stages.publish_run_summaries(self._warehouse, audit, aborted)
        return run_results

    def _process(self) -> DataFrame:
        warehouse = self._warehouse
        landed_files = self._landed
        # Late arrivals do not block processing, so arrival checks and file validation run in parallel.
        steps = [
            partial(self._attempt, SENSING, self._sense),
            partial(self._attempt, PRE_VALIDATION, self._check),
        ]
        _, validation_results = run_in_parallel(warehouse.spark, steps)
        self._attempt(
            PRE_VALIDATION,
            stages.record_verdicts,
            warehouse,
            landed_files,
            validation_results,
        )
        self._attempt(LOAD, stages.load, warehouse, landed_files, validation_results)
        return _summarize_verdicts_by_run(validation_results).join(
            self._build_and_judge(validation_results), "run_id", "left"
        )

    def _sense(self) -> None:
        spark = self._warehouse.spark
        data_dir = self._data_dir
        schedule = of_runs(read_table(spark, data_dir, "run_schedule"), self._run_ids)
        listing = of_runs(read_table(spark, data_dir, "drop_listing"), self._run_ids)
        stages.sense_arrivals(
            self._warehouse,
            schedule,
            read_manifest(spark, data_dir),
            listing,
            self._settings.sla_minutes,
        )

    def _check(self) -> DataFrame:
        return materialize(judge(self._landed, self._settings.policy))

    def _build_and_judge(self, validation_results: DataFrame) -> DataFrame:
        eligible_df = (
            validation_results
            if self._settings.judge_idle_runs
            else validation_results.where("status = 'VALID'")
        )
        if eligible_df.isEmpty():
            return empty_table(self._warehouse.spark, _JUDGEMENT)
        runs = eligible_df.select("run_id").distinct()
        build_result = self._attempt(MODEL_BUILD, stages.build, self._warehouse, runs)
        return self._attempt(POST_VALIDATION, self._judge, runs, build_result)

    def _judge(self, runs: DataFrame, build_result: Refreshed) -> DataFrame:
        warehouse = self._warehouse
        raw_encounters = of_runs(warehouse.raw(ENCOUNTERS), self._run_ids)
        columns = chain.from_iterable(
            stages.get_stored_mart_columns(warehouse, self._run_ids).values()
        )
        metrics = measure_runs(
            runs, build_result.fact, build_result.patients, raw_encounters, columns
        )
        return stages.postvalidate(warehouse, metrics, self._settings.scope).select(
            "run_id",
            F.filter("rules", lambda rule: rule.rule == "row_count_bounds")[
                0
            ].observed.alias("fact_rows"),
            joined("failed_rules").alias("failed_rules"),
            "trusted",
        )

    def _attempt(self, stage: str, step: Callable[..., _Result], *args: Any) -> _Result:
        retries_left = self._settings.retries
        while True:
            try:
                return step(*args)
            except Exception as error:
                stages.report_stage_failure(
                    self._warehouse, self._landed.runs(), stage, error
                )
                if retries_left == 0:
                    raise
                _log.warning("stage %s failed and is tried again", stage, exc_info=True)
                retries_left -= 1


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Process weekly CSV deliveries end to end, post-validating all data loaded up to each run."""
    settings = replace(STANDARD, sla_minutes=sla_minutes)
    runs = WeeklyJob(
        Warehouse.open(spark, warehouse_dir), data_dir, run_id, settings
    ).run()
    return runs.selectExpr(
        "* EXCEPT (loaded)",
        "IF(trusted AND rejected IS NULL, 'RUN_SUCCESS', 'POST_VALIDATION_FAILED') AS event",
    )


def weekly_run_expectations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    sla_minutes: int = SLA_MINUTES,
    policy: Policy = PRODUCTION.policy,
) -> DataFrame:
    """Run the production variant of the weekly job: one retry per stage, each run validated on its own rows."""
    settings = replace(PRODUCTION, policy=policy, sla_minutes=sla_minutes)
    runs = WeeklyJob(
        Warehouse.open(spark, warehouse_dir), data_dir, run_id, settings
    ).run()
    return runs.selectExpr(
        "run_id",
        "loaded",
        "coalesce(fact_rows, 0) AS fact_rows",
        "failed_rules",
        "CASE trusted WHEN true THEN 'SUCCESS' WHEN false THEN 'FAILED' ELSE 'not run' END AS post_validation",
    )


def _summarize_verdicts_by_run(validation_results: DataFrame) -> DataFrame:
    def concat_dataset_names(status: str) -> Column:
        return joined(
            F.sort_array(
                F.collect_list(F.when(F.col("status") == status, F.col("dataset")))
            )
        )

    return validation_results.groupBy("run_id").agg(
        concat_dataset_names("REJECTED").alias("rejected"),
        concat_dataset_names("SKIPPED").alias("skipped"),
        concat_dataset_names("VALID").alias("loaded"),
        F.expr("sum(IF(status = 'VALID', row_count, 0)) AS rows_loaded"),
    )
