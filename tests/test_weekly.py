"""End-to-end tests for the weekly job, including restarts and retries, with synthetic data and injected failures."""

from pathlib import Path

import pytest

from gatehouse import stages
from gatehouse.datasets import DATASETS, ENCOUNTERS
from gatehouse.models.marts import FCT_APPOINTMENTS, MARTS, read_star_schema
from gatehouse.models.reports import standard_reports
from gatehouse.plans import landing, monitoring, quality, reporting, weekly
from gatehouse.sources.audit_trail import STAGES, AuditTrail
from gatehouse.sources.tables import filter_by_run, read_table, create_single_run_df
from gatehouse.sources.warehouse import Warehouse
from tests.support import (
    RUN_IDS,
    bag,
    make_csv_lines,
    make_csv_run,
    make_run_history,
    make_landing_tables,
    collect_as_dict,
    row,
    make_valid_run,
    uuid,
    write_tables,
)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write three runs: an encounter whose patient arrives two runs later, with a rejected patients file in between."""
    orphan_encounter_lines = make_csv_lines(
        "encounters", [row("encounters", patient=uuid(7))]
    )
    files = {
        **make_csv_run(RUN_IDS[0], encounters=orphan_encounter_lines),
        **make_csv_run(
            RUN_IDS[1],
            patients=make_csv_lines("patients", [row("patients", 7, gender="?")]),
            payers=None,
        ),
        **make_csv_run(
            RUN_IDS[2], patients=make_csv_lines("patients", [row("patients", 7)])
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), **make_landing_tables(files)
    )


@pytest.fixture(scope="module")
def backlog(spark, deliveries, tmp_path_factory):
    """Process all runs together and return the warehouse and the job's result."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("backlog")))
    return warehouse, bag(
        weekly.weekly_run(spark, deliveries, warehouse_dir=warehouse.root)
    )


def inject_failure_after_stage(monkeypatch, stage_name, times):
    """Patch a stage to complete its work and then raise ConnectionError on the first `times` calls."""
    original_stage = getattr(stages, stage_name)
    call_results = []

    def run_flaky_stage(*args):
        call_results.append(original_stage(*args))
        if len(call_results) <= times:
            raise ConnectionError("storage went away")
        return call_results[-1]

    monkeypatch.setattr(stages, stage_name, run_flaky_stage)


def assert_matches_full_rebuild(warehouse):
    rebuilt_marts = {mart: mart.build(warehouse.raw(mart.dataset)) for mart in MARTS}
    for mart, stored_df in read_star_schema(warehouse).items():
        assert bag(stored_df) == bag(rebuilt_marts[mart]), mart.name
    for name, expected_df in standard_reports(rebuilt_marts).items():
        stored_df = warehouse.spark.read.parquet(f"{warehouse.root}/reports/{name}")
        assert (stored_df.dtypes, bag(stored_df)) == (
            expected_df.dtypes,
            bag(expected_df),
        ), name


def test_each_run_is_validated_against_point_in_time_warehouse_state(backlog):
    failure_event = "POST_VALIDATION_FAILED"

    assert sorted(backlog[1]) == [
        (RUN_IDS[0], None, None, 16, 1, "no_orphan_keys", False, failure_event),
        (
            RUN_IDS[1],
            "patients,payers",
            "conditions,encounters",
            6,
            1,
            "no_orphan_keys,freshness",
            False,
            failure_event,
        ),
        (RUN_IDS[2], None, None, 16, 4, None, True, "RUN_SUCCESS"),
    ]


def test_stages_are_logged_in_order_and_failures_emit_alerts(backlog):
    audit_trail = AuditTrail(backlog[0])
    entries = audit_trail.read(RUN_IDS[1]).orderBy("recorded_at").collect()

    assert sorted(entries, key=lambda entry: STAGES.index(entry.stage)) == entries
    assert [
        entry.status for entry in entries if entry.dataset in ("encounters", None)
    ] == [
        "ON_TIME",
        "VALID",
        "SKIPPED",
        "SKIPPED",
        "SUCCESS",
        "FAILED",
    ]
    assert bag(audit_trail.read_alerts(RUN_IDS[1]), "event", "dataset") == {
        ("SLA_MISSED", "payers"): 1,
        ("PRE_VALIDATION_FAILED", "payers"): 1,
        ("PRE_VALIDATION_FAILED", "patients"): 1,
        ("POST_VALIDATION_FAILED", None): 2,
    }


def test_warehouse_can_be_read_by_downstream_jobs(spark, backlog):
    root = backlog[0].root

    root_causes_df = monitoring.cascade_root_causes(spark, f"{root}/audit").where(
        "dataset = 'conditions'"
    )
    clinic_activity_df = reporting.rpt_clinic_activity(spark, f"{root}/raw")

    assert collect_as_dict(root_causes_df, "root_cause", "hops") == {
        "patients": 1,
        "payers": 2,
    }
    assert bag(clinic_activity_df) == bag(
        spark.read.parquet(f"{root}/reports/rpt_clinic_activity")
    )


def test_incremental_runs_with_crash_and_restart_match_backlog(
    spark, warehouse, deliveries, backlog, monkeypatch
):
    def run_weekly_job(run_id):
        return bag(
            weekly.weekly_run(
                spark, deliveries, warehouse_dir=warehouse.root, run_id=run_id
            )
        )

    results = run_weekly_job(RUN_IDS[0]) + run_weekly_job(RUN_IDS[1])
    inject_failure_after_stage(monkeypatch, "write_reports", times=1)
    with pytest.raises(ConnectionError):
        run_weekly_job(RUN_IDS[2])
    interrupted_runs = bag(
        monitoring.runs_to_resume(spark, f"{warehouse.root}/audit"),
        "run_id",
        "last_stage",
        "crashed",
    )
    results += run_weekly_job(RUN_IDS[2])

    assert interrupted_runs == {(RUN_IDS[2], "DBT", True): 1}
    assert results == backlog[1]
    assert [*map(bag, read_star_schema(warehouse).values())] == [
        *map(bag, read_star_schema(backlog[0]).values())
    ]


def test_failed_stage_is_retried_without_duplicating_rows(
    spark, warehouse, deliveries, monkeypatch
):
    inject_failure_after_stage(monkeypatch, "load", times=1)

    result = weekly.weekly_run_expectations(
        spark, deliveries, warehouse_dir=warehouse.root, run_id=RUN_IDS[0]
    )

    assert result.first().fact_rows == warehouse.raw(ENCOUNTERS).count() == 1
    assert bag(
        AuditTrail(warehouse).read_alerts().where("event = 'TASK_ERROR'"), "task"
    ) == {("LOAD",): 1}


def test_summary_alert_is_emitted_when_retries_are_exhausted(
    spark, warehouse, deliveries, monkeypatch
):
    inject_failure_after_stage(monkeypatch, "load", times=2)

    with pytest.raises(ConnectionError):
        weekly.weekly_run_expectations(
            spark, deliveries, warehouse_dir=warehouse.root, run_id=RUN_IDS[0]
        )

    *error_alerts, summary = (
        AuditTrail(warehouse).read_alerts().orderBy("recorded_at").collect()
    )
    assert [alert.detail for alert in error_alerts] == [
        {"task": "LOAD", "error": "ConnectionError"}
    ] * 2
    assert (summary.detail["patients"], summary.detail["post_validation"]) == (
        "VALID (3 rows)",
        "not run",
    )
    assert summary.event == "POST_VALIDATION_FAILED"


def test_build_is_skipped_when_run_loads_no_rows(spark, warehouse, deliveries):
    result = weekly.weekly_run_expectations(
        spark, deliveries, warehouse_dir=warehouse.root, run_id=RUN_IDS[3]
    )

    assert bag(result) == {(RUN_IDS[3], None, 0, None, "not run"): 1}
    assert not FCT_APPOINTMENTS.table(warehouse).exists()


def test_runs_loaded_by_other_jobs_are_built_and_validated(spark, warehouse, tmp_path):
    negative_cost_lines = make_csv_lines(
        "encounters", [row("encounters", i, total_claim_cost="-1") for i in (1, 2, 3)]
    )
    files = make_csv_run(RUN_IDS[1], encounters=negative_cost_lines) | make_csv_run(
        RUN_IDS[3]
    )
    landing_dir = write_tables(tmp_path / "landed", **make_landing_tables(files))
    backfill_dir = write_tables(
        tmp_path / "skipped",
        **make_run_history(
            make_valid_run(RUN_IDS[0], payers=[]), make_valid_run(RUN_IDS[2])
        ),
    )
    job_kwargs = {"warehouse_dir": warehouse.root}

    before_df = weekly.weekly_run(spark, landing_dir, run_id=RUN_IDS[3], **job_kwargs)
    landing.load_raw(spark, landing_dir, run_id=RUN_IDS[1], **job_kwargs)
    quality.backfill_skipped_files(spark, backfill_dir, **job_kwargs)
    after_df = weekly.weekly_run(spark, landing_dir, run_id=RUN_IDS[3], **job_kwargs)

    assert bag(before_df, "fact_rows", "failed_rules") == {(3, None): 1}
    assert bag(after_df, "fact_rows", "failed_rules") == {(9, "metric_validity"): 1}
    assert_matches_full_rebuild(warehouse)


def test_new_run_does_not_scan_earlier_partitions(
    spark, warehouse, deliveries, backlog
):
    results = bag(
        weekly.weekly_run(
            spark, deliveries, warehouse_dir=warehouse.root, run_id=RUN_IDS[0]
        )
    )
    # Deliberately corrupt the first week's files so that any attempt to read them fails.
    for path in Path(warehouse.root).rglob(f"run_*={RUN_IDS[0]}/**/part-*"):
        path.write_bytes(b"unreadable")

    results += bag(
        weekly.weekly_run(
            spark, deliveries, warehouse_dir=warehouse.root, run_id=RUN_IDS[2]
        )
    )

    assert sorted(results) == [
        record for record in sorted(backlog[1]) if record[0] != RUN_IDS[1]
    ]


def test_invalid_and_corrected_redeliveries_update_marts_reports_and_validation(
    spark, warehouse, tmp_path
):
    def run_weekly_job(dir_name, files):
        data_dir = write_tables(tmp_path / dir_name, **make_landing_tables(files))
        result = weekly.weekly_run(spark, data_dir, warehouse_dir=warehouse.root)
        return sorted(bag(result, "fact_rows", "failed_rules"))

    orphan_encounter_lines = make_csv_lines(
        "encounters", [row("encounters", patient=uuid(7))]
    )
    patient_lines = make_csv_lines(
        "patients", [row("patients", 1, city="Moved"), row("patients", 7)]
    )
    second_run = make_csv_run(RUN_IDS[1], patients=patient_lines)

    assert run_weekly_job(
        "sound",
        make_csv_run(RUN_IDS[0], encounters=orphan_encounter_lines) | second_run,
    ) == [(1, "no_orphan_keys"), (4, None)]
    assert run_weekly_job("broken", make_csv_run(RUN_IDS[1], patients=["broken"])) == [
        (1, "no_orphan_keys,freshness")
    ]
    assert_matches_full_rebuild(warehouse)
    assert run_weekly_job("mended", second_run) == [(4, None)]
    assert warehouse.quarantined().isEmpty()


def test_incremental_build_matches_full_rebuild_and_restores_missing_partition(
    spark, warehouse, awkward_dir
):
    for run_id in (RUN_IDS[1], RUN_IDS[0]):
        for dataset in DATASETS:
            warehouse.raw_table(dataset).append(
                read_table(spark, awkward_dir, dataset.name, run_id)
            )
        stages.build(warehouse, create_single_run_df(spark, run_id))
    assert_matches_full_rebuild(warehouse)

    FCT_APPOINTMENTS.table(warehouse).clear(create_single_run_df(spark, RUN_IDS[1]))
    stages.build(warehouse, create_single_run_df(spark, RUN_IDS[0]))

    assert not filter_by_run(FCT_APPOINTMENTS.read(warehouse), RUN_IDS[1]).isEmpty()
