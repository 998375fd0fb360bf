"""Test jobs on small inputs against manually calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gatehouse.cli import JOBS
from gatehouse.datasets import PAYERS
from gatehouse.sources.audit_trail import AuditTrail
from gatehouse.sources.tables import read_table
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

NOON = datetime(2025, 1, 6, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables."""
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def make_log_entry(stage, status, minute=0, run_id=RUN_IDS[0], **columns):
    recorded_at = NOON + timedelta(minutes=minute)
    return {
        "run_id": run_id,
        "stage": stage,
        "status": status,
        "recorded_at": recorded_at,
        **columns,
    }


def test_dim_payers_takes_all_columns_from_latest_loaded_row(run):
    snapshots = [
        row("payers", 1, RUN_IDS[1], name="Newer run", amount_covered="5"),
        row(
            "payers",
            1,
            RUN_IDS[0],
            name=" Reloaded ",
            unique_customers="12.5",
            loaded_at=datetime(2025, 6, 1),
        ),
    ]

    payers = run("dim_payers", payers=snapshots)

    assert bag(
        payers, "payer_name", "ownership", "amount_covered", "unique_customers"
    ) == {("Reloaded", "PRIVATE", None, Decimal(13)): 1}


def test_clinic_activity_uses_local_time_weeks_and_avoids_snapshot_fan_out(run):
    encounters = [
        row("encounters", 1, start_time="2025-01-05T23:30:00-05:00"),
        row("encounters", 2, start_time="01/06/2025", total_claim_cost="-0.005"),
        row("encounters", 3, start_time="2025", total_claim_cost="$5"),
        row("encounters", 4, organization=uuid(2)),
    ]

    report = run(
        "rpt_clinic_activity",
        encounters=encounters,
        organizations=[row("organizations", 1, r) for r in RUN_IDS],
    )

    assert bag(report, "appointment_week", "appointment_count", "total_claim_cost") == {
        (date(2024, 12, 30), 1, Decimal(100)): 1,
        (date(2025, 1, 6), 1, Decimal("-0.01")): 1,
        (None, 1, None): 1,
    }


def test_coverage_ratio_is_zero_for_zero_claim_cost_and_null_for_null_coverage(run):
    encounters = [
        row("encounters", payer=uuid(1), total_claim_cost="0"),
        row("encounters", payer=uuid(2), payer_coverage=None),
        row("encounters", payer=uuid(3), total_claim_cost="40"),
    ]

    report = run("rpt_payer_coverage", **make_valid_run(encounters=encounters))

    assert collect_as_dict(report, "payer_key", "coverage_ratio") == {
        uuid(1): 0.0,
        uuid(2): None,
        uuid(3): 2.0,
    }


def test_post_validation_compares_raw_amounts_beyond_double_precision(run):
    smaller = "9999999999999999.994"
    greater = "9999999999999999.995"
    encounters = [
        row("encounters", 1, total_claim_cost=smaller, payer_coverage=greater),
        row("encounters", 2, total_claim_cost=greater, payer_coverage=smaller),
    ]

    assert bag(
        run("postvalidate_raw_files", **make_valid_run(encounters=encounters)),
        "over_covered",
    ) == {(1,): 1}


def test_age_band_changes_on_eighteenth_birthday(run):
    encounters = [
        row("encounters", start_time=day)
        for day in ("1980-05-16", "1998-05-16", "1998-05-17", "1998-05-18")
    ]

    report = run(
        "utilization_by_patient_group", **make_valid_run(encounters=encounters)
    )

    assert collect_as_dict(report, "age_band", "appointment_count") == {
        "unknown": 1,
        "0-17": 1,
        "18-44": 2,
    }


def test_sla_deadline_is_inclusive_and_minutes_late_rounds_up(run):
    delays = {
        "payers.csv": timedelta(hours=1),
        "patients.csv": timedelta(hours=1, microseconds=1),
    }
    listing = [
        {
            "run_id": RUN_IDS[0],
            "file_name": name,
            "is_dir": False,
            "modified_at": NOON + delay,
        }
        for name, delay in delays.items()
    ]

    deliveries = run(
        "sense_deliveries",
        run_schedule=[{"run_id": RUN_IDS[0], "scheduled_at": NOON}],
        drop_listing=listing,
    )

    assert bag(deliveries, "status", "minutes_late") == {
        ("ON_TIME", 0): 1,
        ("SLA_MISSED", 1): 1,
        ("SLA_MISSED", None): 4,
    }


def test_turnover_reflects_truncated_snapshot(run):
    patient_numbers_by_run = {
        RUN_IDS[0]: [1, 2, 3, 4],
        RUN_IDS[1]: [1],
        RUN_IDS[2]: [1, 2, 2, 5],
    }
    patients = [
        row("patients", number, run_id)
        for run_id, numbers in patient_numbers_by_run.items()
        for number in numbers
    ]

    turnover = run("snapshot_turnover", **make_valid_run(patients=patients)).where(
        "dataset = 'patients'"
    )

    assert sorted(bag(turnover.drop("dataset"))) == [
        (RUN_IDS[0], None, 4, 4, 0, None),
        (RUN_IDS[1], RUN_IDS[0], 1, 0, 3, 0.75),
        (RUN_IDS[2], RUN_IDS[1], 3, 2, 0, 0.0),
    ]


def test_skipped_status_supersedes_valid_and_does_not_fail_run(run):
    audit = [
        make_log_entry("PRE_VALIDATION", "REJECTED", dataset="payers", row_count=9),
        make_log_entry(
            "PRE_VALIDATION", "VALID", minute=1, dataset="payers", row_count=3
        ),
        make_log_entry("PRE_VALIDATION", "SKIPPED", minute=1, dataset="payers"),
    ]

    summary = run("run_summary", run_audit=audit)

    assert bag(
        summary, "payers_summary", "patients_summary", "post_validation", "event"
    ) == {("SKIPPED (0 rows)", None, "not run", "RUN_SUCCESS"): 1}


def test_rejection_alert_formats_email_and_chat_messages(run):
    rejection = make_log_entry(
        "PRE_VALIDATION",
        "REJECTED",
        dataset="payers",
        failed_checks=["schema", None, "duplicates"],
    )

    (message,) = run(
        "alert_messages", run_audit=[rejection, make_log_entry("LOAD", "REJECTED")]
    ).collect()

    assert message.email_subject == "[Platform] PRE_VALIDATION_FAILED (run 2025-01-06)"
    assert message.email_body.split("\n") == [
        "Platform: PRE_VALIDATION_FAILED",
        "Run ID: 2025-01-06",
        "",
        "dataset: payers",
        "row_count: unknown",
        "failed_checks: schema, duplicates",
    ]
    assert message.chat_text.split("\n") == [
        ":x: *Platform: PRE_VALIDATION_FAILED*",
        "Run ID: `2025-01-06`",
        "*dataset:* payers",
        "*row_count:* unknown",
        "*failed_checks:* schema, duplicates",
    ]


def test_model_tests_count_values_for_unique_and_rows_for_other_checks(run):
    encounters = [
        *[row("encounters", 1, payer="")] * 3,
        row("encounters", id=None, patient=None, provider=None),
    ]
    conditions = [row("conditions", 1), row("conditions", 9, patient=None)]

    results = run(
        "model_tests",
        **make_valid_run(
            encounters=encounters, conditions=conditions, payers=[row("payers")] * 2
        ),
    )

    assert results.count() == 18
    assert sorted(bag(results.where("NOT passed").drop("passed"))) == [
        ("conditions_detail", "encounter_id", "relationships", 1),
        ("conditions_detail", "patient_key", "not_null", 1),
        ("fct_appointments", "encounter_id", "not_null", 1),
        ("fct_appointments", "encounter_id", "unique", 1),
        ("fct_appointments", "patient_key", "not_null", 1),
        ("fct_appointments", "payer_key", "relationships", 3),
    ]


def test_profile_excludes_unparseable_files_and_references_to_them(run):
    encounters = [
        row("encounters", 1, patient="NA", payer=None, provider=uuid(9)),
        row("encounters", 2, payer=uuid(9)),
    ]
    files = make_csv_run(
        encounters=make_csv_lines("encounters", encounters),
        providers=["Id", '"cut off'],
        payers=[",".join(["Id", "name", "EXTRA", *PAYERS.headers[2:]])],
        organizations=None,
    )

    assert sorted(
        bag(run("profile_export", **make_landing_tables(files)).drop("run_id"))
    ) == [
        ("conditions", None, None, 3, True, 1),
        ("encounters", None, None, 2, True, 2),
        ("patients", None, None, 3, True, None),
        ("payers", "NAME", "EXTRA,name", 0, False, None),
    ]


def test_referential_integrity_is_checked_per_run_and_ignores_null_payer(run):
    encounters = [
        *[row("encounters", 1, patient=uuid(4))] * 2,
        row("encounters", 2, patient="NA", payer="NULL"),
    ]
    tables = make_run_history(
        make_valid_run(RUN_IDS[0], encounters=encounters, providers=[], conditions=[]),
        make_valid_run(RUN_IDS[1], size=4),
    )

    report = run("referential_integrity_report", **tables).where(
        f"run_id = '{RUN_IDS[0]}'"
    )

    assert sorted(
        bag(report, "parent", "checked_rows", "orphan_rows", "orphan_keys")
    ) == [
        ("organizations", 3, 0, 0),
        ("patients", 3, 3, 1),
        ("payers", 2, 0, 0),
    ]


def test_orphan_check_is_case_sensitive_and_flags_null_keys_only_for_patients(run):
    encounters = [
        *[row("encounters", 1, organization=uuid(1).upper())] * 2,
        row("encounters", 2, patient=None, payer=None),
    ]
    patients = [row("patients"), row("patients", id=None)]

    orphans = run(
        "orphan_appointments",
        **make_valid_run(encounters=encounters, patients=patients),
    ).drop("run_id")

    assert bag(orphans) == {
        (uuid(1), "dim_clinics", uuid(1).upper()): 2,
        (uuid(2), "dim_patients", None): 1,
    }


def test_duplicate_encounter_excess_sums_all_but_latest_claim(run):
    encounters = [
        *[row("encounters", 1)] * 2,
        row("encounters", 1, RUN_IDS[2], total_claim_cost="30"),
        row("encounters", 2),
    ]

    duplicates = run(
        "repeated_encounters", encounters=encounters + [row("encounters", id=None)] * 2
    )

    assert bag(duplicates) == {
        (uuid(1), 3, 2, RUN_IDS[0], RUN_IDS[2], Decimal(30), Decimal(200)): 1
    }


def test_executive_overview_has_monthly_unknown_and_grand_total_rows(run):
    encounters = [
        row("encounters", 1),
        row(
            "encounters",
            2,
            patient=uuid(2),
            total_claim_cost="300",
            payer_coverage=None,
        ),
        row(
            "encounters",
            3,
            start_time="soon",
            provider=None,
            total_claim_cost="0",
            payer_coverage="20",
        ),
    ]

    assert sorted(bag(run("executive_overview", encounters=encounters))) == [
        ("2025-01", 2, 2, 1, 1, Decimal(400), Decimal(80), 200.0, 0.2),
        ("all", 3, 2, 1, 1, Decimal(400), Decimal(100), pytest.approx(400 / 3), 0.25),
        ("unknown", 1, 1, 0, 1, Decimal(0), Decimal(20), 0.0, 0.0),
    ]


def test_payer_mix_aggregates_by_name_and_excludes_unknown_payers(run):
    payers = [
        row("payers", 1, name="Alpha"),
        row("payers", 2, name=" Alpha "),
        row("payers", 3, name="alpha"),
    ]
    encounters = [
        row("encounters", payer=uuid(number), total_claim_cost=str(50 * number))
        for number in (1, 2, 3, 4)
    ]

    assert list(
        map(tuple, run("payer_mix", payers=payers, encounters=encounters).collect())
    ) == [
        ("Alpha", 2, Decimal(160), Decimal(150), 0.5),
        ("alpha", 1, Decimal(80), Decimal(150), 0.5),
    ]


def test_dim_date_has_no_gaps_across_year_boundary(run):
    start_times = [
        "12/31/2024",
        "2025-01-02T23:59:59-10:00",
        "2025-01-02",
        "2025-02-30",
    ]

    assert sorted(
        bag(
            run(
                "dim_date",
                encounters=[
                    row("encounters", start_time=start) for start in start_times
                ],
            )
        )
    ) == [
        (date(2024, 12, 31), 2024, 4, 12, date(2024, 12, 30), date(2024, 12, 1), 2, 1),
        (date(2025, 1, 1), 2025, 1, 1, date(2024, 12, 30), date(2025, 1, 1), 3, 0),
        (date(2025, 1, 2), 2025, 1, 1, date(2024, 12, 30), date(2025, 1, 1), 4, 2),
    ]


def test_sla_on_time_rate_selects_recent_runs_by_sensing_time(spark, tmp_path):
    audit = [
        make_log_entry("SENSING", "ON_TIME", 0, RUN_IDS[2], dataset="payers"),
        make_log_entry("SENSING", "ON_TIME", 0, RUN_IDS[2], dataset="patients"),
        make_log_entry("SENSING", "SLA_MISSED", 5, RUN_IDS[0], dataset="payers"),
        make_log_entry("LOAD", "SUCCESS", 9, RUN_IDS[2], dataset="payers"),
    ]

    rates = JOBS["sla_on_time_rate"](
        spark, write_tables(tmp_path, run_audit=audit), recent_runs=1
    )

    assert sorted(bag(rates)) == [
        ("patients", 1, 1, 1.0, 0, None),
        ("payers", 2, 1, 0.5, 1, 0.0),
    ]


def test_run_health_counts_rejection_once_and_separates_task_and_validation_failures(
    run,
):
    audit = [
        make_log_entry("SENSING", "SLA_MISSED", dataset="payers"),
        make_log_entry("PRE_VALIDATION", "REJECTED", dataset="payers", row_count=9),
        make_log_entry("LOAD", "REJECTED", dataset="payers"),
        make_log_entry(
            "LOAD", "SUCCESS", run_id=RUN_IDS[1], dataset="payers", row_count=7
        ),
        make_log_entry("DBT", "FAILED"),
        *[make_log_entry("POST_VALIDATION", "FAILED")] * 2,
    ]

    assert bag(run("run_health", run_audit=audit)) == {
        (NOON.date(), "payers", 2, 1, 1, 0, 1, 7, 0, 0): 1,
        (NOON.date(), None, 1, 0, 0, 0, 0, 0, 2, 1): 1,
    }


def test_failed_checks_count_once_per_entry_and_empty_list_counts_as_unknown(run):
    audit = [
        make_log_entry(
            "PRE_VALIDATION",
            "REJECTED",
            0,
            dataset="payers",
            failed_checks=["schema", "schema", None],
        ),
        make_log_entry(
            "PRE_VALIDATION", "REJECTED", 5, dataset="payers", failed_checks=["schema"]
        ),
        make_log_entry(
            "PRE_VALIDATION",
            "SKIPPED",
            6,
            dataset="payers",
            failed_checks=["cascade_skip"],
        ),
        make_log_entry("POST_VALIDATION", "FAILED", failed_checks=[]),
    ]

    assert bag(run("failed_check_counts", run_audit=audit)) == {
        ("PRE_VALIDATION", "payers", "schema", 2, 1, NOON + timedelta(minutes=5)): 1,
        ("POST_VALIDATION", None, "unknown", 1, 1, NOON): 1,
    }


def test_cast_loss_counts_null_markers_and_overflow_but_not_rounding(run):
    claim_costs = ["1.005", " NA", "1e16", "  ", None]
    encounters = [row("encounters", total_claim_cost=cost) for cost in claim_costs]

    report = run("cast_loss_report", encounters=encounters, conditions=[], patients=[])

    assert report.count() == 5
    assert bag(report.where("lost_rows > 0")) == {
        ("encounters", RUN_IDS[0], "total_claim_cost", 3, 2, " NA"): 1
    }


def test_gated_activity_uses_valid_clinic_file_even_from_blocked_run(run):
    blocked_run = make_valid_run(
        RUN_IDS[1],
        payers=[],
        organizations=[row("organizations", 1, RUN_IDS[1], name="Renamed")],
    )
    rejected_run = make_valid_run(
        RUN_IDS[2],
        organizations=[row("organizations", 1, RUN_IDS[2], name="Sent twice")] * 2,
    )

    report = run(
        "gated_clinic_activity",
        **make_run_history(make_valid_run(RUN_IDS[0]), blocked_run, rejected_run),
    )

    assert bag(report) == {(uuid(1), "Renamed", date(2024, 12, 30), 3, Decimal(300)): 1}


def test_reload_duplicates_facts_but_not_dimensions_and_logs_both_loads(
    spark, warehouse, tmp_path
):
    files = make_csv_run(RUN_IDS[0]) | make_csv_run(RUN_IDS[1], organizations=None)
    data_dir = write_tables(tmp_path / "input", **make_landing_tables(files))

    assert sorted(
        bag(JOBS["reload_runs_append"](spark, data_dir, warehouse_dir=warehouse.root))
    ) == [
        ("conditions_detail", 3, 3, 6, 6),
        ("dim_clinics", 3, 3, 6, 3),
        ("dim_patients", 6, 3, 12, 3),
        ("dim_payers", 6, 3, 12, 3),
        ("dim_providers", 3, 3, 6, 3),
        ("fct_appointments", 3, 3, 6, 6),
    ]
    assert bag(AuditTrail(warehouse).read(), "stage") == {("LOAD",): 24}


def test_inject_truncation_keeps_first_record_and_leaves_source_unchanged(
    spark, tmp_path
):
    files = {
        (RUN_IDS[0], "payers"): ["Id", "", '"cut', "last"],
        (RUN_IDS[0], "patients"): ["Id"],
        (RUN_IDS[0], "providers"): [],
    }
    data_dir = write_tables(tmp_path / "input", **make_landing_tables(files))
    out_dir = str(tmp_path / "dirty")

    report = JOBS["inject_truncation"](spark, data_dir, out_dir=out_dir)

    assert sorted(bag(report.drop("run_id"))) == [
        ("patients", None, 0, 0, False),
        ("payers", '"cut', 2, 1, True),
    ]
    assert [
        read_table(spark, directory, "landing_lines").count()
        for directory in (data_dir, out_dir)
    ] == [3, 1]


def test_dirty_batch_drill_rejects_quarantines_and_alerts_on_both_corrupted_files(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "input", **make_valid_run(size=11))
    out_dir = str(tmp_path / "dirty")

    report = JOBS["dirty_batch_drill"](
        spark, data_dir, warehouse_dir=warehouse.root, out_dir=out_dir
    )

    assert sorted(
        bag(report, "dataset", "rows_corrupted", "status", "rows_loaded")
    ) == [
        ("conditions", 0, "SKIPPED", 0),
        ("encounters", 0, "SKIPPED", 0),
        ("organizations", 3, "REJECTED", 0),
        ("patients", 2, "REJECTED", 0),
        ("payers", 0, "VALID", 11),
        ("providers", 0, "SKIPPED", 0),
    ]
    assert bag(warehouse.quarantined(), "dataset") == {
        ("organizations",): 12,
        ("patients",): 12,
    }
    assert bag(AuditTrail(warehouse).read_alerts(), "failed_checks") == {
        ("id_format",): 1,
        ("mandatory_fields",): 1,
    }
    patient_dfs = (
        read_table(spark, directory, "patients") for directory in (data_dir, out_dir)
    )
    assert [df.where("birthdate IS NULL").count() for df in patient_dfs] == [0, 2]


def test_patient_history_adds_version_for_reverted_address_and_keeps_absent_patients_current(
    run,
):
    snapshots = [
        *(
            row("patients", 1, run_id, city=city)
            for run_id, city in zip(RUN_IDS, ["Here", " Here ", "There", "Here"])
        ),
        row(
            "patients",
            1,
            RUN_IDS[1],
            city="Corrected since",
            loaded_at=datetime(2025, 1, 1),
        ),
        *(
            row("patients", 2, run_id, city=None, income=run_id)
            for run_id in RUN_IDS[::2]
        ),
        row("patients", id=None),
    ]

    versions = run("patient_history", patients=snapshots)

    assert sorted(bag(versions, *versions.columns[:5], "city")) == [
        (uuid(1), 1, RUN_IDS[0], RUN_IDS[2], False, "Here"),
        (uuid(1), 2, RUN_IDS[2], RUN_IDS[3], False, "There"),
        (uuid(1), 3, RUN_IDS[3], None, True, "Here"),
        (uuid(2), 1, RUN_IDS[0], None, True, None),
    ]
