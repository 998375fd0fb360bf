"""Test the command-line interface and its exit codes."""

import pytest

from gatehouse import cli
from gatehouse.models.marts import FCT_APPOINTMENTS
from gatehouse.sources.audit_trail import AuditTrail
from tests.support import (
    RUN_IDS,
    bag,
    make_csv_run,
    make_run_history,
    make_landing_tables,
    row,
    make_valid_run,
    write_tables,
)


def test_weekly_run_builds_validated_warehouse_from_landing_files(
    warehouse, tmp_path, capsys
):
    run_dir = tmp_path / "drops" / RUN_IDS[0]
    run_dir.mkdir(parents=True)
    for (_, dataset), lines in make_csv_run().items():
        (run_dir / f"{dataset}_{RUN_IDS[0]}.csv").write_text("\n".join(lines))
    dir_args = ["--csv-dir", str(run_dir.parent), "--warehouse-dir", warehouse.root]

    exit_code = cli.main(
        [
            "weekly_run",
            *dir_args,
            "--run-id",
            RUN_IDS[0],
            "--scheduled-at",
            "2999-01-01T08:00+02:00",
        ]
    )

    assert exit_code == 0
    assert "RUN_SUCCESS" in capsys.readouterr().out
    assert FCT_APPOINTMENTS.read(warehouse).count() == 3
    assert bag(AuditTrail(warehouse).read().where("stage = 'SENSING'"), "status") == {
        ("ON_TIME",): 6
    }
    assert len(list(run_dir.iterdir())) == 6


def test_stages_can_run_individually(warehouse, tmp_path):
    def run_stage(job, data_dir, *options):
        return cli.main(
            [job, "--data-dir", data_dir, "--warehouse-dir", warehouse.root, *options]
        )

    landing_dir = write_tables(
        tmp_path / "landed", **make_landing_tables(make_csv_run())
    )
    run_args = ["--run-id", RUN_IDS[0]]
    raw_dir = f"{warehouse.root}/raw"
    audit_dir = f"{warehouse.root}/audit"

    exit_codes = [
        run_stage("sense_deliveries", landing_dir, *run_args),
        run_stage("prevalidate_landing", landing_dir, *run_args),
        run_stage("load_raw", landing_dir, *run_args, "--as-gated"),
        run_stage("build_warehouse", raw_dir),
        run_stage("postvalidate_warehouse", raw_dir, *run_args, "--as-built"),
        run_stage("run_summary", audit_dir, *run_args),
    ]

    summary = AuditTrail(warehouse).read_alerts().orderBy("recorded_at").collect()[-1]
    assert exit_codes == [0] * 6
    assert (summary.detail["encounters"], summary.detail["post_validation"]) == (
        "VALID (3 rows)",
        "SUCCESS",
    )


@pytest.mark.parametrize(
    "run_id, status", [(RUN_IDS[0], 0), (RUN_IDS[1], cli.EXIT_RULES_FAILED)]
)
def test_rule_failures_return_dedicated_exit_code(spark, tmp_path, run_id, status):
    data_dir = write_tables(
        tmp_path,
        **make_run_history(
            make_valid_run(RUN_IDS[0]), make_valid_run(RUN_IDS[1], encounters=[])
        ),
    )

    assert (
        cli.main(["postvalidate_warehouse", "--data-dir", data_dir, "--run-id", run_id])
        == status
    )


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    encounters = [
        row("encounters", 1, RUN_IDS[0]),
        row("encounters", 2, RUN_IDS[0]),
        row("encounters", 3, RUN_IDS[1]),
    ]
    data_dir = write_tables(tmp_path, **make_valid_run(encounters=encounters))
    output_dir = str(tmp_path / "result")

    cli.main(
        [
            "provider_appointments_for_run",
            "--data-dir",
            data_dir,
            "--run-id",
            RUN_IDS[0],
            "--save",
            output_dir,
        ]
    )

    assert bag(spark.read.parquet(output_dir)) == {("Test Provider", 2): 1}


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["weekly_run"],
        ["prevalidate_landing", "--data-dir", "tables", "--policy", "lax"],
    ],
)
def test_invalid_arguments_exit_with_usage_code(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)

    assert exc_info.value.code == cli.EXIT_USAGE


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
