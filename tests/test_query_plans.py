"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re
from random import Random

import pytest

from gatehouse.cli import JOBS
from gatehouse.models.marts import FCT_APPOINTMENTS
from gatehouse.sources.tables import filter_by_run, read_table
from tests.support import add_part_file, bag, row, write_tables


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_scanned_columns(plan, table):
    scans = re.findall(
        rf"{table}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize(
    "name",
    [
        "cascade_skip",
        "cascade_root_causes",
        "malformed_records",
        "expectation_suite",
        "check_row_counts",
        "failing_encounter_rows",
        "referential_integrity_report",
        "model_tests",
        "orphan_appointments",
        "executive_overview",
        "top_diagnoses_by_clinic",
        "sla_on_time_rate",
    ],
)
def test_job_avoids_cross_joins_and_python_udfs(spark, sample_dir, explain, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow",
        explain(JOBS[name](spark, sample_dir)),
    )


def test_report_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(JOBS["rpt_clinic_activity"](spark, sample_dir))

    assert get_scanned_columns(plan, "encounters") == [
        {"organization", "start_time", "total_claim_cost"}
    ]
    assert get_scanned_columns(plan, "organizations") == [
        {"id", "name", "run_id", "loaded_at"}
    ]


def test_latest_run_filter_is_pushed_down(spark, sample_dir, explain):
    plan = explain(JOBS["provider_appointments_for_run"](spark, sample_dir))

    assert re.search(r"PushedFilters.*EqualTo\(run_id", plan)


def test_run_filter_prunes_fact_table_partitions(spark, sample_dir, warehouse, explain):
    fact_df = FCT_APPOINTMENTS.write(
        warehouse, read_table(spark, sample_dir, "encounters")
    )

    assert re.search(
        r"PartitionFilters.*run_id.*2025-01-13",
        explain(filter_by_run(fact_df, "2025-01-13")),
    )


def test_duplicate_keys_are_partially_aggregated_before_shuffle(
    spark, sample_dir, explain
):
    for name, aggregate in (
        ("mark_duplicate_conditions", "partial_count"),
        ("stg_patients", "partial_max"),
    ):
        plan = explain(JOBS[name](spark, sample_dir))

        assert aggregate in plan
        assert "Window" not in plan


def test_filter_on_typed_columns_does_not_repeat_casts(spark, sample_dir, explain):
    assert (
        explain(JOBS["invalid_fact_rows"](spark, sample_dir)).count("as decimal(18,2)")
        == 3
    )


def test_only_single_task_reads_are_repartitioned(spark, tmp_path, explain):
    rows = [
        row("encounters", number, description=Random(number).randbytes(200).hex())
        for number in range(10_000)
    ]
    single_file_df = read_table(
        spark,
        write_tables(tmp_path / "one", encounters=rows),
        "encounters",
        spread=True,
    )
    for part in (rows[:100], rows[100:]):
        add_part_file(tmp_path / "many", "encounters", part)
    multi_file_df = read_table(spark, str(tmp_path / "many"), "encounters", spread=True)

    assert "Exchange" in explain(single_file_df)
    assert "Exchange" not in explain(multi_file_df)
    assert bag(single_file_df) == bag(multi_file_df)
