"""Tests for partitioning historical data into weekly batches and replaying them."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from gatehouse.datasets import CONDITIONS, DATASET_NAMES, ENCOUNTERS
from gatehouse.operators.gate import judge
from gatehouse.plans import batches
from gatehouse.plans.batches import replay_sliced_weeks, slice_weekly_batches
from gatehouse.scaling.storage import get_shared_folder
from gatehouse.sources.audit_trail import AuditTrail
from gatehouse.sources.week_folders import WeeklyBatchStore
from tests.support import (
    RUN_IDS,
    bag,
    make_run_history,
    collect_as_dict,
    row,
    make_valid_run,
    write_tables,
)

DESCRIPTIONS = [
    " padded ",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "NA",
    "carriage\rreturn",
    "é",
]


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    """Write encounters with diagnoses in the week of 30 December, and one without in the following week."""
    encounters = [
        row("encounters", number, description=text)
        for number, text in enumerate(DESCRIPTIONS, start=1)
    ]
    encounters += [
        row("encounters", 20, start_time="01/06/2025", stop_time=None),
        row("encounters", 21, start_time="?"),
    ]
    runs = make_valid_run(encounters=encounters), make_valid_run(
        RUN_IDS[1], encounters=[], conditions=[]
    )
    return write_tables(tmp_path_factory.mktemp("export"), **make_run_history(*runs))


@pytest.fixture(scope="module")
def weeks_dir(spark, export_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("weeks")
    slice_weekly_batches(spark, export_dir, out_dir=str(out_dir))
    return out_dir


def records(weeks_dir, week_start, dataset):
    (path,) = weeks_dir.glob(
        f"weeks/week_start={week_start}/dataset={dataset.name}/*.csv"
    )
    with path.open(newline="") as file:
        return list(csv.reader(file, strict=True))


def test_files_use_declared_header_and_preserve_raw_text(weeks_dir):
    header, *rows = records(weeks_dir, "2024-12-30", ENCOUNTERS)

    assert tuple(header) == ENCOUNTERS.headers
    assert Counter(fields[header.index("DESCRIPTION")] for fields in rows) == Counter(
        DESCRIPTIONS
    )


def test_week_without_diagnoses_gets_header_only_file(weeks_dir):
    assert records(weeks_dir, "2025-01-06", CONDITIONS) == [list(CONDITIONS.headers)]


def test_weekly_batch_is_complete_and_passes_validation(spark, weeks_dir):
    valid_df = judge(
        WeeklyBatchStore(spark, str(weeks_dir)).delivery(date(2025, 1, 6))
    ).where("status = 'VALID'")

    row_counts = collect_as_dict(valid_df, "dataset", "row_count")
    assert row_counts == dict.fromkeys(DATASET_NAMES, 3) | {
        "encounters": 1,
        "conditions": 0,
    }


def test_rerun_overwrites_only_weekly_batches(spark, export_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    slice_weekly_batches(spark, export_dir, out_dir=str(tmp_path))

    batch_sizes_df = slice_weekly_batches(
        spark, export_dir, out_dir=str(tmp_path), weeks=1
    )

    assert bag(batch_sizes_df) == {(date(2025, 1, 6), 1, 0): 1}
    assert [path.name for path in tmp_path.glob("weeks/week_start=*")] == [
        "week_start=2025-01-06"
    ]
    assert (tmp_path / "notes.txt").exists()


def test_replay_processes_weekly_batches_end_to_end(
    spark, export_dir, warehouse, tmp_path
):
    result_df = replay_sliced_weeks(
        spark, export_dir, warehouse_dir=warehouse.root, out_dir=str(tmp_path / "drops")
    )

    assert bag(result_df, "status") == {("VALID",): 12}
    assert (tmp_path / "drops/2025-01-06/conditions.csv").read_text() == ",".join(
        CONDITIONS.headers
    ) + "\n"
    assert bag(warehouse.raw(ENCOUNTERS), "description") == Counter(
        (text,) for text in [*DESCRIPTIONS, None]
    )
    assert bag(
        spark.read.parquet(f"{warehouse.root}/reports/rpt_payer_coverage"),
        "appointment_count",
    ) == {(8,): 1}
    assert bag(AuditTrail(warehouse).read("2024-12-30"), "stage") == {
        ("PRE_VALIDATION",): 6,
        ("LOAD",): 6,
        ("DBT",): 1,
    }


def test_large_replay_limits_weeks_staged_on_disk(
    spark, export_dir, warehouse, monkeypatch, request
):
    shared_dir = Path(get_shared_folder(spark))
    original_land_folder = batches.land_folder
    staged_weeks = []
    preexisting_files = set(shared_dir.rglob("patients.csv"))

    def land_folder_spy(*args, **kwargs):
        staged_weeks.append(
            [
                path.parent.name
                for path in set(shared_dir.rglob("patients.csv")) - preexisting_files
            ]
        )
        original_land_folder(*args, **kwargs)

    monkeypatch.setattr(batches, "land_folder", land_folder_spy)
    spark.conf.set("spark.gatehouse.maxReplayBytes", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.gatehouse.maxReplayBytes"))

    result_df = replay_sliced_weeks(spark, export_dir, warehouse_dir=warehouse.root)

    assert staged_weeks == [["2024-12-30"], ["2025-01-06"]]
    assert bag(result_df.where("rows_loaded = row_count"), "status") == {("VALID",): 12}
    assert spark.read.parquet(f"{warehouse.root}/marts/dim_patients").count() == 3
    assert bag(
        spark.read.parquet(f"{warehouse.root}/reports/rpt_payer_coverage"),
        "appointment_count",
    ) == {(8,): 1}
    assert bag(AuditTrail(warehouse).read(), "stage") == {
        ("PRE_VALIDATION",): 12,
        ("LOAD",): 12,
        ("DBT",): 2,
    }
