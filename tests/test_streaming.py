"""Tests for streaming jobs with out-of-order data, interruptions and restarts."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from gatehouse import stages
from gatehouse.datasets import IDENTITY_COLUMNS
from gatehouse.plans import streams
from gatehouse.sources.audit_trail import AuditTrail
from gatehouse.sources.deliveries import LandedFiles
from gatehouse.sources.warehouse import Table
from gatehouse.streaming import landing_gate
from tests.support import (
    RUN_IDS,
    add_part_file,
    bag,
    make_csv_run,
    write_landing_files,
    make_landing_tables,
    collect_as_dict,
    row,
    uuid,
    write_tables,
)


def remove_last_checkpoint_commit(warehouse):
    """Simulate a crash after a micro-batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = Path(warehouse.root).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_with_replay(spark, warehouse, job, data_dir, *batches):
    """Run a streaming job after each batch of rows keyed by table, replaying a micro-batch on every restart."""
    for batch_index, batch in enumerate(batches):
        for table, rows in batch.items():
            add_part_file(data_dir, table, rows)
        if batch_index:
            remove_last_checkpoint_commit(warehouse)
        result = job(spark, str(data_dir), warehouse_dir=warehouse.root)
    return result


def test_every_encounter_is_appended_exactly_once(spark, warehouse, tmp_path):
    first = [row("encounters", 1, RUN_IDS[1])] * 2
    second = [row("encounters", 1, RUN_IDS[1]), row("encounters", 2, RUN_IDS[0])]

    result = run_stream_with_replay(
        spark,
        warehouse,
        streams.stream_fact_append,
        tmp_path,
        {"encounters": first},
        {"encounters": second},
    )

    assert sorted(bag(result, "run_id", "raw_rows", "fact_rows")) == [
        (RUN_IDS[0], 1, 1),
        (RUN_IDS[1], 3, 3),
    ]


def test_patient_upsert_keeps_latest_record_when_rows_arrive_out_of_order(
    spark, warehouse, tmp_path
):
    first = [
        row("patients", 1, RUN_IDS[1], city="New"),
        row("patients", 2, RUN_IDS[0], city="Old"),
    ]
    second = [
        row("patients", 1, RUN_IDS[0], city="Old"),
        row("patients", 2, RUN_IDS[1], city="New"),
    ]

    result = run_stream_with_replay(
        spark,
        warehouse,
        streams.stream_patient_upsert,
        tmp_path,
        {"patients": first},
        {"patients": second},
    )

    assert bag(result, "city", "rows_seen") == {("New", 2): 2}


def test_history_is_replayed_in_multiple_batches_without_identity_columns(
    spark, warehouse, sample_dir
):
    first, second = (
        bag(
            streams.stream_patient_upsert(
                spark, sample_dir, warehouse_dir=warehouse.root
            )
        )
        for _ in "12"
    )
    stored_columns = {
        name
        for file in Path(warehouse.root).rglob("*.parquet")
        for name in pq.read_schema(file).names
    }

    assert first == second
    assert len(list(Path(warehouse.root).glob("progress/*/commits/[0-9]"))) == 3
    assert "birthdate" in stored_columns and not stored_columns & set(IDENTITY_COLUMNS)


def test_clinic_activity_includes_late_arriving_encounters_and_clinics(
    spark, warehouse, tmp_path
):
    encounters = [row("encounters", 1), row("encounters", 2, organization=uuid(2))]
    first = {"encounters": encounters, "organizations": [row("organizations", 1)]}
    second = {
        "encounters": [row("encounters", 3, "2026-01-05")],
        "organizations": [row("organizations", 2)],
    }

    result = run_stream_with_replay(
        spark, warehouse, streams.stream_clinic_activity, tmp_path, first, second
    )

    assert sorted(bag(result)) == [
        (uuid(1), "Test Clinic", date(2024, 12, 30), 2, Decimal(200), 1),
        (uuid(2), "Test Clinic", date(2024, 12, 30), 1, Decimal(100), 0),
    ]


def test_late_redelivery_marks_on_time_file_as_late(spark, warehouse, tmp_path):
    def make_listing_entry(file_name, hour):
        return {
            "run_id": RUN_IDS[0],
            "file_name": file_name,
            "is_dir": False,
            "modified_at": datetime(2025, 1, 6, hour),
        }

    write_tables(
        tmp_path,
        run_schedule=[
            {"run_id": run_id, "scheduled_at": datetime(2025, 1, 6, 6)}
            for run_id in RUN_IDS[:2]
        ],
    )
    first = {
        "drop_listing": [
            make_listing_entry("payers.csv", 7),
            make_listing_entry("patients.csv", 6),
        ]
    }
    second = {
        "drop_listing": [
            make_listing_entry("patients_2.csv", 9),
            make_listing_entry("payers_0.csv", 1),
        ]
    }

    result = run_stream_with_replay(
        spark, warehouse, streams.stream_delivery_deadlines, tmp_path, first, second
    )

    assert sorted(bag(result)) == [
        (RUN_IDS[0], 1, 1, 4, datetime(2025, 1, 6, 9)),
        (RUN_IDS[1], 0, 0, 6, None),
    ]


def test_run_status_keeps_latest_entry_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    def make_audit_batch(status, minute):
        recorded_at = datetime(2025, 1, 6, 7, minute)
        return {
            "run_audit": [
                {
                    "run_id": RUN_IDS[0],
                    "stage": "PRE_VALIDATION",
                    "status": status,
                    "recorded_at": recorded_at,
                }
            ]
        }

    batches = [
        make_audit_batch("SKIPPED", 5),
        make_audit_batch("VALID", 5),
        make_audit_batch("REJECTED", 1),
    ]

    result = run_stream_with_replay(
        spark, warehouse, streams.stream_run_status, tmp_path, *batches
    )

    assert bag(result, "dataset", "status", "entries") == {(None, "SKIPPED", 3): 1}


def test_replayed_batch_does_not_duplicate_rows_or_audit_entries(
    spark, warehouse, tmp_path
):
    tables = make_landing_tables(
        make_csv_run(RUN_IDS[1]) | make_csv_run(RUN_IDS[0], encounters=["broken"])
    )
    batches = (
        {
            name: [record for record in tables[name] if record["file_id"] in file_ids]
            for name in ("landing_lines", "landing_files")
        }
        for file_ids in (range(6), range(6, 12))
    )

    result = run_stream_with_replay(
        spark, warehouse, streams.stream_landing_gate, tmp_path, *batches
    )

    assert bag(result, "run_id", "rows_loaded") == {
        (RUN_IDS[0], 3): 4,
        (RUN_IDS[0], 0): 2,
        (RUN_IDS[1], 3): 6,
    }
    assert bag(AuditTrail(warehouse).read(RUN_IDS[1]), "stage") == {
        ("PRE_VALIDATION",): 6,
        ("LOAD",): 6,
    }
    assert bag(warehouse.quarantined(), "run_id", "line") == {(RUN_IDS[0], "broken"): 1}


def test_single_file_source_ingests_added_rows_and_raises_on_removed_rows(
    spark, warehouse, tmp_path
):
    def run_stream(*encounters):
        data_dir = write_tables(tmp_path, encounters=encounters)
        result = streams.stream_fact_append(
            spark, data_dir, warehouse_dir=warehouse.root
        )
        return sorted(bag(result, "run_id", "raw_rows", "fact_rows"))

    first = row("encounters", 1, RUN_IDS[0])
    second = row("encounters", 2, RUN_IDS[1])

    assert run_stream(first) == [(RUN_IDS[0], 1, 1)]
    assert run_stream(second, first, first) == [(RUN_IDS[0], 2, 2), (RUN_IDS[1], 1, 1)]
    with pytest.raises(ValueError, match="lost or changed rows"):
        run_stream(second)


def test_new_file_with_old_modification_time_is_ingested(spark, warehouse, tmp_path):
    run_stream_with_replay(
        spark,
        warehouse,
        streams.stream_fact_append,
        tmp_path,
        {"encounters": [row("encounters")]},
    )
    add_part_file(tmp_path, "encounters", [row("encounters", 2)])
    os.utime(tmp_path / "encounters.parquet" / "part-1.parquet", (10**9, 10**9))

    assert (
        streams.stream_fact_append(spark, str(tmp_path), warehouse_dir=warehouse.root)
        .first()
        .fact_rows
        == 2
    )


def test_late_file_with_lower_id_completes_its_run(spark, warehouse, tmp_path):
    tables = make_landing_tables(make_csv_run())
    late_file, *on_time_files = tables["landing_files"]
    batches = {
        "landing_lines": tables["landing_lines"],
        "landing_files": on_time_files,
    }, {"landing_files": [late_file]}

    result = run_stream_with_replay(
        spark, warehouse, streams.stream_landing_gate, tmp_path, *batches
    )

    assert bag(result, "status", "rows_loaded") == {("VALID", 3): 6}


def test_batch_rewrites_only_affected_weekly_partitions(spark, warehouse, tmp_path):
    def run_and_list_part_files(*run_ids):
        entry = {
            "stage": "LOAD",
            "status": "SUCCESS",
            "recorded_at": datetime(2025, 2, 1),
        }
        rows = [{"run_id": run_id, **entry} for run_id in run_ids]
        streams.stream_run_status(
            spark,
            add_part_file(tmp_path, "run_audit", rows),
            warehouse_dir=warehouse.root,
        )
        return set(Path(warehouse.root).glob("current/*/*/part-*"))

    files_before = run_and_list_part_files(*RUN_IDS, "unnamed")

    assert {
        path.parent.name
        for path in run_and_list_part_files(f"{RUN_IDS[1]}-east") - files_before
    } == {f"bucket={RUN_IDS[1]}-green"}


def test_drop_folder_stream_revalidates_run_as_files_arrive(spark, warehouse, tmp_path):
    def run_stream(files, **arrival_options):
        data_dir = str(tmp_path / "landed")
        drop_dir = write_landing_files(tmp_path / "drops", files, **arrival_options)
        result = streams.stream_drop_folder(
            spark, data_dir, drop_dir=drop_dir, warehouse_dir=warehouse.root
        )
        return collect_as_dict(
            result.where("rows_loaded <> 3"), "dataset", "failed_checks"
        )

    payers_key = (RUN_IDS[1], "payers")
    skipped_datasets = {"encounters": None, "conditions": None}

    assert run_stream(
        make_csv_run(RUN_IDS[0]) | make_csv_run(RUN_IDS[1], payers=None)
    ) == {"payers": "file_missing", **skipped_datasets}
    assert (
        run_stream({payers_key: make_csv_run(RUN_IDS[1])[payers_key]}, minute=-60_000)
        == {}
    )
    assert run_stream({payers_key: b""}, minute=5, suffix="_again") == {
        "payers": "parseability",
        **skipped_datasets,
    }
    assert run_stream({}) == {"payers": "parseability", **skipped_datasets}
    assert bag(AuditTrail(warehouse).read().where("stage = 'LOAD'"), "run_id") == {
        (RUN_IDS[0],): 6,
        (RUN_IDS[1],): 18,
    }


def test_batch_reads_only_partitions_of_its_own_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream(files):
        data_dir = str(tmp_path / "landed")
        drop_dir = write_landing_files(tmp_path / "drops", files)
        landing_gate.follow_drop_folder(drop_dir, data_dir, warehouse)

    def spy_on_load(*args, **kwargs):
        df = original_load(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    def drain_with_load_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "load", spy_on_load)
            patch.setattr(Table, "check_layout", lambda table: None)
            original_drain(*args)

    original_load = DataFrameReader.load
    original_drain = landing_gate.drain
    input_files = []
    # Use a deliberately invalid header so that one file from each run is quarantined.
    first_run, second_run = (
        make_csv_run(run_id) | {(run_id, "conditions"): ["wrong header"]}
        for run_id in RUN_IDS[:2]
    )
    monkeypatch.setattr(landing_gate, "batch_size", lambda *_: len(first_run))
    run_stream(first_run)
    monkeypatch.setattr(landing_gate, "drain", drain_with_load_spy)

    run_stream(second_run)

    assert any(f"run_id={RUN_IDS[1]}" in path for path in input_files)
    assert not [path for path in input_files if f"run_id={RUN_IDS[0]}" in path]
    assert bag(warehouse.statuses(), "status") == {("VALID",): 10, ("REJECTED",): 2}
    assert bag(warehouse.quarantined(), "run_id", "line") == {
        (run_id, "wrong header"): 1 for run_id in RUN_IDS[:2]
    }


def test_new_runs_are_validated_without_scanning_earlier_landing_lines(
    spark, warehouse, tmp_path
):
    def run_stream(run_id):
        data_dir = str(tmp_path / "landed")
        drop_dir = write_landing_files(tmp_path / "drops", make_csv_run(run_id))
        return streams.stream_drop_folder(
            spark, data_dir, drop_dir=drop_dir, warehouse_dir=warehouse.root
        )

    run_stream(RUN_IDS[0])
    earlier_files = list(tmp_path.glob("landed/landing_lines.parquet/**/part-*"))
    for path in earlier_files:
        # Deliberately corrupt the file so that any scan that opens it fails.
        path.write_bytes(b"not a Parquet file")

    assert earlier_files and bag(run_stream(RUN_IDS[1]), "status", "rows_loaded") == {
        ("VALID", 3): 12
    }


def test_quarantine_partitions_are_written_by_multiple_tasks(
    spark, warehouse, tmp_path
):
    # Use a deliberately invalid header so that each run's file is quarantined.
    files = {(f"{RUN_IDS[0]}-{i}", "payers"): ["wrong header"] for i in range(24)}

    stages.prevalidate(
        warehouse,
        LandedFiles.read(
            spark, write_tables(tmp_path / "landed", **make_landing_tables(files))
        ),
    )

    task_ids = {
        path.name.split("-")[1]
        for path in Path(warehouse.quarantine.path).rglob("part-*")
    }
    assert len(task_ids) >= min(spark.sparkContext.defaultParallelism, 2)
    assert bag(warehouse.quarantined(), "run_id", "line") == {
        (run_id, "wrong header"): 1 for run_id, _ in files
    }
