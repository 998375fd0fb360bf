"""Test that ingesting CSV files from disk preserves every record. The file contents are synthetic."""

import os
from collections import Counter

import pytest

from gatehouse.datasets import DATASET_NAMES
from gatehouse.plans import landing
from gatehouse.scaling.storage import get_file_entry, list_entries
from gatehouse.sources.tables import read_table
from tests.support import RUN_IDS, bag, write_landing_files

_FIELDS = [
    "",
    "plain",
    '5" tall',
    '"a,b"',
    '"two\nlines"',
    '"\n\n"',
    '""""',
    '"x"",\n""y"',
    '"a"late',
    '",\n,"',
    "é",
]


def test_reingestion_upserts_files_without_duplicates(spark, tmp_path):
    def ingest(files, **write_options):
        drop_dir = write_landing_files(tmp_path / "drops", files, **write_options)
        landed_df = landing.land_drop_folder(
            spark, str(tmp_path / "tables"), drop_dir=drop_dir
        )
        return sorted(
            bag(landed_df, "run_id", "file_name", "line_no", "line").elements()
        )

    ingest(
        {
            (RUN_IDS[0], "payers"): ["A", "kept"],
            (RUN_IDS[1], "payers"): ["A", "old"],
            (RUN_IDS[1], "patients"): ["B", "old"],
        }
    )
    first_run_part_files = set(tmp_path.rglob(f"run_id={RUN_IDS[0]}/**/part-*"))
    new_files = {
        (RUN_IDS[1], "payers"): ["A", "new"],
        (RUN_IDS[1], "patients"): [],
        (RUN_IDS[2], "payers"): ["C"],
    }

    assert ingest(new_files, minute=1, suffix="_2") == [
        (RUN_IDS[0], "payers.csv", 0, "A"),
        (RUN_IDS[0], "payers.csv", 1, "kept"),
        (RUN_IDS[1], "patients_2.csv", 0, None),
        (RUN_IDS[1], "payers_2.csv", 0, "A"),
        (RUN_IDS[1], "payers_2.csv", 1, "new"),
        (RUN_IDS[2], "payers_2.csv", 0, "C"),
    ]
    assert set(tmp_path.rglob(f"run_id={RUN_IDS[0]}/**/part-*")) == first_run_part_files


def test_small_files_are_compacted_into_one_part_file_per_run(spark, tmp_path):
    source_files = {
        (run_id, name): ["A", '"two\nlines"', name]
        for run_id in RUN_IDS[:2]
        for name in DATASET_NAMES
    }

    landed_df = landing.land_drop_folder(
        spark,
        str(tmp_path / "tables"),
        drop_dir=write_landing_files(tmp_path / "drops", source_files),
    )

    expected = Counter(
        (*file_key, *line)
        for file_key, lines in source_files.items()
        for line in enumerate(lines)
    )
    assert bag(landed_df, "run_id", "dataset", "line_no", "line") == expected
    assert len(list(tmp_path.glob("tables/landing_lines.parquet/**/part-*"))) == 2


def test_list_entries_avoids_per_entry_py4j_calls(spark, tmp_path, monkeypatch):
    folder = tmp_path / "drop [a+b] 100%"
    (folder / "a folder").mkdir(parents=True)
    for number in range(1000):
        (folder / f"é, {number}\n.csv").write_text("x" * number)
    client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: command_types.append(command[0])
        or original_send(command, **kwargs),
    )

    entries = sorted(list_entries(spark, str(folder), "*"))

    assert 0 < command_types.count("c") < len(entries) == 1001
    assert entries[:20] == [get_file_entry(spark, entry.path) for entry in entries[:20]]
