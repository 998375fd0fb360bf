"""Tests for injecting synthetic faults into copies of complete deliveries."""

import pytest
from pyspark.errors import PySparkException

from gatehouse.plans.batches import make_dirty_delivery, rehearse_dirty_deliveries
from gatehouse.sources.audit_trail import AuditTrail
from tests.support import (
    RUN_IDS,
    bag,
    make_csv_lines,
    make_csv_run,
    make_landing_tables,
    collect_as_dict,
    row,
    uuid,
    write_tables,
)

FILES = make_csv_run(
    patients=make_csv_lines(
        "patients",
        [
            row("patients", number, address='1 "Quoted",\nRoad')
            for number in range(1, 11)
        ],
    ),
    encounters=make_csv_lines(
        "encounters",
        [row("encounters", patient=uuid(2), description="é")],
        quote_all=True,
    ),
)


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("landed"), **make_landing_tables(FILES))


def test_validation_catches_four_faults_and_post_build_checks_catch_truncation(
    spark, warehouse, landed_dir
):
    result_df = rehearse_dirty_deliveries(
        spark, landed_dir, warehouse_dir=warehouse.root
    )

    rejected_outcome = ("patients", "conditions,encounters", 9, 0, "freshness")
    assert sorted(bag(result_df.drop("run_id", "trusted", "event"))) == [
        (RUN_IDS[0], "bad_chronology", 10, *rejected_outcome),
        (RUN_IDS[0], "bad_id_format", 10, *rejected_outcome),
        (RUN_IDS[0], "duplicate_ids", 13, *rejected_outcome),
        (RUN_IDS[0], "missing_required", 10, *rejected_outcome),
        (RUN_IDS[0], "truncated", 1, None, None, 14, 1, "no_orphan_keys"),
    ]
    assert collect_as_dict(
        AuditTrail(warehouse).read_alerts().where("dataset IS NOT NULL"),
        "run_id",
        "failed_checks",
    ) == {
        f"{RUN_IDS[0]}-bad_chronology": "chronology",
        f"{RUN_IDS[0]}-bad_id_format": "id_format",
        f"{RUN_IDS[0]}-duplicate_ids": "duplicates",
        f"{RUN_IDS[0]}-missing_required": "mandatory_fields",
    }
    assert warehouse.quarantined(f"{RUN_IDS[0]}-duplicate_ids").count() == 14


def test_dirty_delivery_changes_one_file_and_rejects_overwrite_and_path_traversal(
    spark, landed_dir, tmp_path
):
    def make_truncated_copy(new_run_id):
        options = {
            "run_id": RUN_IDS[0],
            "dataset": "payers",
            "strategy": "truncated",
            "out_dir": str(tmp_path),
        }
        return make_dirty_delivery(spark, landed_dir, new_run_id=new_run_id, **options)

    assert (
        collect_as_dict(make_truncated_copy("drill 100%"), "dataset", "records")[
            "payers"
        ]
        == 1
    )
    for (_, dataset), lines in FILES.items():
        expected = "".join(
            f"{line}\r\n" for line in (lines[:2] if dataset == "payers" else lines)
        )
        assert (
            tmp_path / "drill 100%" / f"{dataset}.csv"
        ).read_bytes() == expected.encode()

    with pytest.raises(FileExistsError):
        make_truncated_copy("drill 100%")
    with pytest.raises(PySparkException, match="cannot name a file"):
        make_truncated_copy("../outside")
    assert [path.name for path in tmp_path.iterdir()] == ["drill 100%"]
