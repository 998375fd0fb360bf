"""Tests for post-build validation rules against deliberately corrupted warehouses."""

from pathlib import Path

import pytest

from gatehouse.models.marts import (
    DIM_PATIENTS,
    FCT_APPOINTMENTS,
    raw_input_reader,
    write_star_schema,
)
from gatehouse.plans import assurance
from gatehouse.sources.audit_trail import AuditTrail
from gatehouse.sources.tables import create_single_run_df
from gatehouse.sources.warehouse import Warehouse
from tests.support import (
    RUN_IDS,
    bag,
    create_df,
    make_run_history,
    collect_as_dict,
    row,
    make_valid_run,
    write_tables,
)


def test_phi_scan_detects_identity_column_in_single_part_file(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "input", **make_valid_run())
    write_star_schema(warehouse, raw_input_reader(spark, data_dir))
    DIM_PATIENTS.table(warehouse).append(
        spark.sql("SELECT '' AS patient_key, '' AS Last_Name, '' AS first_visit")
    )

    failed_df = assurance.phi_column_scan(
        spark, data_dir, warehouse_dir=warehouse.root, as_built=True
    ).where("NOT passed")

    assert collect_as_dict(failed_df, "table_name", "phi_columns") == {
        "dim_patients": "last_name"
    }


def test_phi_scan_raises_when_warehouse_is_not_built(spark, warehouse, sample_dir):
    with pytest.raises(FileNotFoundError, match="dim_patients"):
        assurance.phi_column_scan(
            spark, sample_dir, warehouse_dir=warehouse.root, as_built=True
        )


def test_post_validation_writes_audit_entry_and_alert_for_each_run(
    spark, warehouse, tmp_path
):
    negative_cost_rows = [row("encounters", 1, RUN_IDS[1], base_encounter_cost="-1")]
    data_dir = write_tables(
        tmp_path / "input",
        **make_run_history(
            make_valid_run(RUN_IDS[0]),
            make_valid_run(RUN_IDS[1], encounters=negative_cost_rows),
        ),
    )
    audit_trail = AuditTrail(warehouse)

    assurance.postvalidate_run_scoped(spark, data_dir, warehouse_dir=warehouse.root)

    assert collect_as_dict(audit_trail.read(), "status", "failed_checks") == {
        "SUCCESS": None,
        "FAILED": ["metric_validity"],
    }
    assert bag(audit_trail.read_alerts(RUN_IDS[0]), "event") == {("RUN_SUCCESS",): 1}
    assert audit_trail.read_alerts(RUN_IDS[1]).first().detail == {
        "failed_rules": "metric_validity",
        "metric_validity": "observed 1",
    }


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """Build two three-row runs, then drop the second fact partition and add a duplicate patient and a report with PHI."""
    base_dir = tmp_path_factory.mktemp("damaged")
    data_dir = write_tables(
        base_dir / "input",
        **make_run_history(make_valid_run(RUN_IDS[0]), make_valid_run(RUN_IDS[1])),
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    write_star_schema(warehouse, raw_input_reader(spark, data_dir))
    FCT_APPOINTMENTS.table(warehouse).clear(create_single_run_df(spark, RUN_IDS[1]))
    DIM_PATIENTS.table(warehouse).append(
        DIM_PATIENTS.build(
            create_df(spark, "patients", [row("patients", city="Stale")])
        )
    )
    warehouse.table("reports/mailing").replace(
        spark.sql("SELECT '' AS first_name, '' AS city")
    )
    return {"data_dir": data_dir, "warehouse_dir": warehouse.root}


def test_model_tests_detect_duplicate_key_in_stored_dimension(spark, damaged):
    failed_df = assurance.model_tests(spark, **damaged, as_built=True).where(
        "NOT passed"
    )

    assert bag(failed_df) == {("dim_patients", "patient_key", "unique", 1, False): 1}


def test_missing_fact_partition_is_reported_only_for_its_run(spark, damaged):
    validation_df = assurance.postvalidate_run_scoped(spark, **damaged, as_built=True)

    assert collect_as_dict(validation_df, "run_id", "failed_rules") == {
        RUN_IDS[0]: "no_duplicate_natural_keys",
        RUN_IDS[1]: "no_duplicate_natural_keys,reconciliation,freshness",
    }


def test_phi_scan_can_include_all_published_tables(spark, damaged):
    failed_df = assurance.phi_column_scan(
        spark, **damaged, as_built=True, all_published=True
    ).where("NOT passed")

    assert bag(failed_df) == {("report", "mailing", "first_name", 1, False): 1}


def test_audit_detects_all_defects_without_modifying_warehouse(
    spark, damaged, tmp_path
):
    def read_findings(name):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    paths_before = sorted(Path(damaged["warehouse_dir"]).rglob("*"))

    audit_df = assurance.audit_stored_warehouse(spark, **damaged, out_dir=str(tmp_path))

    assert sorted(bag(audit_df)) == [
        ("conditions_detail", 6, 6, 0, 0, 0, True),
        ("dim_clinics", 3, 3, 0, 0, 0, True),
        ("dim_patients", 4, 3, 0, 1, 1, False),
        ("dim_payers", 3, 3, 0, 0, 0, True),
        ("dim_providers", 3, 3, 0, 0, 0, True),
        ("fct_appointments", 3, 6, 3, 0, 0, False),
    ]
    assert bag(read_findings("reconciliation").where("missing_rows > 0"), "run_id") == {
        (RUN_IDS[1],): 1
    }
    assert read_findings("model_tests").count() == 18
    assert bag(read_findings("identity_columns").where("NOT passed"), "table_name") == {
        ("mailing",): 1
    }
    assert sorted(Path(damaged["warehouse_dir"]).rglob("*")) == paths_before
