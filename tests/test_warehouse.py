"""Tests for idempotent writes and interrupted merges."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatehouse.datasets import CONDITIONS, ENCOUNTERS, IDENTITY_COLUMNS
from gatehouse.models.marts import DIM_PAYERS
from gatehouse.models.staging import STG_PATIENTS
from gatehouse.plans import landing, monitoring, quality
from gatehouse.plans.warehouse import (
    build_warehouse,
    refresh_monthly_trends,
    upsert_dim_patients,
)
from gatehouse.scaling.storage import (
    materialize,
    remove_scratch,
    scratch_scope,
    get_shared_folder,
)
from gatehouse.session import run_in_parallel
from gatehouse.sources.audit_trail import AuditTrail
from gatehouse.sources.tables import create_single_run_df
from tests.support import (
    RUN_IDS,
    bag,
    make_csv_lines,
    make_csv_run,
    create_df,
    make_run_history,
    make_landing_tables,
    collect_as_dict,
    row,
    make_valid_run,
    write_tables,
)


def test_reloading_run_overwrites_only_its_partitions(spark, warehouse, tmp_path):
    initial_dir = write_tables(
        tmp_path / "first",
        **make_landing_tables(make_csv_run(RUN_IDS[0]) | make_csv_run(RUN_IDS[1])),
    )
    shorter_files = {
        "encounters": make_csv_lines("encounters", [row("encounters")]),
        "conditions": make_csv_lines("conditions", []),
    }
    redelivery_dir = write_tables(
        tmp_path / "resent",
        **make_landing_tables(make_csv_run(RUN_IDS[1], **shorter_files)),
    )

    landing.load_raw(spark, initial_dir, warehouse_dir=warehouse.root)
    landing.load_raw(
        spark, redelivery_dir, warehouse_dir=warehouse.root, run_id=RUN_IDS[1]
    )

    assert bag(warehouse.raw(ENCOUNTERS), "run_id") == {
        (RUN_IDS[0],): 3,
        (RUN_IDS[1],): 1,
    }
    assert bag(warehouse.raw(CONDITIONS), "run_id") == {(RUN_IDS[0],): 3}
    assert bag(AuditTrail(warehouse).read(), "run_id", "stage") == {
        (RUN_IDS[0], "LOAD"): 6,
        (RUN_IDS[1], "LOAD"): 12,
    }


@pytest.mark.parametrize("run_id", ["a/../b=c", "it's {odd} %41", "", "007"])
def test_partitioning_supports_arbitrary_run_id_strings(spark, warehouse, run_id):
    schema = "value STRING, run_id STRING"
    table = warehouse.table("notes", ["run_id"])
    table.replace(
        create_df(
            spark,
            schema,
            [{"value": "old", "run_id": run_id}, {"value": "kept", "run_id": "7"}],
        )
    )

    table.replace_partitions(
        create_df(spark, schema, [{"value": "new", "run_id": run_id}])
    )
    assert collect_as_dict(table.read(schema), "run_id", "value") == {
        run_id: "new",
        "7": "kept",
    }

    assert table.versions().keys() == {run_id, "7"}

    table.clear(create_single_run_df(spark, run_id))
    assert collect_as_dict(table.read(schema), "run_id", "value") == {"7": "kept"}


def test_clearing_many_partitions_lists_table_once(spark, warehouse, configure):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", "1")
    df = spark.range(20).selectExpr("id AS value", "string(id) AS run_id")
    table = warehouse.table("notes", ["run_id"])
    tracker = spark.sparkContext.statusTracker()
    table.replace(df)
    job_ids_before = set(tracker.getJobIdsForGroup())

    table.clear(df.where("value < 15"))

    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) <= 15 + 5
    assert table.versions().keys() == set(map(str, range(15, 20)))
    assert sorted(bag(table.read(df.schema), "value")) == [
        (value,) for value in range(15, 20)
    ]


def test_leftover_task_output_from_killed_write_is_not_committed(spark, warehouse):
    df = create_df(
        spark, "value STRING, run_id STRING", [{"value": "once", "run_id": "7"}]
    )
    table = warehouse.table("notes", ["run_id"])
    table.replace(df)
    shutil.copytree(
        f"{table.path}/run_id=7",
        f"{table.path}/_temporary/0/task_0_0000_m_000000/run_id=7",
    )

    table.replace_partitions(df)

    assert table.read(df.schema).count() == 1


def test_quarantine_and_manifest_writes_are_idempotent(spark, warehouse, tmp_path):
    lines = ["Id,NAME", 'x,"cut off', "", "", "a\r\nb"]
    data_dir = write_tables(
        tmp_path / "input", **make_landing_tables(make_csv_run(payers=lines))
    )

    for _ in range(2):
        quarantined_df = landing.quarantine_rejected_files(
            spark, data_dir, warehouse_dir=warehouse.root
        )

    assert [
        record.line for record in quarantined_df.orderBy("line_no").collect()
    ] == lines
    assert bag(warehouse.statuses(), "status") == {
        ("VALID",): 3,
        ("REJECTED",): 1,
        ("SKIPPED",): 2,
    }


def test_invalid_redelivery_removes_previously_loaded_rows(spark, warehouse, tmp_path):
    valid_dir = write_tables(
        tmp_path / "sound",
        **make_landing_tables(make_csv_run(RUN_IDS[0]) | make_csv_run(RUN_IDS[1])),
    )
    invalid_dir = write_tables(
        tmp_path / "broken",
        **make_landing_tables(make_csv_run(RUN_IDS[1], patients=["Id", "x,y"])),
    )

    landing.load_raw(spark, valid_dir, warehouse_dir=warehouse.root)
    result = landing.load_raw(spark, invalid_dir, warehouse_dir=warehouse.root)

    assert sorted(bag(result.where("status <> 'SUCCESS'").drop("run_id"))) == [
        ("conditions", "SKIPPED", 0, 0),
        ("encounters", "SKIPPED", 0, 0),
        ("patients", "REJECTED", 0, 0),
    ]
    assert bag(warehouse.raw(ENCOUNTERS), "run_id") == {(RUN_IDS[0],): 3}


def test_quarantine_keeps_current_rejections_and_archives_superseded_files(
    spark, warehouse, tmp_path
):
    def run_quarantine(dir_name, **files):
        data_dir = write_tables(
            tmp_path / dir_name, **make_landing_tables(make_csv_run(**files))
        )
        return sorted(
            bag(
                landing.quarantine_rejected_files(
                    spark, data_dir, warehouse_dir=warehouse.root
                ),
                "line",
            )
        )

    assert run_quarantine("first", payers=["bad"], conditions=["still bad"]) == [
        ("bad",),
        ("still bad",),
    ]
    assert run_quarantine("second", payers=["worse"], conditions=["still bad"]) == [
        ("still bad",),
        ("worse",),
    ]
    assert run_quarantine("third", conditions=["still bad"]) == [("still bad",)]
    assert bag(warehouse.superseded_lines(), "dataset", "line") == {
        ("payers", "bad"): 1,
        ("payers", "worse"): 1,
    }


def test_failed_build_leaves_existing_mart_readable(spark, warehouse):
    payers_df = create_df(spark, "payers", [row("payers")])
    DIM_PAYERS.write(warehouse, payers_df)

    with pytest.raises(PySparkException, match="lost"):
        DIM_PAYERS.write(
            warehouse,
            payers_df.repartition(2).withColumn(
                "name", F.raise_error("lost").cast("string")
            ),
        )

    assert bag(DIM_PAYERS.read(warehouse), "payer_name") == {("Test Payer",): 1}


def test_backfill_loads_released_files_once_under_original_run_id(
    spark, warehouse, tmp_path
):
    runs = [
        make_valid_run(RUN_IDS[0], payers=[]),
        make_valid_run(RUN_IDS[1]),
        make_valid_run(RUN_IDS[2], payers=[]),
    ]
    data_dir = write_tables(tmp_path / "input", **make_run_history(*runs))

    for _ in range(2):
        skipped_df = quality.backfill_skipped_files(
            spark, data_dir, warehouse_dir=warehouse.root
        )

    assert bag(skipped_df, "run_id", "released_by") == {
        (RUN_IDS[0], RUN_IDS[1]): 2,
        (RUN_IDS[2], None): 2,
    }
    assert bag(warehouse.raw(ENCOUNTERS), "run_id") == {(RUN_IDS[0],): 3}


def test_build_is_idempotent_and_models_are_queryable_with_sql(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input",
        **make_run_history(make_valid_run(RUN_IDS[0]), make_valid_run(RUN_IDS[1])),
    )

    first, second = (
        bag(build_warehouse(spark, data_dir, warehouse_dir=warehouse.root))
        for _ in range(2)
    )

    assert first == second
    assert bag(
        spark.sql("SELECT ownership, coverage_ratio FROM rpt_payer_coverage")
    ) == {("PRIVATE", 0.8): 1}
    assert (
        spark.sql(
            "SELECT * FROM fct_appointments JOIN stg_patients ON patient_key = patient_id"
        ).count()
        == 6
    )


def test_staging_keeps_only_allowlisted_patient_columns(spark):
    raw_df = create_df(spark, "patients", [row("patients")]).selectExpr(
        "*", "'added later' AS phone_number"
    )

    assert not {"phone_number", "address", "income", *IDENTITY_COLUMNS} & set(
        STG_PATIENTS.build(raw_df).columns
    )


def test_incremental_merge_jobs_do_not_skip_runs(spark, warehouse, tmp_path):
    def run_merge_jobs(dir_name, run_indexes, extra_encounters=()):
        patients, encounters = (
            [row(table, i, RUN_IDS[i]) for i in run_indexes]
            for table in ("patients", "encounters")
        )
        data_dir = write_tables(
            tmp_path / dir_name,
            patients=patients,
            encounters=[*encounters, *extra_encounters],
        )
        trends_df, patients_df = (
            job(spark, data_dir, warehouse_dir=warehouse.root) for job in jobs
        )
        actions = sorted(collect_as_dict(patients_df, "patient_key", "action").values())
        return *bag(trends_df, "appointment_count", "new_appointments"), actions

    jobs = refresh_monthly_trends, upsert_dim_patients

    assert run_merge_jobs("one run", [1]) == ((1, 1), ["inserted"])
    assert run_merge_jobs("two more", [1, 2, 3]) == (
        (3, 1),
        ["inserted", "kept", "kept"],
    )
    assert run_merge_jobs("an older one alone", [0])[0] == (4, 1)
    assert run_merge_jobs(
        "one has grown", [0, 1, 2, 3], [row("encounters", 9, RUN_IDS[2])]
    ) == ((5, 1), ["inserted", *["kept"] * 3])
    with pytest.raises(ValueError, match="all of its runs"):
        run_merge_jobs("it shrinks and the others are gone", [2])


def test_audit_log_and_table_are_consistent_and_append_only(
    spark, warehouse, awkward_dir
):
    audit_trail = AuditTrail(warehouse)
    initial_entries = bag(
        monitoring.append_audit_trail(spark, awkward_dir, warehouse_dir=warehouse.root)
    )
    run_entries = bag(audit_trail.read_log(RUN_IDS[1]))

    audit_trail.append(materialize(audit_trail.read(RUN_IDS[1])))

    assert {entry[0] for entry in run_entries} == {RUN_IDS[1]}
    assert all(
        f"/run_day={RUN_IDS[1]}/" in path
        for path in audit_trail.read(RUN_IDS[1]).inputFiles()
    )
    assert (
        bag(audit_trail.read())
        == bag(audit_trail.read_log())
        == initial_entries + run_entries
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()

    assert path.removeprefix("file://").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_thread_output_and_preserves_retained_results(spark):
    with scratch_scope(spark) as retain:
        (temp_df,) = run_in_parallel(
            spark, [lambda: materialize(spark.range(3, numPartitions=1))]
        )
        (path,), retained_df = temp_df.inputFiles(), retain(temp_df)

    assert not Path(path.removeprefix("file://")).exists()
    assert retained_df.count() == 3


def test_remove_scratch_deletes_only_current_process_dir(spark):
    other_process_dir = Path(get_shared_folder(spark), "gatehouse-of-another-process")
    other_process_dir.mkdir()
    materialize(spark.range(1))

    remove_scratch(spark)

    assert list(other_process_dir.parent.glob("gatehouse-*")) == [other_process_dir]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
