"""Jobs that read, validate, quarantine and load landed CSV files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import ENCOUNTERS, FILE_KEY, PATIENTS
from gatehouse.functions.columns import joined
from gatehouse.functions.text import missing_as_null
from gatehouse.intake import land_folder, landed_files, landed_lines
from gatehouse.models.marts import write_star_schema
from gatehouse.operators import feedback
from gatehouse.operators.checks import Policy
from gatehouse.operators.gate import judge
from gatehouse.operators.profiling import profile_landed_files, summarize_parse_results
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import count_table_rows
from gatehouse.scaling.storage import (
    tune_for_small_files,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from gatehouse.session import run_in_parallel
from gatehouse.sources.deliveries import LandedFiles, identity_mapper
from gatehouse.sources.tables import filter_by_run, write_table
from gatehouse.sources.warehouse import Warehouse

_ROSTER_COLUMNS = (
    "id",
    "birthdate",
    "deathdate",
    "first_name",
    "last_name",
    "marital",
    "gender",
    "address",
    "city",
    "zip",
    "income",
)


def land_drop_folder(
    spark: SparkSession, data_dir: str, *, drop_dir: str, run_id: str | None = None
) -> DataFrame:
    """Ingest the CSV files in `drop_dir` into the landing tables in `data_dir` and return all landed lines.

    Reruns add new files and replace superseded ones without creating duplicates. Line 0 is the header.
    """
    run_ids = None if run_id is None else [run_id]
    land_folder(spark, drop_dir, data_dir, run_ids)
    with tune_for_small_files(spark):
        files, lines = materialize(
            landed_files(spark, data_dir, run_ids)
        ), landed_lines(spark, data_dir, run_ids)
    metadata_columns = [
        *FILE_KEY,
        "file_name",
        "modified_at",
        "size_bytes",
        "decodable",
    ]
    lines = join_lookup(lines, files.drop("header"), ["file_id"])
    return files.selectExpr(
        *metadata_columns, "0L AS line_no", "header AS line"
    ).unionByName(lines.drop("file_id"))


def read_landing_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parseable patient files as validation does: columns by header name, missing-value markers as null."""
    landed = LandedFiles.read(spark, data_dir)
    patient_files = landed.narrowed_to(
        landed.files.where(F.col("dataset") == PATIENTS.name)
    )
    malformed_files = (
        patient_files.records().where("malformed").select(*FILE_KEY).distinct()
    )
    parseable = replace(
        patient_files,
        files=patient_files.files.join(malformed_files, FILE_KEY, "left_anti"),
    )
    columns = (missing_as_null(F.col(name)).alias(name) for name in _ROSTER_COLUMNS)
    return parseable.records(identity_mapper(_ROSTER_COLUMNS)).select(
        "run_id", "line_no", *columns
    )


def unpack_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write all parseable CSV files, without validation, to the six string-typed tables that other jobs read.

    Returns one row per file, indicating whether it was unpacked.
    """
    landed = LandedFiles.read(spark, data_dir, run_id)
    target_dir = out_dir or new_scratch_path(spark, "export")
    parse_results = summarize_parse_results(landed, landed.records())
    files = materialize(
        parse_results.selectExpr(*FILE_KEY, "row_count", "parseable AS unpacked")
    )
    with scratch_scope(spark):
        tables = landed.raw_rows(files.where("unpacked")).items()
        run_in_parallel(
            spark,
            [
                partial(write_table, df, target_dir, dataset.name)
                for dataset, df in tables
            ],
        )
    return files


def malformed_records(
    spark: SparkSession, data_dir: str, *, run_id: str | None = None
) -> DataFrame:
    """Find the records that make a landed file unparseable, so the sender can fix them."""
    return feedback.malformed_records(LandedFiles.read(spark, data_dir, run_id))


def landing_check_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str | None = None,
    policy: Policy = Policy.STRICT,
) -> DataFrame:
    """Report each check result per landed file, with the violation count and an error message for the sender."""
    return feedback.build_check_report(
        LandedFiles.read(spark, data_dir, run_id), policy
    )


def profile_export(
    spark: SparkSession, data_dir: str, *, run_id: str | None = None
) -> DataFrame:
    """Profile exported files for schema drift, row counts and orphaned foreign keys."""
    return profile_landed_files(LandedFiles.read(spark, data_dir, run_id))


def prevalidate_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    policy: Policy = Policy.STRICT,
) -> DataFrame:
    """Validate all landed files, rejecting and quarantining invalid ones and skipping their dependents."""
    landed = LandedFiles.read(spark, data_dir, run_id)
    return stages.prevalidate(
        Warehouse.open(spark, warehouse_dir), landed, policy
    ).select(
        *FILE_KEY,
        "status",
        "row_count",
        joined("failed_checks").alias("failed_checks"),
        "quarantine_path",
    )


def prevalidate_expectations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate all landed files using the expectation policy."""
    return prevalidate_landing(
        spark,
        data_dir,
        warehouse_dir=warehouse_dir,
        run_id=run_id,
        policy=Policy.EXPECTATION,
    ).drop("quarantine_path")


def quarantine_rejected_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Quarantine rejected files unchanged and return the quarantine contents."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    stages.prevalidate(warehouse, LandedFiles.read(spark, data_dir, run_id))
    return warehouse.quarantined(run_id)


def load_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    policy: Policy = Policy.STRICT,
    append: bool = False,
    as_gated: bool = False,
) -> DataFrame:
    """Load the files marked valid in the status manifest and return raw table statistics per file.

    Validates the files and writes the manifest first, unless `as_gated` is set to reuse the existing manifest.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    landed = LandedFiles.read(spark, data_dir, run_id)
    if not as_gated:
        warehouse.manifest.replace_partitions(judge(landed, policy))
    statuses = materialize(
        warehouse.statuses(run_id).join(landed.runs(), "run_id", "left_semi")
    )
    stages.load(warehouse, landed, statuses, append)
    return statuses.join(
        filter_by_run(stages.compute_raw_table_stats(warehouse), run_id),
        FILE_KEY,
        "left",
    ).selectExpr(
        *FILE_KEY,
        "IF(status = 'VALID', 'SUCCESS', status) AS status",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "coalesce(null_values, 0) AS null_values",
    )


def load_raw_encounters(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load valid encounter files whose upstream files are also all valid, and return the raw table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    landed = LandedFiles.read(spark, data_dir, run_id)
    statuses = materialize(judge(landed))
    stages.overwrite_raw_runs(
        warehouse,
        ENCOUNTERS,
        landed.rows(ENCOUNTERS, statuses.where("status = 'VALID'")),
        statuses,
    )
    return warehouse.raw(ENCOUNTERS).select("run_id", *ENCOUNTERS.columns, "loaded_at")


def reload_runs_append(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the valid files twice, rebuilding the marts each time. Fact rows double; dimension rows do not."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    landed = LandedFiles.read(spark, data_dir)
    statuses = materialize(judge(landed))

    def load_and_build(suffix: str) -> DataFrame:
        stages.load(warehouse, landed, statuses, append=True)
        marts = write_star_schema(warehouse, warehouse.raw)
        raw_counts = count_table_rows(
            {mart.name: warehouse.raw(mart.dataset) for mart in marts},
            "mart",
            f"raw_rows_{suffix}",
        )
        mart_counts = count_table_rows(
            {mart.name: df for mart, df in marts.items()}, "mart", f"mart_rows_{suffix}"
        )
        return raw_counts.join(mart_counts, "mart")

    first_counts = materialize(load_and_build("first"))
    return first_counts.join(load_and_build("second"), "mart")
