"""Jobs that generate batches: weekly slices of historical data, and fault-injected copies for testing validation.

Fault-injected copies are written to `out_dir`, as input tables or as a drop folder. The source is never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import (
    CONDITIONS,
    DATASET_NAMES,
    DATASETS_BY_NAME,
    ENCOUNTERS,
    FILE_KEY,
    ORGANIZATIONS,
    PATIENTS,
    SNAPSHOT_DATASETS,
)
from gatehouse.functions.columns import joined
from gatehouse.intake import land_folder
from gatehouse.models.refresh import merge_snapshots
from gatehouse.operators import faults, slicing
from gatehouse.operators.checks import count_records
from gatehouse.operators.faults import SEED
from gatehouse.operators.gate import in_bounds
from gatehouse.plans.weekly import weekly_run
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import (
    tune_for_small_files,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from gatehouse.session import configured, run_in_parallel
from gatehouse.sources.csv_deliveries import write_deliveries
from gatehouse.sources.deliveries import DeliveredTables, LandedFiles
from gatehouse.sources.tables import of_runs, read_table, write_table
from gatehouse.sources.warehouse import Warehouse
from gatehouse.sources.week_folders import WeeklyBatchStore

# Limit on the bytes of CSV data that a replay processes per batch.
MAX_REPLAY_BYTES_SETTING = "spark.gatehouse.maxReplayBytes"
_DEFAULT_MAX_REPLAY_BYTES = str(1024**3)

# Reduce disk usage: by default shuffle files remain until garbage collection, and Snappy barely compresses ids and numbers.
_LITTLE_DISK = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def slice_weekly_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    weeks: int | None = None,
) -> DataFrame:
    """Split historical data, or its latest `weeks`, into weekly CSV folders and return the row counts per week.

    All weeks share four snapshots, each deduplicated to the latest row per id.
    """
    snapshot_tables = DeliveredTables.read(
        spark, data_dir, SNAPSHOT_DATASETS
    ).tables.items()
    store = WeeklyBatchStore(spark, out_dir or new_scratch_path(spark, "weeks"))
    latest_snapshots = {
        dataset: slicing.latest_by_id(df, dataset) for dataset, df in snapshot_tables
    }
    snapshot_tasks = [
        partial(store.write_snapshot, *snapshot)
        for snapshot in latest_snapshots.items()
    ]
    run_in_parallel(
        spark, [partial(_write_weeks, store, data_dir, weeks), *snapshot_tasks]
    )
    weekly_counts_df = materialize(
        slicing.week_sizes(store.read(ENCOUNTERS), store.read(CONDITIONS))
    )
    store.write_header_only(CONDITIONS, weekly_counts_df.where("condition_count = 0"))
    return weekly_counts_df


def replay_sliced_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    weeks: int | None = None,
) -> DataFrame:
    """Backfill a warehouse by splitting valid historical files into weekly deliveries and ingesting them as usual.

    The deliveries are written to `out_dir` as a drop folder, then landed, validated, loaded and built. Each one
    repeats the snapshots, so their total size is many times that of the source. They are processed a few weeks at
    a time, oldest first, and only the data in the warehouse and `out_dir` remains on disk after each batch.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    with configured(spark, _LITTLE_DISK), scratch_scope(spark) as retain:
        valid_export = slicing.sound_export(DeliveredTables.read(spark, data_dir))
        lines_df = slicing.weekly_deliveries(valid_export, weeks)
        run_batches = slicing.in_waves(
            lines_df,
            int(spark.conf.get(MAX_REPLAY_BYTES_SETTING, _DEFAULT_MAX_REPLAY_BYTES)),
        )
        validation_df = union_all(
            _replay_week_batch(warehouse, lines_df, run_ids, out_dir)
            for run_ids in run_batches
        )
        stages.build(warehouse, validation_df.select("run_id").distinct())
        load_summary_df = validation_df.join(
            stages.compute_raw_table_stats(warehouse), FILE_KEY, "left"
        ).fillna(0)
        failed_checks = joined("failed_checks").alias("failed_checks")
        return retain(
            load_summary_df.select(
                *FILE_KEY, "row_count", failed_checks, "status", "rows_loaded"
            )
        )


def slice_recent_weeks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, weeks: int = 8
) -> DataFrame:
    """Write the latest `weeks` of historical data as Parquet with lineage, and return the rows written."""
    store = WeeklyBatchStore(
        spark, out_dir or new_scratch_path(spark, "weeks"), "parquet"
    )
    _write_weeks(store, data_dir, weeks)
    return union_all(
        store.read(dataset).select(
            "week_start",
            "dataset",
            "run_id",
            F.col(id_column).alias("encounter_id"),
            "patient",
            "code",
            "start_time",
        )
        for dataset, id_column in ((ENCOUNTERS, "id"), (CONDITIONS, "encounter"))
    )


def inject_fault(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str,
    fault: str,
    out_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write a copy of `dataset` with the row-level `fault` injected into every run, and return the written table."""
    target_dir = out_dir or new_scratch_path(spark, "dirty")
    with scratch_scope(spark):
        corrupted_df = faults.ROW_FAULTS[fault](
            read_table(spark, data_dir, dataset), DATASETS_BY_NAME[dataset], seed
        )
        return write_table(corrupted_df, target_dir, dataset)


def inject_missing_required(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Clear the birthdate in a random 20% of the rows in each patients file."""
    corrupted_df = inject_fault(
        spark,
        data_dir,
        dataset="patients",
        fault="missing_required",
        out_dir=out_dir,
        seed=seed,
    )
    return corrupted_df.select(
        "run_id", "id", "original_birthdate", "birthdate", "injected"
    )


def inject_malformed_ids(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign malformed ids to three random rows in each organizations file."""
    corrupted_df = inject_fault(
        spark,
        data_dir,
        dataset="organizations",
        fault="malformed_ids",
        out_dir=out_dir,
        seed=seed,
    )
    return corrupted_df.select("run_id", "original_id", "name", "id", "injected")


def inject_duplicate_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Append duplicates of three random rows to each encounters file."""
    corrupted_df = inject_fault(
        spark,
        data_dir,
        dataset="encounters",
        fault="duplicate_rows",
        out_dir=out_dir,
        seed=seed,
    )
    return corrupted_df.select("run_id", "injected", "id", "patient", "start_time")


def inject_bad_chronology(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Backdate the stop time to 1900 for three random rows in each conditions file."""
    corrupted_df = inject_fault(
        spark,
        data_dir,
        dataset="conditions",
        fault="bad_chronology",
        out_dir=out_dir,
        seed=seed,
    )
    return corrupted_df.select(
        "run_id",
        "encounter",
        "code",
        "start_time",
        "original_stop_time",
        "stop_time",
        "injected",
    )


def inject_truncation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Truncate every landed file to its first record and report whether it passes the row count check."""
    truncated = faults.truncate_files(LandedFiles.read(spark, data_dir))
    target_dir = out_dir or new_scratch_path(spark, "dirty")
    tables = {"landing_files": truncated.files, "landing_lines": truncated.lines}
    files_df, lines_df = run_in_parallel(
        spark,
        [partial(write_table, df, target_dir, name) for name, df in tables.items()],
    )
    return (
        files_df.where(F.col("dataset").isin(*DATASET_NAMES) & (F.col("header") != ""))
        .join(lines_df, "file_id", "left")
        .selectExpr(
            *FILE_KEY,
            "line AS first_record",
            "coalesce(rows_before, 0) AS rows_before",
            "nvl2(line, 1L, 0L) AS rows_after",
        )
        .withColumn("row_count_passes", in_bounds(F.col("rows_after")))
    )


def dirty_batch_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Exercise the failure path: corrupt two independent files per run, then validate, quarantine and load."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    target_dir = out_dir or new_scratch_path(spark, "dirty")
    inject = partial(inject_fault, spark, data_dir, out_dir=target_dir, seed=seed)
    fault_by_dataset = {PATIENTS: "missing_required", ORGANIZATIONS: "malformed_ids"}
    injection_tasks = [
        partial(inject, dataset=dataset.name, fault=fault)
        for dataset, fault in fault_by_dataset.items()
    ]
    corrupted_tables = dict(
        zip(fault_by_dataset, run_in_parallel(spark, injection_tasks))
    )
    batch = DeliveredTables(
        {**DeliveredTables.read(spark, data_dir).tables, **corrupted_tables}
    )

    validation_df = stages.prevalidate(warehouse, batch)
    stages.load(warehouse, batch, validation_df)

    injection_flags = DeliveredTables(corrupted_tables).records(
        lambda _: {"injected": "injected"}
    )
    corrupted_counts_df = count_records(
        injection_flags, {"rows_corrupted": F.col("injected")}
    )
    return (
        validation_df.join(corrupted_counts_df.drop("row_count"), FILE_KEY, "left")
        .join(stages.compute_raw_table_stats(warehouse), FILE_KEY, "left")
        .select(*FILE_KEY, "row_count", "rows_corrupted", "status", "rows_loaded")
        .fillna(0)
    )


def make_dirty_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str,
    new_run_id: str,
    dataset: str,
    strategy: str,
    out_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Copy a landed run to a drop folder as `new_run_id`, with a fault in one file, and return record counts per file."""
    landed_files = LandedFiles.read(spark, data_dir, run_id)
    with scratch_scope(spark) as retain:
        corrupted_df = faults.build_faulty_deliveries(
            landed_files, DATASETS_BY_NAME[dataset], [strategy], seed
        )
        lines_df = materialize(corrupted_df.withColumn("run_id", F.lit(new_run_id)))
        write_deliveries(lines_df, out_dir)
        return retain(
            lines_df.groupBy(*FILE_KEY).agg(
                F.expr("count_if(line_no IS NOT NULL AND line <> '') AS records")
            )
        )


def rehearse_dirty_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Report where the weekly job detects each fault, using copies of every run with that fault in the patients file.

    The copies are written to `out_dir` as a drop folder, named `<run_id>-<strategy>`, and have no SLA deadline.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    copy_run_id = F.col("run_id")
    with scratch_scope(spark) as retain:
        drop_dir = out_dir or new_scratch_path(spark, "drops")
        landing_dir = new_scratch_path(spark, "landed")
        corrupted_df = faults.build_faulty_deliveries(
            LandedFiles.read(spark, data_dir, run_id),
            PATIENTS,
            list(faults.STRATEGIES),
            seed,
        )
        write_deliveries(
            corrupted_df.withColumn("run_id", F.concat_ws("-", "run_id", "strategy")),
            drop_dir,
        )
        land_folder(spark, drop_dir, landing_dir, deadlines=False)

        run_results_df = weekly_run(spark, landing_dir, warehouse_dir=warehouse.root)
        patient_files_df = (
            warehouse.statuses()
            .where(F.col("dataset") == PATIENTS.name)
            .select(
                copy_run_id,
                F.regexp_replace(copy_run_id, r"-[^-]*\z", "").alias("source_run_id"),
                F.substring_index(copy_run_id, "-", -1).alias("strategy"),
                F.col("row_count").alias("patient_records"),
            )
        )
        return retain(patient_files_df.join(run_results_df, "run_id"))


def _replay_week_batch(
    warehouse: Warehouse, lines: DataFrame, run_ids: list[str], out_dir: str | None
) -> DataFrame:
    """Write, land, validate and load the weekly deliveries for `run_ids`, and return the validation results."""
    spark = warehouse.spark
    with tune_for_small_files(spark), scratch_scope(spark) as retain:
        landing_dir = new_scratch_path(spark, "landed")
        with scratch_scope(spark):
            drop_dir = out_dir or new_scratch_path(spark, "drops")
            write_deliveries(of_runs(lines, run_ids), drop_dir)
            land_folder(spark, drop_dir, landing_dir, run_ids, deadlines=False)

        landed_files = LandedFiles.read_filed(spark, landing_dir)
        validation_df = retain(stages.prevalidate(warehouse, landed_files))
        stages.load(warehouse, landed_files, validation_df)
    merge_snapshots(warehouse)
    return validation_df


def _write_weeks(folders: WeeklyBatchStore, data_dir: str, weeks: int | None) -> None:
    """Write the encounters and conditions for each week."""
    source_tables = DeliveredTables.read(
        folders.spark, data_dir, [ENCOUNTERS, CONDITIONS]
    ).tables
    encounters_df = slicing.encounters_by_week(source_tables[ENCOUNTERS], weeks)
    assign_condition_weeks = partial(
        slicing.conditions_by_week, source_tables[CONDITIONS], encounters_df
    )
    conditions_df, _ = run_in_parallel(
        folders.spark,
        [assign_condition_weeks, partial(folders.write_encounters, encounters_df)],
    )
    folders.add_conditions(conditions_df)
