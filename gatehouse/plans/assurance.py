"""Jobs that run post-build data quality checks and report the violations."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import DATASET_NAMES, ENCOUNTERS, PATIENTS
from gatehouse.functions.columns import typed_literal, joined, sums
from gatehouse.models import integrity
from gatehouse.models.claims import ClaimModel
from gatehouse.models.marts import (
    CONDITIONS_DETAIL,
    DIM_PATIENTS,
    DIMENSION_KEYS,
    FCT_APPOINTMENTS,
    MARTS,
    Mart,
    StarSchema,
    build_mart_from_input,
    raw_input_reader,
    read_star_schema,
    write_star_schema,
)
from gatehouse.operators.raw_rules import validate_raw_runs
from gatehouse.operators.trust import (
    METRIC_FAULTS,
    FactSummary,
    Scope,
    identity_columns,
    invalid_rows,
    measure_runs,
)
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize, new_scratch_path
from gatehouse.session import run_in_parallel
from gatehouse.sources.deliveries import DeliveredTables
from gatehouse.sources.tables import (
    get_latest_run_ids,
    filter_by_run,
    read_table,
    create_single_run_df,
    get_stored_input_columns,
    write_table,
)
from gatehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_JUDGED_COLUMNS = (
    "encounter_class",
    "start_ts",
    "stop_ts",
    "base_encounter_cost",
    "total_claim_cost",
    "payer_coverage",
)


def postvalidate_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    as_built: bool = False,
) -> DataFrame:
    """Validate each run against the eight post-build rules, evaluated over the whole warehouse.

    The marts are built first. Set `as_built` to validate the stored marts instead.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw = DeliveredTables.read(spark, data_dir)
    star = _load_or_build_star(warehouse, data_dir, as_built)
    runs = raw.runs() if run_id is None else create_single_run_df(spark, run_id)
    columns = chain.from_iterable(stages.get_stored_mart_columns(warehouse).values())
    validation_df = _judge(
        warehouse, runs, star, raw.tables[ENCOUNTERS], columns, Scope.WAREHOUSE
    )
    return validation_df.select("run_id", F.inline("rules"), "trusted")


def postvalidate_run_scoped(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    as_built: bool = False,
) -> DataFrame:
    """Validate each run on its own fact rows and count violations by type, so old violations do not fail new runs.

    The raw rows are cast on the fly. Set `as_built` to validate the stored marts instead.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw = DeliveredTables.read(spark, data_dir, [ENCOUNTERS, PATIENTS])
    if as_built:
        star = dict(_load_existing_star(warehouse))
        columns = stages.get_stored_mart_columns(
            warehouse, None if run_id is None else [run_id]
        ).values()
    else:
        star = {
            FCT_APPOINTMENTS: build_mart_from_input(
                spark, data_dir, FCT_APPOINTMENTS, spread=True
            ),
            DIM_PATIENTS: build_mart_from_input(spark, data_dir, DIM_PATIENTS),
        }
        columns = [df.columns for df in star.values()]
    star[FCT_APPOINTMENTS] = filter_by_run(star[FCT_APPOINTMENTS], run_id)
    runs = raw.runs() if run_id is None else create_single_run_df(spark, run_id)
    validation_df = _judge(
        warehouse,
        runs,
        star,
        filter_by_run(raw.tables[ENCOUNTERS], run_id),
        chain(*columns),
        Scope.RUN,
    )
    return validation_df.select(
        "run_id",
        "fact_rows",
        "orphan_rows",
        *METRIC_FAULTS,
        F.col("bad_class").alias("bad_class_rows"),
        joined("failed_rules").alias("failed_rules"),
        "trusted",
    )


def postvalidate_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply the business rules to each run's raw string data without building any marts."""
    phi_columns = ", ".join(
        identity_columns(get_stored_input_columns(spark, data_dir, PATIENTS.name))
    )
    _log.info(
        "raw patients hold the identity columns %s, which staging leaves behind",
        phi_columns,
    )
    encounters_df, patients_df = (
        read_table(spark, data_dir, dataset.name, run_id)
        for dataset in (ENCOUNTERS, PATIENTS)
    )
    validation_df = materialize(validate_raw_runs(encounters_df, patients_df))
    notes = F.create_map(F.lit("raw_identity_columns"), F.lit(phi_columns))
    stages.record_postvalidation(
        Warehouse.open(spark, warehouse_dir), validation_df, notes
    )
    return validation_df.drop("failed_rules")


def phi_column_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_built: bool = False,
    all_published: bool = False,
) -> DataFrame:
    """Scan the stored schemas for PHI columns, which are only allowed in raw tables.

    The marts are built first. Set `as_built` to scan the stored marts instead, and `all_published`
    to also scan reports and merged tables.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    _load_or_build_star(warehouse, data_dir, as_built)
    if all_published:
        built_schemas = _get_published_schemas(warehouse)
    else:
        built_schemas = [
            ("mart", mart.name, columns)
            for mart, columns in stages.get_stored_mart_columns(warehouse).items()
        ]
    raw_schemas = [
        ("raw", name, get_stored_input_columns(spark, data_dir, name))
        for name in DATASET_NAMES
    ]
    return _find_phi_columns(spark, raw_schemas + built_schemas)


def model_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_built: bool = False,
) -> DataFrame:
    """Run the eighteen unique, not-null and relationship tests on the star schema.

    The marts are derived from the raw tables. Set `as_built` to test the stored marts instead.
    """
    if as_built:
        return integrity.run_key_tests(
            _load_existing_star(Warehouse.open(spark, warehouse_dir))
        )
    return integrity.run_key_tests(
        _build_star_with_dimension_keys(spark, data_dir, CONDITIONS_DETAIL)
    )


def audit_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a read-only audit of a stored warehouse against the raw tables in `data_dir`.

    Each mart is reconciled row by row and checked with the model tests; a missing mart is treated as
    empty. All published tables are scanned for PHI columns. The findings are written to `out_dir` as
    the tables reconciliation, model_tests and identity_columns. The result has one row per mart.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    target_dir = out_dir or new_scratch_path(spark, "findings")
    stored_star = read_star_schema(warehouse)
    read_raw = raw_input_reader(spark, data_dir)
    findings = {
        "reconciliation": integrity.reconcile(
            stored_star, {mart: mart.build(read_raw(mart.dataset)) for mart in MARTS}
        ),
        "model_tests": integrity.run_key_tests(stored_star),
        "identity_columns": _find_phi_columns(spark, _get_published_schemas(warehouse)),
    }
    write_tasks = [
        partial(write_table, df, target_dir, name) for name, df in findings.items()
    ]
    reconciliation_df, test_results_df, _ = run_in_parallel(spark, write_tasks)
    count_columns = [
        "stored_rows",
        "expected_rows",
        "missing_rows",
        "surplus_rows",
        "test_failures",
    ]
    return (
        union_all(
            [
                reconciliation_df,
                test_results_df.selectExpr(
                    "model AS mart", "failures AS test_failures"
                ),
            ]
        )
        .groupBy("mart")
        .agg(*sums(count_columns))
        .fillna(0)
        .withColumn("passed", F.expr("missing_rows + surplus_rows + test_failures = 0"))
    )


def orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows with no matching patient, provider, clinic or payer. Reports drop these rows."""
    return integrity.orphan_rows(_build_star_with_dimension_keys(spark, data_dir))


def invalid_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows with a negative amount or duration, coverage above the claim or an unknown class."""
    fact_df = build_mart_from_input(
        spark,
        data_dir,
        FCT_APPOINTMENTS,
        "run_id",
        "encounter_id",
        *_JUDGED_COLUMNS,
        spread=True,
    )
    return invalid_rows(fact_df)


def repeated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters duplicated by redeliveries and reloads, along with the double-counted claim cost."""
    return integrity.repeated_encounters(read_table(spark, data_dir, ENCOUNTERS.name))


def expected_claim_cost(
    spark: SparkSession, data_dir: str, *, scored_runs: int = 4
) -> DataFrame:
    """Fit a claim cost model on earlier runs and score the encounters in the latest `scored_runs` runs."""
    fact_df = build_mart_from_input(spark, data_dir, FCT_APPOINTMENTS, spread=True)
    is_scored_run = F.col("run_id").isin(
        get_latest_run_ids(spark, data_dir, ENCOUNTERS.name, scored_runs)
    )
    model = ClaimModel.fit(fact_df.where(~is_scored_run))
    if model is None:
        scored_df = fact_df.limit(0).withColumn(
            "expected_claim", F.lit(None).cast("double")
        )
    else:
        scored_df = model.score(fact_df.where(is_scored_run))
    return scored_df.select(
        "run_id", "encounter_id", "total_claim_cost", "expected_claim"
    )


def _judge(
    warehouse: Warehouse,
    runs: DataFrame,
    star: StarSchema,
    raw_encounters_df: DataFrame,
    columns: Iterable[str],
    scope: Scope,
) -> DataFrame:
    run_metrics = measure_runs(
        runs,
        FactSummary.of(star[FCT_APPOINTMENTS]),
        star[DIM_PATIENTS],
        raw_encounters_df,
        columns,
    )
    return stages.postvalidate(warehouse, run_metrics, scope)


def _get_published_schemas(warehouse: Warehouse) -> list[tuple[str, str, list[str]]]:
    tables = warehouse.published()
    table_columns = run_in_parallel(
        warehouse.spark, [table.stored_columns for table in tables.values()]
    )
    path_parts = (path.split("/") for path in tables)
    return [
        (folder.removesuffix("s"), name, columns)
        for (folder, name), columns in zip(path_parts, table_columns)
    ]


def _find_phi_columns(
    spark: SparkSession, schemas: Iterable[tuple[str, str, list[str]]]
) -> DataFrame:
    """Return one row of PHI scan results for each (layer, table name, columns) entry in `schemas`."""
    scan_results = typed_literal(
        [
            {"layer": layer, "table_name": name, "found": identity_columns(columns)}
            for layer, name, columns in schemas
        ],
        "ARRAY<STRUCT<layer STRING, table_name STRING, found ARRAY<STRING>>>",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(scan_results))
        .select(
            "layer",
            "table_name",
            joined("found").alias("phi_columns"),
            F.array_size("found").alias("phi_count"),
        )
        .withColumn("passed", F.expr("layer = 'raw' OR phi_count = 0"))
    )


def _load_or_build_star(
    warehouse: Warehouse, data_dir: str, as_built: bool
) -> StarSchema:
    return (
        _load_existing_star(warehouse)
        if as_built
        else write_star_schema(warehouse, raw_input_reader(warehouse.spark, data_dir))
    )


def _load_existing_star(warehouse: Warehouse) -> StarSchema:
    """Read the stored star schema. Raise if a mart is not built, since it would otherwise violate no rule."""
    if missing_marts := [
        mart.name for mart in MARTS if not mart.table(warehouse).is_whole()
    ]:
        raise FileNotFoundError(
            f"not built in {warehouse.root}: {', '.join(missing_marts)}"
        )
    return read_star_schema(warehouse)


def _build_star_with_dimension_keys(
    spark: SparkSession, data_dir: str, *others: Mart
) -> StarSchema:
    """Build the fact table, any marts in `others`, and only the key column of each dimension."""
    star = {
        mart: build_mart_from_input(spark, data_dir, mart)
        for mart in (FCT_APPOINTMENTS, *others)
    }
    return star | {
        mart: build_mart_from_input(spark, data_dir, mart, key)
        for mart, key in DIMENSION_KEYS.items()
    }
