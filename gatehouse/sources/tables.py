"""Input tables, each stored as Parquet at `<data_dir>/<name>.parquet` and read with its declared schema."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.datasets import DATASETS
from gatehouse.functions.columns import string_array
from gatehouse.scaling.storage import file_size

AUDIT_COLUMNS = {
    "run_id": "STRING",
    "dataset": "STRING",
    "stage": "STRING",
    "status": "STRING",
    "row_count": "BIGINT",
    "failed_checks": "ARRAY<STRING>",
    "quarantine_path": "STRING",
    "notified_slack": "BOOLEAN",
    "notified_email": "BOOLEAN",
    "recorded_at": "TIMESTAMP_NTZ",
}

SCHEMAS = {
    **{dataset.name: dataset.raw_schema for dataset in DATASETS},
    "landing_files": "file_id BIGINT, run_id STRING, dataset STRING, header STRING",
    "landing_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "dataset_manifest": "dataset STRING, file_pattern STRING, depends_on ARRAY<STRING>",
    "run_schedule": "run_id STRING, scheduled_at TIMESTAMP_NTZ",
    "drop_listing": "run_id STRING, file_name STRING, is_dir BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "run_audit": ", ".join(
        f"{name} {data_type}" for name, data_type in AUDIT_COLUMNS.items()
    ),
}

# A single file in this size range benefits from multiple cores, but usually has only one Parquet row group.
_SINGLE_ROW_GROUP_BYTE_RANGE = range(2 * 1024 * 1024, 128 * 1024 * 1024)
_ROWS_PER_BLOCK = 8192

_DATE_PREFIX_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UNDATED = "undated"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_id: str | None = None,
    *,
    spread: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table, optionally filtered to one run, using its declared schema unless `schema` is given.

    Set `spread` before expensive per-row work to repartition a small, single-task table across all
    cores. A large table is already read in multiple splits and is never shuffled for this.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(schema or SCHEMAS[name]).parquet(path)
    if spread and (file_size(spark, path) or 0) in _SINGLE_ROW_GROUP_BYTE_RANGE:
        df = df.repartition(
            spark.sparkContext.defaultParallelism, row_block_id(_ROWS_PER_BLOCK)
        )
    return filter_by_run(df, run_id)


def row_block_id(block_size: int) -> Column:
    """Return an id for each block of consecutive rows in a Parquet file: a partition key unaffected by data skew."""
    return F.floor(F.col("_metadata.row_index") / block_size)


def get_stored_input_columns(
    spark: SparkSession, data_dir: str, name: str
) -> list[str]:
    """Return the column names in an input table's files, including undeclared ones."""
    return (
        spark.read.option("mergeSchema", "true")
        .parquet(table_path(data_dir, name))
        .columns
    )


def write_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table to the path used by `read_table`, and return a DataFrame that reads it back.

    Fails if the table already exists, so that a mistyped path cannot overwrite source data.
    """
    path = table_path(data_dir, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_by_run(rows: DataFrame, run_id: str | None) -> DataFrame:
    """Return the rows of one run, or all rows if `run_id` is None."""
    return rows if run_id is None else rows.where(F.col("run_id") == run_id)


def of_runs(rows: DataFrame, run_ids: Iterable[str]) -> DataFrame:
    return rows.where(F.col("run_id").isin(sorted(run_ids)))


def create_runs_df(spark: SparkSession, run_ids: Iterable[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(string_array(run_ids)).alias("run_id")
    )


def create_single_run_df(spark: SparkSession, run_id: str) -> DataFrame:
    """Create a single-row DataFrame containing the given run id."""
    return create_runs_df(spark, [run_id])


def run_day() -> Column:
    """Extract the date prefix of each row's run id. The runs of all feeds in one week share this date."""
    return F.coalesce(
        F.regexp_substr("run_id", F.lit(_DATE_PREFIX_PATTERN)), F.lit(_UNDATED)
    )


def get_run_day(run_id: str) -> str:
    """Return the `run_day` value for a single run id."""
    match = re.match(_DATE_PREFIX_PATTERN, run_id)
    return match[0] if match else _UNDATED


def get_latest_run_ids(
    spark: SparkSession, data_dir: str, name: str, count: int = 1
) -> list[str]:
    """Return the `count` highest run ids of an input table, collected so that filters on them can be pushed down."""
    runs_df = read_table(spark, data_dir, name).select("run_id").distinct()
    return [run.run_id for run in runs_df.orderBy(F.desc("run_id")).take(count)]


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, using a plan the optimizer recognizes as empty."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )
