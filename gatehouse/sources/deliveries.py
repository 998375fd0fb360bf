"""Readers for the two delivery formats: landed CSV text, and tables already parsed into columns.

Both expose the same three views, so validation, loading and quarantine work with either: `records`
(the files of all datasets in one DataFrame), `raw_rows` (selected files in the raw table schemas)
and `verbatim` (selected files line by line).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.datasets import (
    DATASET_NAMES,
    DATASETS,
    FILE_KEY,
    LINEAGE_COLUMNS,
    Dataset,
    header_name,
)
from gatehouse.functions import csv
from gatehouse.functions.columns import alias_columns, dataset_setting
from gatehouse.functions.times import utc_now
from gatehouse.scaling.joins import join_lookup, build_key_filter
from gatehouse.scaling.shaping import repartition_by_run, union_all
from gatehouse.scaling.storage import materialize
from gatehouse.sources.tables import SCHEMAS, read_table, create_single_run_df

# Returns the columns to read from a dataset as {alias: source column}. Aliases that a dataset lacks are null.
ColumnMapper = Callable[[Dataset], Mapping[str, str]]

# Tables written by `land_folder` are partitioned by run, so partition pruning skips the other runs.
_LINES_BY_RUN_SCHEMA = f"{SCHEMAS['landing_lines']}, run_id STRING"


def no_roles(_: Dataset) -> dict[str, str]:
    return {}


def identity_mapper(columns: Sequence[str]) -> ColumnMapper:
    """Return a mapper that selects the given columns without renaming them."""
    return lambda dataset: {name: name for name in columns if name in dataset.columns}


@dataclass(frozen=True)
class LandedFiles:
    """Landed CSV files, held as `files` (file_id, run_id, dataset, header) and `lines` (file_id, line_no, line).

    Each line is a complete record, so a file of any size can be parsed in parallel. Files with the
    same run and dataset are parts of one delivery and are validated together.
    `run_id` is set if a single run was requested; that run is included even if it has no landed files.
    `filed_lines` holds the lines with their dataset column, if the landing table is known to have it.
    """

    files: DataFrame
    lines: DataFrame
    run_id: str | None = None
    filed_lines: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, run_id: str | None = None
    ) -> LandedFiles:
        files_df = read_table(spark, data_dir, "landing_files", run_id)
        lines_df = read_table(
            spark, data_dir, "landing_lines", spread=True, schema=_LINES_BY_RUN_SCHEMA
        )
        if run_id is not None:
            lines_df = lines_df.where(F.isnull("run_id") | (F.col("run_id") == run_id))
        landed = cls(files_df, lines_df.select("file_id", "line_no", "line"), run_id)
        return landed if run_id is None else landed.narrowed_to(files_df)

    @classmethod
    def read_filed(cls, spark: SparkSession, data_dir: str) -> LandedFiles:
        """Read landing tables written by `land_folder`, so that loading one dataset skips scanning the others."""
        lines_df = read_table(
            spark,
            data_dir,
            "landing_lines",
            schema=f"{_LINES_BY_RUN_SCHEMA}, dataset STRING",
        ).drop("run_id")
        return cls(
            read_table(spark, data_dir, "landing_files"),
            lines_df.drop("dataset"),
            filed_lines=lines_df,
        )

    def narrowed_to(self, files_df: DataFrame) -> LandedFiles:
        """Filter to the files in `files_df`, pushing the filter down to the scan of `lines`."""
        key_filter = build_key_filter(files_df, "file_id")
        return replace(self, files=key_filter(self.files), lines=key_filter(self.lines))

    def only(self, selected_df: DataFrame) -> LandedFiles:
        """Filter to the files whose run_id and dataset appear in `selected_df`."""
        return self.narrowed_to(self.files.join(selected_df, FILE_KEY, "left_semi"))

    def runs(self) -> DataFrame:
        if self.run_id is not None:
            return create_single_run_df(self.files.sparkSession, self.run_id)
        return self.files.select("run_id").distinct()

    def layouts(self) -> DataFrame:
        """Report schema drift per run and declared dataset: has_header, and missing, undeclared and duplicate columns."""
        actual_headers = F.col("names")
        expected_headers = dataset_setting(lambda dataset: dataset.headers)
        drift_columns = {
            "lacking": F.array_except(expected_headers, actual_headers),
            "undeclared": F.array_except(actual_headers, expected_headers),
            "repeated": F.filter(
                actual_headers,
                lambda name, index: F.array_position(actual_headers, name) <= index,
            ),
        }
        drift_aggregates = {
            drift_type: F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(drift_type)))
            )
            for drift_type in drift_columns
        }
        return (
            self._headers()
            .withColumns(drift_columns)
            .groupBy(*FILE_KEY)
            .agg(
                F.every(F.isnotnull(actual_headers)).alias("has_header"),
                *alias_columns(drift_aggregates),
            )
        )

    def records(self, column_mapper: ColumnMapper = no_roles) -> DataFrame:
        """Parse the records of files with a readable header, resolving each mapped column by header name.

        Each record also has run_id, dataset, line_no, line, header_fields, record_fields and malformed.
        """
        aliases = _all_column_aliases(column_mapper)

        def get_header_names(dataset: Dataset) -> list[str | None]:
            column_mapping = column_mapper(dataset)
            return [
                header_name(column_mapping[alias]) if alias in column_mapping else None
                for alias in aliases
            ]

        field_indices = F.transform(
            dataset_setting(get_header_names),
            lambda header: F.array_position("names", header).cast("int") - 1,
        )
        headers_df = (
            self._headers()
            .where("names IS NOT NULL")
            .select(
                "file_id",
                *FILE_KEY,
                F.array_size("names").alias("header_fields"),
                field_indices.alias("places"),
            )
        )
        selected_fields = F.expr(
            "transform(places, place -> nullif(get(fields, place), ''))"
        )
        return (
            join_lookup(self.lines.where("line <> ''"), headers_df, ["file_id"])
            .withColumn("fields", _split_fields("line"))
            .withColumns(
                {
                    "record_fields": csv.field_count(F.col("fields")),
                    "picked": selected_fields,
                }
            )
            .selectExpr(
                *FILE_KEY,
                "line_no",
                "line",
                "header_fields",
                "record_fields",
                "(record_fields <= header_fields) IS NOT TRUE AS malformed",
                *(
                    f"get(picked, {index}) AS {alias}"
                    for index, alias in enumerate(aliases)
                ),
            )
        )

    def rows(self, dataset: Dataset, selected_df: DataFrame) -> DataFrame:
        """Return the raw rows of a dataset's selected files, with `loaded_at` set to the current time."""
        records_df = self.only(
            selected_df.where(F.col("dataset") == dataset.name)
        ).records(identity_mapper(dataset.columns))
        return records_df.withColumn("loaded_at", utc_now()).select(
            *dataset.columns, *LINEAGE_COLUMNS
        )

    def raw_rows(self, selected_df: DataFrame) -> dict[Dataset, DataFrame]:
        """Return the `rows` of every dataset in a single pass over the lines.

        Without `filed_lines`, the parsed records are first materialized to scratch, partitioned by dataset.
        """
        if self.filed_lines is not None:
            lines_by_dataset = {
                dataset: self.filed_lines.where(F.col("dataset") == dataset.name)
                for dataset in DATASETS
            }
            return {
                dataset: replace(self, lines=lines_df.drop("dataset")).rows(
                    dataset, selected_df
                )
                for dataset, lines_df in lines_by_dataset.items()
            }
        records_df = (
            self.only(selected_df)
            .records(_positional_mapping)
            .select(*FILE_KEY, *_all_column_aliases(_positional_mapping))
        )
        partitioned_df = materialize(records_df, partition_by=["dataset"]).withColumn(
            "loaded_at", utc_now()
        )
        return {
            dataset: partitioned_df.where(F.col("dataset") == dataset.name).selectExpr(
                *(
                    f"{alias} AS {column}"
                    for alias, column in _positional_mapping(dataset).items()
                ),
                *LINEAGE_COLUMNS,
            )
            for dataset in DATASETS
        }

    def verbatim(self, selected_df: DataFrame) -> DataFrame:
        """Return the selected files unchanged as (run_id, dataset, line_no, line). Headers have a null line_no."""
        landed = self.only(selected_df)
        headers_df = landed.files.selectExpr(
            *FILE_KEY, "bigint(NULL) AS line_no", "header AS line"
        )
        lines_df = join_lookup(
            landed.lines, landed.files.select("file_id", *FILE_KEY), ["file_id"]
        )
        return repartition_by_run(headers_df).unionByName(lines_df.drop("file_id"))

    def _headers(self) -> DataFrame:
        """Return the files of declared datasets with the header parsed into `names` (null if empty or malformed)."""
        header_names = F.col("names")
        return (
            self.files.where(F.col("dataset").isin(*DATASET_NAMES))
            .withColumn("names", _split_fields("header"))
            .withColumn(
                "names",
                F.when(
                    (F.col("header") != "")
                    & F.isnotnull(csv.field_count(header_names)),
                    header_names,
                ),
            )
        )


@dataclass(frozen=True)
class DeliveredTables:
    """One table of string columns per dataset. Rows with the same run_id are treated as one file."""

    tables: Mapping[Dataset, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        datasets: Iterable[Dataset] = DATASETS,
        *,
        spread: bool = False,
    ) -> DeliveredTables:
        return cls(
            {
                dataset: read_table(spark, data_dir, dataset.name, spread=spread)
                for dataset in datasets
            }
        )

    def runs(self) -> DataFrame:
        return union_all(df.select("run_id") for df in self.tables.values()).distinct()

    def records(self, column_mapper: ColumnMapper = no_roles) -> DataFrame:
        """Union the rows of all tables, selecting run_id, dataset and the mapped columns."""
        aliases = _all_column_aliases(column_mapper)

        def project_table(dataset: Dataset) -> DataFrame:
            column_mapping = column_mapper(dataset)
            select_exprs = (
                f"{column_mapping.get(alias, 'string(NULL)')} AS {alias}"
                for alias in aliases
            )
            return self.tables[dataset].selectExpr(
                "run_id", f"'{dataset.name}' AS dataset", *select_exprs
            )

        return union_all(map(project_table, self.tables))

    def rows(self, dataset: Dataset, selected_df: DataFrame) -> DataFrame:
        """Return the raw rows of a dataset's selected files.

        The original load time is preserved so that a late-loaded old snapshot is not mistaken for the latest.
        """
        key_filter = build_key_filter(
            selected_df.where(F.col("dataset") == dataset.name), "run_id"
        )
        return key_filter(
            self.tables[dataset].select(*dataset.columns, *LINEAGE_COLUMNS)
        )

    def raw_rows(self, selected_df: DataFrame) -> dict[Dataset, DataFrame]:
        return {dataset: self.rows(dataset, selected_df) for dataset in self.tables}

    def verbatim(self, selected_df: DataFrame) -> DataFrame:
        """Return the selected files as CSV lines (run_id, dataset, line_no, line) with their declared headers."""
        tables = self.raw_rows(selected_df).items()
        line_dfs = (
            to_csv_lines(df, dataset, F.monotonically_increasing_id())
            for dataset, df in tables
        )
        return union_all(
            [repartition_by_run(build_header_lines(selected_df)), *line_dfs]
        )


Deliveries = LandedFiles | DeliveredTables


def build_header_lines(files_df: DataFrame) -> DataFrame:
    """Build a header line with a null line_no for each run_id and dataset."""
    header = dataset_setting(lambda dataset: ",".join(dataset.headers), "STRING")
    return files_df.select(
        *FILE_KEY, F.lit(None).cast("bigint").alias("line_no"), header.alias("line")
    )


def to_csv_lines(df: DataFrame, dataset: Dataset, line_no: Column) -> DataFrame:
    """Serialize a dataset's rows as CSV lines, in the column order of its declared header."""
    line = csv.join_record(dataset.columns).alias("line")
    return df.select(
        "run_id", F.lit(dataset.name).alias("dataset"), line_no.alias("line_no"), line
    )


def _positional_mapping(dataset: Dataset) -> dict[str, str]:
    return {f"field_{index}": column for index, column in enumerate(dataset.columns)}


@cache
def _split_fields(column: str) -> Column:
    return csv.split_record(F.col(column))


def _all_column_aliases(column_mapper: ColumnMapper) -> list[str]:
    return list(
        dict.fromkeys(alias for dataset in DATASETS for alias in column_mapper(dataset))
    )
