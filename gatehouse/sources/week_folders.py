"""Historical data partitioned into weekly deliveries.

weeks/week_start=<Monday>/dataset=encounters/
weeks/week_start=<Monday>/dataset=conditions/
snapshots/<dataset>/        the four dimension snapshots, stored once for all weeks
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gatehouse.datasets import (
    CONDITIONS,
    DATASETS,
    ENCOUNTERS,
    LINEAGE_COLUMNS,
    SNAPSHOT_DATASETS,
    Dataset,
    header_name,
)
from gatehouse.functions.csv import DIALECT
from gatehouse.functions.times import utc_now
from gatehouse.sources.deliveries import DeliveredTables

_CSV_OPTIONS = {**DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n"}
_PARTITION_COLUMNS = ("week_start", "dataset")


@dataclass(frozen=True)
class WeeklyBatchStore:
    """Weekly batch storage. `csv` matches the source file format; `parquet` keeps table column names and lineage."""

    spark: SparkSession
    root: str
    file_format: str = "csv"

    def write_encounters(self, df: DataFrame) -> None:
        """Overwrite the weekly table with encounters, which must include week_start. Call before any appends."""
        self._write_weeks(ENCOUNTERS, df, "overwrite")

    def add_conditions(self, df: DataFrame) -> None:
        self._write_weeks(CONDITIONS, df, "append")

    def write_header_only(self, dataset: Dataset, weeks: DataFrame) -> None:
        """Write a header-only CSV for each given week, so validation sees an empty file rather than a missing one."""
        header = F.lit(",".join(dataset.headers))
        headers_df = weeks.select(
            header.alias("line"), "week_start", F.lit(dataset.name).alias("dataset")
        )
        # Use a tab separator so the header's commas don't trigger quoting and the line is written verbatim.
        headers_df.write.partitionBy(*_PARTITION_COLUMNS).mode("append").csv(
            f"{self.root}/weeks", sep="\t"
        )

    def write_snapshot(self, dataset: Dataset, df: DataFrame) -> None:
        output_df = df.select(*self._stored_columns(dataset))
        self._writer(output_df).mode("overwrite").save(
            f"{self.root}/snapshots/{dataset.name}"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset using its table column names. Encounters and conditions include week_start."""
        string_schema = ", ".join(f"{name} STRING" for name in dataset.columns)
        schema = string_schema if self.file_format == "csv" else dataset.raw_schema
        reader = self.spark.read.format(self.file_format).options(**self._options)
        if dataset in SNAPSHOT_DATASETS:
            return reader.schema(schema).load(f"{self.root}/snapshots/{dataset.name}")
        weekly_df = reader.schema(f"{schema}, week_start DATE, dataset STRING").load(
            f"{self.root}/weeks"
        )
        return weekly_df.where(F.col("dataset") == dataset.name)

    def delivery(self, week_start: date) -> DeliveredTables:
        """Return all six datasets for one week, ready for validation, with `week_start` (a Monday) as the run_id."""
        lineage = {"run_id": F.lit(week_start.isoformat()), "loaded_at": utc_now()}
        tables = {}
        for dataset in DATASETS:
            df = self.read(dataset)
            if dataset not in SNAPSHOT_DATASETS:
                df = df.where(F.col("week_start") == week_start)
            tables[dataset] = df.select(*dataset.columns).withColumns(lineage)
        return DeliveredTables(tables)

    @property
    def _options(self) -> dict[str, str]:
        return _CSV_OPTIONS if self.file_format == "csv" else {}

    def _stored_columns(self, dataset: Dataset) -> list[Column | str]:
        if self.file_format == "csv":
            return [F.col(name).alias(header_name(name)) for name in dataset.columns]
        return [*dataset.columns, *LINEAGE_COLUMNS]

    def _write_weeks(self, dataset: Dataset, df: DataFrame, mode: str) -> None:
        """Write weekly partitions, rebalancing so a small week gets one file and a large one is split across tasks."""
        output_df = df.select(
            *self._stored_columns(dataset),
            "week_start",
            F.lit(dataset.name).alias("dataset"),
        )
        self._writer(output_df.hint("rebalance", "week_start")).partitionBy(
            *_PARTITION_COLUMNS
        ).mode(mode).save(f"{self.root}/weeks")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            partitionOverwriteMode="static", **self._options
        )
