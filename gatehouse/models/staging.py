"""Staging models that parse raw strings into typed, standardised columns.

Each model defines an allowlist of columns. Unlisted columns stay in the raw layer, which keeps
patient names, document numbers, addresses and income out of all downstream tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import (
    CONDITIONS,
    ENCOUNTERS,
    LINEAGE_COLUMNS,
    ORGANIZATIONS,
    PATIENTS,
    PAYERS,
    PROVIDERS,
    SNAPSHOT_DATASETS,
    Dataset,
)
from gatehouse.functions.numbers import amount, real_number, whole_count
from gatehouse.functions.text import cleaned, cleaned_lower, cleaned_upper
from gatehouse.functions.times import calendar_day, wall_clock
from gatehouse.scaling.latest import get_latest_rows

ColumnParser = Callable[[Column], Column]


def as_written(value: Column) -> Column:
    return value


@dataclass(frozen=True, eq=False)
class StagingModel:
    """A dataset's staging model. `fields` maps each output column to its parser and raw source column."""

    dataset: Dataset
    fields: Mapping[str, tuple[ColumnParser, str]]

    @property
    def name(self) -> str:
        return f"stg_{self.dataset.name}"

    @property
    def raw_columns(self) -> list[str]:
        """The columns that the model reads from its raw table."""
        return [*(source for _, source in self.fields.values()), *LINEAGE_COLUMNS]

    @property
    def parsed_columns(self) -> dict[str, ColumnParser]:
        """The parser for each raw column that is converted to a date, timestamp or number."""
        parsers = (wall_clock, calendar_day, amount, whole_count, real_number)
        return {
            source: parser
            for parser, source in self.fields.values()
            if parser in parsers
        }

    def build(
        self,
        raw_df: DataFrame,
        columns: Sequence[str] | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Build the model, or a subset of its columns, including the lineage columns.

        Snapshots are deduplicated to the latest row per id, with optional `aggregates` over all raw rows for that id.
        """
        columns = list(self.fields if columns is None else columns)
        if self.dataset in SNAPSHOT_DATASETS:
            raw_df = get_latest_rows(
                raw_df, "id", self.deciding_columns(columns), **aggregates
            )
        return self.typed(raw_df, columns, *aggregates)

    def typed(
        self, raw_df: DataFrame, columns: Sequence[str] | None = None, *passthrough: str
    ) -> DataFrame:
        """Parse raw rows into typed columns without deduplicating. `raw_df` may be a streaming DataFrame."""
        names = self.fields if columns is None else columns
        return raw_df.select(
            *(_typed_column(name, *self.fields[name]) for name in names),
            *LINEAGE_COLUMNS,
            *passthrough,
        )

    def expose(self, raw_df: DataFrame) -> DataFrame:
        """Register the model as a temporary view under its name and return the DataFrame."""
        view = self.build(raw_df)
        view.createOrReplaceTempView(self.name)
        return view

    def deciding_columns(self, columns: Sequence[str]) -> Sequence[str]:
        """Return the raw columns used as tie-breakers during deduplication.

        Ties are broken by raw values in column order, so columns after the last requested one can be pruned.
        """
        column_order = self.dataset.columns
        last_index = max(column_order.index(self.fields[name][1]) for name in columns)
        return [name for name in column_order[: last_index + 1] if name != "id"]


@cache
def _typed_column(name: str, read: ColumnParser, source: str) -> Column:
    """Build a typed column. Cached because nearly every job uses these and each column operation is a JVM call."""
    return read(F.col(source)).alias(name)


STG_ORGANIZATIONS = StagingModel(
    ORGANIZATIONS,
    {
        "organization_id": (as_written, "id"),
        "organization_name": (cleaned, "name"),
        "address": (cleaned, "address"),
        "city": (cleaned, "city"),
        "state": (cleaned, "state"),
        "zip": (cleaned, "zip"),
        "latitude": (real_number, "lat"),
        "longitude": (real_number, "lon"),
        "phone": (cleaned, "phone"),
        "revenue": (amount, "revenue"),
        "utilization": (whole_count, "utilization"),
        "npi": (cleaned, "npi"),
    },
)

STG_PROVIDERS = StagingModel(
    PROVIDERS,
    {
        "provider_id": (as_written, "id"),
        "organization_id": (as_written, "organization"),
        "provider_name": (cleaned, "name"),
        "gender": (cleaned_upper, "gender"),
        "speciality": (cleaned, "speciality"),
        "city": (cleaned, "city"),
        "state": (cleaned, "state"),
        "zip": (cleaned, "zip"),
        "lifetime_encounters": (whole_count, "encounters"),
        "lifetime_procedures": (whole_count, "procedures"),
        "npi": (cleaned, "npi"),
    },
)

STG_PAYERS = StagingModel(
    PAYERS,
    {
        "payer_id": (as_written, "id"),
        "payer_name": (cleaned, "name"),
        "ownership": (cleaned_upper, "ownership"),
        "state_headquartered": (cleaned, "state_headquartered"),
        "amount_covered": (amount, "amount_covered"),
        "amount_uncovered": (amount, "amount_uncovered"),
        "covered_encounters": (whole_count, "covered_encounters"),
        "uncovered_encounters": (whole_count, "uncovered_encounters"),
        "unique_customers": (whole_count, "unique_customers"),
    },
)

STG_PATIENTS = StagingModel(
    PATIENTS,
    {
        "patient_id": (as_written, "id"),
        "birthdate": (calendar_day, "birthdate"),
        "deathdate": (calendar_day, "deathdate"),
        "marital_status": (cleaned_upper, "marital"),
        "race": (cleaned, "race"),
        "ethnicity": (cleaned, "ethnicity"),
        "gender": (cleaned_upper, "gender"),
        "city": (cleaned, "city"),
        "state": (cleaned, "state"),
        "county": (cleaned, "county"),
        "fips": (cleaned, "fips"),
        "zip": (cleaned, "zip"),
        "healthcare_expenses": (amount, "healthcare_expenses"),
        "healthcare_coverage": (amount, "healthcare_coverage"),
    },
)

STG_ENCOUNTERS = StagingModel(
    ENCOUNTERS,
    {
        "encounter_id": (as_written, "id"),
        "start_ts": (wall_clock, "start_time"),
        "stop_ts": (wall_clock, "stop_time"),
        "patient_id": (as_written, "patient"),
        "organization_id": (as_written, "organization"),
        "provider_id": (as_written, "provider"),
        "payer_id": (as_written, "payer"),
        "encounter_class": (cleaned_lower, "encounterclass"),
        "encounter_code": (cleaned, "code"),
        "encounter_description": (cleaned, "description"),
        "base_encounter_cost": (amount, "base_encounter_cost"),
        "total_claim_cost": (amount, "total_claim_cost"),
        "payer_coverage": (amount, "payer_coverage"),
    },
)

STG_CONDITIONS = StagingModel(
    CONDITIONS,
    {
        "start_ts": (wall_clock, "start_time"),
        "stop_ts": (wall_clock, "stop_time"),
        "patient_id": (as_written, "patient"),
        "encounter_id": (as_written, "encounter"),
        "code_system": (cleaned, "code_system"),
        "condition_code": (cleaned, "code"),
        "condition_description": (cleaned, "description"),
    },
)

STAGING_MODELS = (
    STG_ORGANIZATIONS,
    STG_PROVIDERS,
    STG_PAYERS,
    STG_PATIENTS,
    STG_ENCOUNTERS,
    STG_CONDITIONS,
)
