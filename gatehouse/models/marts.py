"""The star schema: the appointment fact table, its four dimensions and the diagnosis detail table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from gatehouse.datasets import LINEAGE_COLUMNS, SNAPSHOT_DATASETS, Dataset
from gatehouse.models.staging import (
    STG_CONDITIONS,
    STG_ENCOUNTERS,
    STG_ORGANIZATIONS,
    STG_PATIENTS,
    STG_PAYERS,
    STG_PROVIDERS,
    StagingModel,
)
from gatehouse.session import run_in_parallel
from gatehouse.sources.tables import empty_table, read_table
from gatehouse.sources.warehouse import Table, Warehouse

# Maps mart column names to staging column names where they differ.
_STAGING_COLUMN_NAMES = {
    "patient_key": "patient_id",
    "provider_key": "provider_id",
    "clinic_key": "organization_id",
    "clinic_name": "organization_name",
    "payer_key": "payer_id",
}


@dataclass(frozen=True, eq=False)
class Mart:
    """A star schema table, defined as a projection of a staging model."""

    name: str
    staging: StagingModel
    columns: tuple[str, ...]

    @property
    def dataset(self) -> Dataset:
        return self.staging.dataset

    @property
    def is_dimension(self) -> bool:
        return self.dataset in SNAPSHOT_DATASETS

    def build(self, raw: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
        """Build the mart from its raw table. Pass only the required columns to reduce a dimension's shuffle size."""
        columns = columns or self.columns
        staging_cols = [
            _STAGING_COLUMN_NAMES.get(name, name)
            for name in columns
            if name not in LINEAGE_COLUMNS
        ]
        return self.staging.build(raw, staging_cols, **aggregates).selectExpr(
            *(f"{_STAGING_COLUMN_NAMES.get(name, name)} AS {name}" for name in columns),
            *aggregates,
        )

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            f"marts/{self.name}", [] if self.is_dimension else ["run_id"]
        )

    def write(self, warehouse: Warehouse, raw: DataFrame) -> DataFrame:
        """Overwrite the stored mart and return it read back from the warehouse."""
        table, df = self.table(warehouse), self.build(raw)
        table.replace(df)
        return table.read(df.schema)

    def read(self, warehouse: Warehouse) -> DataFrame:
        schema = self.build(
            empty_table(warehouse.spark, self.dataset.raw_schema)
        ).schema
        return self.table(warehouse).read(schema)


FCT_APPOINTMENTS = Mart(
    "fct_appointments",
    STG_ENCOUNTERS,
    (
        "encounter_id",
        "patient_key",
        "provider_key",
        "clinic_key",
        "payer_key",
        "start_ts",
        "stop_ts",
        "encounter_class",
        "encounter_code",
        "encounter_description",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
        "run_id",
    ),
)

CONDITIONS_DETAIL = Mart(
    "conditions_detail",
    STG_CONDITIONS,
    (
        "encounter_id",
        "patient_key",
        "start_ts",
        "stop_ts",
        "code_system",
        "condition_code",
        "condition_description",
        "run_id",
    ),
)

DIM_PATIENTS = Mart(
    "dim_patients",
    STG_PATIENTS,
    (
        "patient_key",
        "birthdate",
        "deathdate",
        "marital_status",
        "race",
        "ethnicity",
        "gender",
        "city",
        "state",
        "county",
        "fips",
        "zip",
        "healthcare_expenses",
        "healthcare_coverage",
    ),
)

DIM_PROVIDERS = Mart(
    "dim_providers",
    STG_PROVIDERS,
    (
        "provider_key",
        "clinic_key",
        "provider_name",
        "gender",
        "speciality",
        "city",
        "state",
        "zip",
        "lifetime_encounters",
        "lifetime_procedures",
        "npi",
    ),
)

DIM_CLINICS = Mart(
    "dim_clinics",
    STG_ORGANIZATIONS,
    (
        "clinic_key",
        "clinic_name",
        "address",
        "city",
        "state",
        "zip",
        "latitude",
        "longitude",
        "phone",
        "revenue",
        "utilization",
        "npi",
    ),
)

DIM_PAYERS = Mart(
    "dim_payers",
    STG_PAYERS,
    (
        "payer_key",
        "payer_name",
        "ownership",
        "state_headquartered",
        "amount_covered",
        "amount_uncovered",
        "covered_encounters",
        "uncovered_encounters",
        "unique_customers",
    ),
)

MARTS = (
    FCT_APPOINTMENTS,
    CONDITIONS_DETAIL,
    DIM_PATIENTS,
    DIM_PROVIDERS,
    DIM_CLINICS,
    DIM_PAYERS,
)

# The fact table's foreign key to each dimension; the dimension's primary key has the same name.
DIMENSION_KEYS = {
    DIM_PATIENTS: "patient_key",
    DIM_PROVIDERS: "provider_key",
    DIM_CLINICS: "clinic_key",
    DIM_PAYERS: "payer_key",
}

StarSchema = Mapping[Mart, DataFrame]


def write_star_schema(
    warehouse: Warehouse, read_raw: Callable[[Dataset], DataFrame]
) -> StarSchema:
    """Write the marts in parallel from the tables supplied by `read_raw`, then read them back and return them."""

    def write_mart(mart: Mart) -> DataFrame:
        return mart.write(warehouse, read_raw(mart.dataset))

    return dict(
        zip(
            MARTS,
            run_in_parallel(
                warehouse.spark, [partial(write_mart, mart) for mart in MARTS]
            ),
        )
    )


def read_star_schema(warehouse: Warehouse) -> StarSchema:
    """Read the stored marts. A mart that has not been built is returned as an empty DataFrame."""
    return {mart: mart.read(warehouse) for mart in MARTS}


def raw_input_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[Dataset], DataFrame]:
    """Return an input table reader for `write_star_schema`. Non-snapshot tables cast every row, so they use `spread`."""
    return lambda dataset: read_table(
        spark, data_dir, dataset.name, spread=dataset not in SNAPSHOT_DATASETS
    )


def build_mart_from_input(
    spark: SparkSession, data_dir: str, mart: Mart, *columns: str, spread: bool = False
) -> DataFrame:
    """Lazily build a mart, or a subset of its columns, from its input table (see `read_table`) without writing it."""
    return mart.build(
        read_table(spark, data_dir, mart.dataset.name, spread=spread), *columns
    )
