"""Schemas and validation rules for the six source datasets.

Everything else is generated from these definitions: read schemas, data quality checks,
cascading skips and foreign key reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Composite key that identifies a source file in every table of the library.
FILE_KEY = ["run_id", "dataset"]

# Lineage of a raw row: its run id and load timestamp.
LINEAGE_COLUMNS = ("run_id", "loaded_at")

# CSV header names that differ from the uppercased column name.
_HEADER_OVERRIDES = {
    "id": "Id",
    "start_time": "START",
    "stop_time": "STOP",
    "first_name": "FIRST",
    "last_name": "LAST",
    "code_system": "SYSTEM",
}

# Allowed values for categorical columns.
GENDERS = ("M", "F")
MARITAL_STATUSES = ("M", "S", "D", "W")
ENCOUNTER_CLASSES = (
    "ambulatory",
    "emergency",
    "inpatient",
    "wellness",
    "urgentcare",
    "outpatient",
    "home",
    "virtual",
    "hospice",
    "snf",
)

# PII columns that must never propagate beyond the raw layer.
IDENTITY_COLUMNS = (
    "ssn",
    "first",
    "last",
    "first_name",
    "last_name",
    "drivers",
    "passport",
    "maiden",
)


def header_name(column: str) -> str:
    """Return the CSV header name for a table column."""
    return _HEADER_OVERRIDES.get(column, column.upper())


def header_names(columns: Iterable[str]) -> tuple[str, ...]:
    return tuple(header_name(column) for column in columns)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references ids in `parent`. An optional foreign key may have missing values."""

    column: str
    parent: str
    optional: bool = False


@dataclass(frozen=True, eq=False)
class Dataset:
    """The declared schema of one weekly file."""

    name: str
    columns: tuple[str, ...]
    mandatory: tuple[str, ...]
    max_rows: int
    min_rows: int = 1
    key: tuple[str, ...] = ("id",)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ordered_pair: tuple[str, ...] = ()
    depends_on: tuple[Dataset, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def headers(self) -> tuple[str, ...]:
        return header_names(self.columns)

    @property
    def has_id(self) -> bool:
        """Whether the primary key is a single UUID column rather than a composite key."""
        return self.key == ("id",)

    @property
    def upstream(self) -> list[str]:
        """Sorted names of all direct and transitive upstream datasets."""
        return sorted(
            {
                name
                for parent in self.depends_on
                for name in (parent.name, *parent.upstream)
            }
        )

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw table: the source columns as strings, plus the lineage columns."""
        columns_ddl = ", ".join(f"{column} STRING" for column in self.columns)
        return f"{columns_ddl}, run_id STRING, loaded_at TIMESTAMP_NTZ"


ORGANIZATIONS = Dataset(
    name="organizations",
    columns=(
        "id",
        "name",
        "address",
        "city",
        "state",
        "zip",
        "lat",
        "lon",
        "phone",
        "revenue",
        "utilization",
        "npi",
    ),
    mandatory=("id", "name"),
    max_rows=100_000,
)

PROVIDERS = Dataset(
    name="providers",
    columns=(
        "id",
        "organization",
        "name",
        "gender",
        "speciality",
        "address",
        "city",
        "state",
        "zip",
        "lat",
        "lon",
        "encounters",
        "procedures",
        "npi",
    ),
    mandatory=("id", "organization", "name"),
    max_rows=100_000,
    allowed={"gender": GENDERS},
    depends_on=(ORGANIZATIONS,),
)

PAYERS = Dataset(
    name="payers",
    columns=(
        "id",
        "name",
        "ownership",
        "address",
        "city",
        "state_headquartered",
        "zip",
        "phone",
        "amount_covered",
        "amount_uncovered",
        "revenue",
        "covered_encounters",
        "uncovered_encounters",
        "covered_medications",
        "uncovered_medications",
        "covered_procedures",
        "uncovered_procedures",
        "covered_immunizations",
        "uncovered_immunizations",
        "unique_customers",
        "qols_avg",
        "member_months",
    ),
    mandatory=("id", "name"),
    max_rows=10_000,
)

PATIENTS = Dataset(
    name="patients",
    columns=(
        "id",
        "birthdate",
        "deathdate",
        "ssn",
        "drivers",
        "passport",
        "prefix",
        "first_name",
        "middle",
        "last_name",
        "suffix",
        "maiden",
        "marital",
        "race",
        "ethnicity",
        "gender",
        "birthplace",
        "address",
        "city",
        "state",
        "county",
        "fips",
        "zip",
        "lat",
        "lon",
        "healthcare_expenses",
        "healthcare_coverage",
        "income",
    ),
    mandatory=("id", "birthdate", "gender", "first_name", "last_name"),
    max_rows=1_000_000,
    allowed={"gender": GENDERS, "marital": MARITAL_STATUSES},
    ordered_pair=("birthdate", "deathdate"),
)

ENCOUNTERS = Dataset(
    name="encounters",
    columns=(
        "id",
        "start_time",
        "stop_time",
        "patient",
        "organization",
        "provider",
        "payer",
        "encounterclass",
        "code",
        "description",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
        "reasoncode",
        "reasondescription",
    ),
    mandatory=(
        "id",
        "start_time",
        "patient",
        "organization",
        "provider",
        "encounterclass",
    ),
    max_rows=5_000_000,
    allowed={"encounterclass": ENCOUNTER_CLASSES},
    ordered_pair=("start_time", "stop_time"),
    depends_on=(PATIENTS, ORGANIZATIONS, PROVIDERS, PAYERS),
    foreign_keys=(
        ForeignKey("patient", "patients"),
        ForeignKey("organization", "organizations"),
        ForeignKey("provider", "providers"),
        ForeignKey("payer", "payers", optional=True),
    ),
)

CONDITIONS = Dataset(
    name="conditions",
    columns=(
        "start_time",
        "stop_time",
        "patient",
        "encounter",
        "code_system",
        "code",
        "description",
    ),
    mandatory=("start_time", "patient", "encounter", "code"),
    min_rows=0,
    max_rows=5_000_000,
    key=("patient", "encounter", "code"),
    ordered_pair=("start_time", "stop_time"),
    depends_on=(PATIENTS, ENCOUNTERS),
    foreign_keys=(
        ForeignKey("patient", "patients"),
        ForeignKey("encounter", "encounters"),
    ),
)

DATASETS = (ORGANIZATIONS, PROVIDERS, PAYERS, PATIENTS, ENCOUNTERS, CONDITIONS)
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
DATASET_NAMES = tuple(DATASETS_BY_NAME)

# Datasets delivered as full weekly snapshots rather than incrementally.
SNAPSHOT_DATASETS = (ORGANIZATIONS, PROVIDERS, PAYERS, PATIENTS)
