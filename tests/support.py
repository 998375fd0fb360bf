"""Helpers for building small test inputs and comparing results. All people, clinics and numbers are synthetic."""

import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gatehouse.datasets import DATASETS, DATASETS_BY_NAME, header_names
from gatehouse.sources.tables import SCHEMAS

RUN_IDS = ("2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def uuid(number):
    return f"{number:08x}-0000-4000-8000-00000000abcd"


_VALID_DEFAULTS = {
    "organizations": {"name": "Test Clinic"},
    "providers": {"organization": uuid(1), "name": "Test Provider", "gender": "F"},
    "payers": {"name": "Test Payer", "ownership": "private"},
    "patients": {
        "birthdate": "1980-05-17",
        "gender": "F",
        "marital": "M",
        "first_name": "Test",
        "last_name": "Person",
        "ssn": "000-00-0000",
        "city": "Testville",
    },
    "encounters": {
        "start_time": "2025-01-02T08:00:00Z",
        "stop_time": "2025-01-02T09:00:00Z",
        "patient": uuid(1),
        "organization": uuid(1),
        "provider": uuid(1),
        "payer": uuid(1),
        "encounterclass": "wellness",
        "base_encounter_cost": "50.00",
        "total_claim_cost": "100.00",
        "payer_coverage": "80.00",
    },
    "conditions": {"start_time": "2025-01-02", "patient": uuid(1), "code": "100"},
}


def row(dataset, number=1, run_id=RUN_IDS[0], **overrides):
    """Build a row that passes every validation rule, then apply `overrides`. The load date defaults to the run date."""
    key_column = "encounter" if dataset == "conditions" else "id"
    loaded_at = overrides.pop("loaded_at", None) or datetime.fromisoformat(
        run_id[:10]
    ) + timedelta(hours=7)
    return {
        key_column: uuid(number),
        **_VALID_DEFAULTS[dataset],
        "run_id": run_id,
        "loaded_at": loaded_at,
        **overrides,
    }


def make_valid_run(run_id=RUN_IDS[0], size=3, **overrides):
    """Build one run's rows for all six datasets, keyed by dataset name."""
    rows_by_dataset = {
        dataset.name: [row(dataset.name, n, run_id) for n in range(1, size + 1)]
        for dataset in DATASETS
    }
    return rows_by_dataset | overrides


def make_run_history(*runs):
    """Combine several `make_valid_run` results into one set of tables."""
    return {
        dataset.name: [record for run in runs for record in run[dataset.name]]
        for dataset in DATASETS
    }


def make_csv_lines(dataset, rows, columns=None, quote_all=False):
    """Serialize rows as CSV lines, starting with the header."""

    def format_field(value):
        text = value or ""
        return (
            '"{}"'.format(text.replace('"', '""'))
            if quote_all or set(text) & set(',"\r\n')
            else text
        )

    columns = columns or DATASETS_BY_NAME[dataset].columns
    records = [
        header_names(columns),
        *([row_dict.get(name) for name in columns] for row_dict in rows),
    ]
    return [",".join(map(format_field, record)) for record in records]


def make_csv_run(run_id=RUN_IDS[0], **overrides):
    """Build the CSV lines for all six files of a valid run. Override a dataset with None to omit its file."""
    files = {
        name: make_csv_lines(name, rows)
        for name, rows in make_valid_run(run_id).items()
    } | overrides
    return {(run_id, name): lines for name, lines in files.items() if lines is not None}


def make_landing_tables(files):
    """Build landing tables from CSV lines keyed by (run_id, dataset), with every file arriving on time."""
    schedule = {run_id: datetime(2025, 1, 6, 6) for run_id, _ in files}
    tables = {
        "landing_files": [],
        "landing_lines": [],
        "drop_listing": [],
        "run_schedule": [
            {"run_id": run_id, "scheduled_at": scheduled_at}
            for run_id, scheduled_at in schedule.items()
        ],
    }
    for file_id, ((run_id, dataset), lines) in enumerate(files.items()):
        header, *records = lines or [None]
        tables["landing_files"].append(
            {"file_id": file_id, "run_id": run_id, "dataset": dataset, "header": header}
        )
        tables["drop_listing"].append(
            {
                "run_id": run_id,
                "file_name": f"{dataset}.csv",
                "is_dir": False,
                "modified_at": schedule[run_id],
            }
        )
        for line_no, line in enumerate(records, start=1):
            tables["landing_lines"].append(
                {"file_id": file_id, "line_no": line_no, "line": line}
            )
    return tables


def write_landing_files(root, files, minute=0, suffix=""):
    """Write CSV lines keyed by (run_id, dataset) to a landing directory.

    Each file's modification time is set to `minute` minutes after the start of 2025.
    """
    for (run_id, dataset), lines in files.items():
        path = Path(root, run_id, f"{dataset}{suffix}.csv")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            lines if isinstance(lines, bytes) else "\n".join(lines).encode()
        )
        os.utime(path, (datetime(2025, 1, 1).timestamp() + 60 * minute,) * 2)
    return str(root)


def create_arrow_table(schema, rows):
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from dictionaries. `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return `data_dir` as a string."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def add_part_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def bag(result, *columns):
    """Return a Spark or Arrow result as a multiset of row tuples, rounding doubles to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return Counter(tuple(map(normalize, record)) for record in zip(*column_values))


def collect_as_dict(result, key_column, value_column):
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    records = result.select(key_column, value_column).collect()
    values_by_key = {record[0]: record[1] for record in records}
    assert len(values_by_key) == len(records), f"{key_column} is not unique"
    return values_by_key
