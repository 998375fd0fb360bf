"""Seeded input tables covering edge cases. All values are synthetic and deliberately corrupted for testing."""

from datetime import date, datetime, timedelta
from random import Random

from gatehouse.datasets import DATASET_NAMES, DATASETS
from gatehouse.sources.audit_trail import STAGES
from tests.support import make_csv_lines, make_landing_tables, row, uuid

NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "\t",
    "\u00a0\u2003",
    "NA",
    "None",
    "#N/A N/A",
    " NA ",
]
TEXTS = [
    *NULL_LIKE_VALUES,
    "Ward 1",
    " Ward 1  ",
    "ward 1",
    "Hôpital",
    'the "old", wing',
    "two\nlines",
    "\U0001f3e5",
    "\uffee",
]
IDS = [
    *NULL_LIKE_VALUES,
    uuid(1),
    uuid(1),
    uuid(2),
    uuid(2).upper(),
    uuid(99),
    f" {uuid(3)}",
    f"{uuid(3)}\n",
    "not-an-id",
]
TIMES = [
    *NULL_LIKE_VALUES,
    "2025",
    "2025-02-30",
    "0000-01-01",
    "2025-01-02T24:00:00",
    "2025-01-02T08:00:00+18:01",
    "2025-1-2",
    "2025-01-02",
    "01/02/2025",
    "12/29/2024",
    "2025-01-02T00:00:00",
    " 2025-01-02 08:30:00.123456 ",
    "2008-02-29",
    "2025-01-02T08:30:00+02:00",
    "2025-01-02T07:00:00-03:30",
    "2025-01-02 12:00:00Z",
    "2025-03-09T02:30:00Z",
    "2007-01-02",
    "2007-01-03",
    "1960-01-02",
    "2024-11-03T01:30:00",
]
NUMBERS = [
    *NULL_LIKE_VALUES,
    "$5",
    "1,50",
    "NaN",
    "Infinity",
    "5d",
    ".",
    "1e",
    "0",
    "-0.004",
    "-0.005",
    "12.5",
    " 7 ",
    "+.5",
    "3.",
    "1e2",
    "1.005",
    "-20",
    "9999999999999999.994",
    "9999999999999999.995",
    "1e17",
]
CATEGORIES = [
    *NULL_LIKE_VALUES,
    "M",
    "F",
    "f",
    " M",
    "S",
    "snf",
    "Wellness",
    " home ",
    "other",
]

_VALUE_POOLS = {
    **dict.fromkeys(
        ["id", "patient", "organization", "provider", "payer", "encounter"], IDS
    ),
    **dict.fromkeys(["start_time", "stop_time", "birthdate", "deathdate"], TIMES),
    **dict.fromkeys(["gender", "marital", "encounterclass"], CATEGORIES),
    **dict.fromkeys(
        """lat lon revenue utilization encounters procedures amount_covered amount_uncovered covered_encounters
        unique_customers healthcare_expenses healthcare_coverage base_encounter_cost total_claim_cost
        payer_coverage""".split(),
        NUMBERS,
    ),
}
_RUN_IDS = [
    (date(2025, 1, 6) + timedelta(weeks=week)).isoformat() for week in range(24)
]
_STATUSES = [
    "ON_TIME",
    "SLA_MISSED",
    "VALID",
    "REJECTED",
    "SKIPPED",
    "SUCCESS",
    "FAILED",
    "valid",
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    tables = {
        dataset.name: _generate_delivered_rows(rng, dataset) for dataset in DATASETS
    }
    tables |= make_landing_tables(_generate_csv_files(rng))
    tables["landing_lines"].append({"file_id": -1, "line_no": 1, "line": "in,no,file"})
    return tables | {
        "dataset_manifest": _build_manifest(),
        "drop_listing": _generate_listing(rng),
        "run_audit": _generate_audit_rows(rng),
    }


def _generate_file_rows(rng, dataset, run_id, fault_rate):
    """Generate one file's rows, injecting edge cases into validated columns with probability `fault_rate`.

    Other columns use a high fixed rate, so that valid files contain edge cases too.
    """
    validated_columns = {*dataset.mandatory, *dataset.allowed, *dataset.ordered_pair}
    rows = [
        row(dataset.name, number, run_id)
        for number in rng.sample(range(1, 9), rng.randint(1, 6))
    ]
    for record in rows:
        for column in dataset.columns:
            if column not in dataset.key and _VALUE_POOLS.get(column) is IDS:
                record[column] = uuid(rng.randint(1, 9))
            if rng.random() < (fault_rate if column in validated_columns else 0.3):
                record[column] = rng.choice(_VALUE_POOLS.get(column, TEXTS))
    return rows


def _fault_rate(run_id):
    return (0, 0.01, 0.04, 0.5)[_RUN_IDS.index(run_id) % 4]


def _generate_delivered_rows(rng, dataset):
    rows = []
    for run_id in rng.sample(_RUN_IDS, len(_RUN_IDS) - 2):
        rows += _generate_file_rows(rng, dataset, run_id, _fault_rate(run_id))
    # Simulate reloads: exact duplicates, plus rows from two old runs that tie on the latest load time.
    dirty_rows = [record for record in rows if _fault_rate(record["run_id"]) == 0.5]
    reloaded_rows = [
        record
        | {"loaded_at": datetime(2026, 1, 1), "run_id": rng.choice(_RUN_IDS[3:8:4])}
        for record in dirty_rows
    ]
    rows += rng.sample(dirty_rows, 4) + rng.sample(reloaded_rows, 8)
    rng.shuffle(rows)
    return rows


def _generate_csv_files(rng):
    files = {("2025-12-29", "unknown_dataset"): ["A,B", "1,2"]}
    for run_id in _RUN_IDS:
        for dataset in DATASETS:
            columns = rng.sample(dataset.columns, len(dataset.columns))
            fault_type = (
                rng.randrange(12) if rng.random() < 6 * _fault_rate(run_id) else None
            )
            if fault_type in (0, 1):
                columns.remove(
                    rng.choice(dataset.key if fault_type else dataset.mandatory)
                )
            elif fault_type in (2, 3):
                columns.append(rng.choice([columns[0], "extra", ""]))
            rows = _generate_file_rows(rng, dataset, run_id, _fault_rate(run_id))
            header, *records = make_csv_lines(
                dataset.name, rows, columns, quote_all=rng.random() < 0.2
            )
            lines = [header, *records, ""]
            faulty_variants = {
                4: [
                    *lines,
                    rng.choice(['"never closed', 'a,"closed"early', f"{records[0]},"]),
                ],
                5: [*lines, 'short,5" record'],
                6: [rng.choice([None, "", f'"{header}']), *records],
                7: [header],
            }
            if fault_type != 8:
                files[run_id, dataset.name] = faulty_variants.get(fault_type, lines)
    return files


def _build_manifest():
    """Build a manifest whose dependency graph is deeper than the declared one.

    It includes a cycle, a self-loop, overlapping file patterns and unknown dependencies.
    """
    entries = [
        ("organizations", "organizations_*.csv", []),
        ("providers", "providers_?.csv", ["organizations", "organizations", None]),
        ("payers", "pa*", ["payers", "nowhere"]),
        ("patients", "patients_[1].csv", ["conditions"]),
        ("encounters", "encounters_*.csv", ["patients", "providers", "payers"]),
        ("conditions", "conditions_*.csv", ["encounters"]),
        ("it's $odd", "*%*", ["patients"]),
    ]
    return [
        dict(zip(("dataset", "file_pattern", "depends_on"), entry)) for entry in entries
    ]


def _generate_listing(rng):
    suffixes = [
        "_1.csv",
        "_1.csv",
        "_%.csv",
        "_22.csv",
        "_[1].csv",
        "_1.CSV",
        "_1.csv.tmp",
        "_1xcsv",
        "_\n.csv",
    ]
    delays = [
        timedelta(days=-7),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=1),
        timedelta(days=62),
    ]
    return [
        {
            "run_id": rng.choice([*_RUN_IDS[1:], "unscheduled"]),
            "file_name": rng.choice(DATASET_NAMES) + rng.choice(suffixes),
            "is_dir": rng.random() < 0.1,
            "size_bytes": rng.choice([None, 0, 10, 20, 30, 40, 50, 60]),
            "modified_at": datetime(2025, 1, 6, 7) + rng.choice(delays),
        }
        for _ in range(1500)
    ]


def _generate_audit_rows(rng):
    def make_audit_row(stages, statuses):
        return {
            "run_id": rng.choice([*_RUN_IDS, "", "a/b=c"]),
            "dataset": rng.choice(
                [*DATASET_NAMES, None, "nowhere", "run", "it's $odd"]
            ),
            "stage": rng.choice(stages),
            "status": rng.choice(statuses),
            "row_count": rng.choice([None, 0, -1, 7, 10**12]),
            "failed_checks": rng.choice(
                [None, [], [None], [""], ["schema", None, "duplicates", "schema"]]
            ),
            "quarantine_path": rng.choice(TEXTS),
            "notified_slack": rng.choice([None, True, False]),
            "recorded_at": datetime(2025, 3, 9, 2, 30)
            + timedelta(rng.randrange(3), 0, rng.randrange(2)),
        }

    rows = [make_audit_row([*STAGES, "sensing"], _STATUSES) for _ in range(500)]
    rows += [
        make_audit_row(
            ["PRE_VALIDATION"], ["VALID", "REJECTED", "SKIPPED", "SKIPPED", "SKIPPED"]
        )
        for _ in range(400)
    ]
    return rows + rows[::20]
