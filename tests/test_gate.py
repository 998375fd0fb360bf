"""Tests for the validation gate, using files with one synthetic fault each."""

from dataclasses import replace

import pytest

from gatehouse.datasets import DATASET_NAMES, DATASETS_BY_NAME, PAYERS
from gatehouse.operators.checks import Policy
from gatehouse.operators.feedback import build_check_report
from gatehouse.operators.gate import FILE_CHECKS, judge
from gatehouse.sources.deliveries import DeliveredTables, LandedFiles
from tests.support import (
    bag,
    make_csv_lines,
    make_csv_run,
    create_df,
    make_landing_tables,
    collect_as_dict,
    row,
    uuid,
    write_tables,
)


def file(dataset, *row_overrides, without=(), extra=()):
    """Return the dataset name and its CSV lines, with one record per dict of overrides."""
    columns = [
        name
        for name in (*DATASETS_BY_NAME[dataset].columns, *extra)
        if name not in without
    ]
    rows = [
        row(dataset, number, **overrides)
        for number, overrides in enumerate(row_overrides, start=1)
    ]
    return dataset, make_csv_lines(dataset, rows, columns)


def make_file_with_lines(dataset, *lines):
    return dataset, [*file(dataset, {})[1], *lines]


UNCHANGED = object()

# Each case is (file, failed checks under the strict policy, failed checks under the expectation policy).
CASES = {
    "sound": (
        file("patients", {}, {"marital": None}, {"address": 'a "b",\nc'}),
        [],
        UNCHANGED,
    ),
    "minimal clinic": (file("organizations", {}), [], UNCHANGED),
    "empty birthdate": (
        file("patients", {"birthdate": ""}),
        ["mandatory_fields"],
        UNCHANGED,
    ),
    "marker as name": (
        file("payers", {"name": "None"}),
        ["mandatory_fields"],
        UNCHANGED,
    ),
    "padded marker": (file("payers", {"name": " None"}), [], UNCHANGED),
    "malformed id": (file("patients", {"id": "not-a-uuid"}), ["id_format"], UNCHANGED),
    "missing id": (
        file("patients", {"id": None}),
        ["mandatory_fields", "id_format"],
        ["mandatory_fields"],
    ),
    "two missing ids": (
        file("patients", {"id": None}, {"id": "NA"}),
        ["mandatory_fields", "id_format", "duplicates"],
        ["mandatory_fields"],
    ),
    "unknown gender": (
        file("patients", {"gender": "X"}),
        ["allowed_values"],
        UNCHANGED,
    ),
    "value of another column": (
        file("providers", {"gender": "wellness"}),
        ["allowed_values"],
        UNCHANGED,
    ),
    "blank category": (file("patients", {"marital": " "}), ["allowed_values"], []),
    "repeated id": (file("patients", {}, {"id": uuid(1)}), ["duplicates"], UNCHANGED),
    "id in another case": (
        file("patients", {}, {"id": uuid(1).upper()}),
        [],
        UNCHANGED,
    ),
    "repeated diagnosis": (
        file("conditions", {}, {"encounter": uuid(1)}),
        ["duplicates"],
        UNCHANGED,
    ),
    "second diagnosis": (
        file("conditions", {}, {"encounter": uuid(1), "code": "2"}),
        [],
        UNCHANGED,
    ),
    "mixed time formats": (
        file("encounters", {}, {"stop_time": "1900-01-01"}),
        ["chronology"],
        UNCHANGED,
    ),
    "equal instants": (
        file(
            "encounters",
            {"start_time": "2025-01-01T00:00:00", "stop_time": "2025-01-01"},
        ),
        [],
        ["chronology"],
    ),
    "reversed by its zone": (
        file("encounters", {"stop_time": "2025-01-02T09:00:00+02:00"}),
        ["chronology"],
        [],
    ),
    "no patients": (file("patients"), ["row_count_sanity"], UNCHANGED),
    "no diagnoses": (file("conditions"), [], UNCHANGED),
    "zero bytes": (("conditions", []), ["parseability"], UNCHANGED),
    "broken header": (("payers", ['"Id,NAME']), ["parseability"], UNCHANGED),
    "long record": (
        make_file_with_lines("conditions", "a,b,c,d,e,f,g,"),
        ["parseability"],
        UNCHANGED,
    ),
    "unclosed quote": (
        make_file_with_lines("payers", 'not-a-uuid,"cut off'),
        ["parseability"],
        UNCHANGED,
    ),
    "short record and empty line": (
        make_file_with_lines("payers", f"{uuid(2)},Short", ""),
        [],
        UNCHANGED,
    ),
    "undeclared column": (file("payers", {}, extra=["note"]), ["schema"], UNCHANGED),
    "repeated column": (file("payers", {}, extra=["name"]), ["schema"], UNCHANGED),
    "no optional column": (
        file("patients", {}, without=["marital", "deathdate"]),
        ["schema"],
        UNCHANGED,
    ),
    "no id column": (
        file("payers", {}, {}, without=["id"]),
        ["schema", "mandatory_fields", "id_format"],
        UNCHANGED,
    ),
    "rest of the key repeats": (
        file("conditions", {}, {}, without=["encounter"]),
        ["schema", "mandatory_fields", "id_format", "duplicates"],
        UNCHANGED,
    ),
}


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    """Land each test case as a separate run."""
    files = {(name, dataset): lines for name, ((dataset, lines), _, _) in CASES.items()}
    return LandedFiles.read(
        spark,
        write_tables(tmp_path_factory.mktemp("cases"), **make_landing_tables(files)),
    )


@pytest.fixture(scope="module")
def failures(cases):
    is_landed = "NOT array_contains(failed_checks, 'file_missing')"
    return {
        policy: collect_as_dict(
            judge(cases, policy).where(is_landed), "run_id", "failed_checks"
        )
        for policy in Policy
    }


@pytest.mark.parametrize("case", CASES)
def test_fault_fails_exactly_the_expected_checks(failures, case):
    _, strict, expectation = CASES[case]

    assert failures[Policy.STRICT][case] == strict
    assert failures[Policy.EXPECTATION][case] == (
        strict if expectation is UNCHANGED else expectation
    )


def test_check_report_describes_failures(cases):
    failed_df = build_check_report(cases).where("NOT passed")
    errors = {
        (case, check): message
        for case, check, message in bag(failed_df, "run_id", "check_name", "errors")
    }

    assert (
        errors["empty birthdate", "mandatory_fields"]
        == "BIRTHDATE: 1 record(s) missing or blank"
    )
    assert errors["no id column", "mandatory_fields"] == "lacking column(s): Id"
    assert errors["undeclared column", "schema"] == "undeclared column(s): NOTE"
    assert (
        errors["mixed time formats", "chronology"]
        == "START, STOP: 1 record(s) out of order"
    )
    assert (
        errors["no patients", "row_count_sanity"]
        == "0 record(s), expected 1 to 1000000"
    )


def test_rejection_skips_exactly_the_downstream_datasets(spark, tmp_path):
    files = {
        **make_csv_run("2025-01-06"),
        **make_csv_run("2025-01-13", patients=["broken"]),
        **make_csv_run("2025-01-20", organizations=None, conditions=["broken"]),
    }

    validation_df = judge(
        LandedFiles.read(spark, write_tables(tmp_path, **make_landing_tables(files)))
    )

    assert sorted(
        bag(
            validation_df.where("status <> 'VALID'"),
            "run_id",
            "dataset",
            "status",
            "quarantine_path",
        )
    ) == [
        ("2025-01-13", "conditions", "SKIPPED", None),
        ("2025-01-13", "encounters", "SKIPPED", None),
        ("2025-01-13", "patients", "REJECTED", "quarantine/2025-01-13/patients.csv"),
        (
            "2025-01-20",
            "conditions",
            "REJECTED",
            "quarantine/2025-01-20/conditions.csv",
        ),
        ("2025-01-20", "encounters", "SKIPPED", None),
        ("2025-01-20", "organizations", "REJECTED", None),
        ("2025-01-20", "providers", "SKIPPED", None),
    ]


def test_run_without_landed_files_rejects_all_datasets(spark, sample_dir):
    validation_df = judge(LandedFiles.read(spark, sample_dir, "1999-01-04"))

    assert collect_as_dict(validation_df, "dataset", "failed_checks") == dict.fromkeys(
        DATASET_NAMES, ["file_missing"]
    )


def test_multipart_delivery_is_validated_as_one_dataset(cases):
    parts_df = cases.files.where("run_id IN ('sound', 'unknown gender')")
    combined_run = replace(
        cases, files=parts_df.selectExpr("* EXCEPT (run_id)", "'both' AS run_id")
    )

    result = judge(combined_run).where("dataset = 'patients'").first()

    assert (result.row_count, result.failed_checks) == (
        4,
        ["allowed_values", "duplicates"],
    )


def test_max_rows_is_inclusive(spark):
    row_counts = {"2025-01-06": PAYERS.max_rows, "2025-01-13": PAYERS.max_rows + 1}
    rows = [
        row("payers", number, run_id)
        for run_id, count in row_counts.items()
        for number in range(count)
    ]

    validation_df = judge(
        DeliveredTables({PAYERS: create_df(spark, "payers", rows)})
    ).where("dataset = 'payers'")

    assert collect_as_dict(validation_df, "run_id", "failed_checks") == {
        "2025-01-06": [],
        "2025-01-13": ["row_count_sanity"],
    }


def test_session_config_overrides_max_rows(spark):
    payers = DeliveredTables(
        {PAYERS: create_df(spark, "payers", [row("payers", 1), row("payers", 2)])}
    )
    spark.conf.set("spark.gatehouse.maxRows.payers", "1")
    try:
        result = judge(payers).where("dataset = 'payers'").first()
    finally:
        spark.conf.unset("spark.gatehouse.maxRows.payers")

    assert result.failed_checks == ["row_count_sanity"]


def test_edge_case_tables_cover_every_status_and_check(spark, awkward_dir):
    for source_cls, checks in (
        (LandedFiles, {*FILE_CHECKS, "file_missing"}),
        (DeliveredTables, set(FILE_CHECKS[2:])),
    ):
        results = judge(source_cls.read(spark, awkward_dir)).collect()

        assert {
            result.status for result in results if result.dataset == "conditions"
        } == {"VALID", "REJECTED", "SKIPPED"}
        assert {check for result in results for check in result.failed_checks} == checks
