"""Test each deterministic job against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gatehouse.cli import JOBS
from gatehouse.plans import landing, landing_sql
from tests.support import bag, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# Sort column for each job whose output is in descending order.
SORT_COLUMNS = {
    "appointments_by_clinic": "appointments",
    "provider_appointments_for_run": "appointments",
    "payer_mix": "appointments",
    "rpt_top_diagnoses": "diagnosis_count",
    "rejected_or_skipped_datasets": "recorded_at",
}


@pytest.fixture(scope="module")
def started(spark, request):
    """Yield futures for the selected jobs. They run concurrently because one small job leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "started" in test.fixturenames
    ]
    job_args = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {args: pool.submit(run_job, *args) for args in job_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(started, data_dir, name):
    result = started[name, data_dir].result()
    expected = run_sql(data_dir, SQL_STATEMENTS[name])

    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert bag(result) == bag(expected)
    if name in SORT_COLUMNS:
        values = result[SORT_COLUMNS[name]].to_pylist()
        assert values == sorted(values, reverse=True)


def test_check_report_matches_sql_ignoring_error_messages(spark, data_dir):
    report = landing.landing_check_report(spark, data_dir).toArrow()

    assert bag(report.drop_columns("errors")) == bag(
        run_sql(data_dir, landing_sql.LANDING_CHECK_OUTCOMES)
    )
    assert all(
        errors is None if passed else errors
        for passed, errors in bag(report, "passed", "errors")
    )


def test_loaded_encounters_match_sql_ignoring_loaded_at(spark, data_dir):
    encounters = landing.load_raw_encounters(spark, data_dir).toArrow()

    assert bag(encounters.drop_columns("loaded_at")) == bag(
        run_sql(data_dir, landing_sql.LOADED_ENCOUNTER_TEXT)
    )
    assert encounters.num_rows > 0
    assert encounters["loaded_at"].null_count == 0


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(JOBS) - set(SQL_STATEMENTS) == {
        "landing_check_report",
        "load_raw_encounters",
        "approx_diagnosis_patients",
        "approx_row_count_bounds",
        "expected_claim_cost",
        "inject_fault",
        "inject_missing_required",
        "inject_malformed_ids",
        "inject_duplicate_rows",
        "inject_bad_chronology",
        "make_dirty_delivery",
        "rehearse_dirty_deliveries",
        "audit_stored_warehouse",
        "land_drop_folder",
        "stream_drop_folder",
    }
