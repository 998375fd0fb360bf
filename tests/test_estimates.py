"""Test approximate aggregations against exact results and evaluate predictions on held-out runs."""

from bisect import bisect_left, bisect_right
from math import isfinite, log
from statistics import fmean

import pytest

from gatehouse.plans import (
    assurance,
    assurance_sql,
    monitoring,
    monitoring_sql,
    reporting,
    reporting_sql,
)
from tests.support import (
    RUN_IDS,
    bag,
    collect_as_dict,
    row,
    run_sql,
    uuid,
    write_tables,
)


def assert_patients_within_five_percent(spark, data_dir):
    exact = {
        record[:3]: record[3]
        for record in bag(run_sql(data_dir, reporting_sql.EXACT_DIAGNOSIS_PATIENTS))
    }
    estimated = {
        record[:3]: record[3]
        for record in bag(reporting.approx_diagnosis_patients(spark, data_dir))
    }

    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        (estimated[group] == 0) == (patient_count == 0)
        for group, patient_count in exact.items()
    )


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    assert_patients_within_five_percent(spark, data_dir)


def test_approx_patient_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    id_offsets = {RUN_IDS[0]: 0, RUN_IDS[1]: 25_000}
    rows = [
        row("conditions", 1, run_id, patient=uuid(offset + n))
        for run_id, offset in id_offsets.items()
        for n in range(50_000)
    ]
    rows += [
        row("conditions", code="nobody", patient=None),
        row("conditions", code="empty", patient=""),
    ]

    assert_patients_within_five_percent(spark, write_tables(tmp_path, conditions=rows))


def test_row_count_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    row_counts_by_dataset = dict(
        bag(run_sql(data_dir, monitoring_sql.VALID_FILE_SIZES)).keys()
    )
    bounds = monitoring.approx_row_count_bounds(spark, data_dir).collect()

    assert {record.dataset for record in bounds} == set(row_counts_by_dataset)
    for record in bounds:
        row_counts = row_counts_by_dataset[record.dataset]
        assert (record.files, record.min_rows, record.max_rows) == (
            len(row_counts),
            row_counts[0],
            row_counts[-1],
        )
        assert record.mean_rows == pytest.approx(fmean(row_counts))
        for quantile, value in (
            (0.01, record.p01_rows),
            (0.5, record.p50_rows),
            (0.99, record.p99_rows),
        ):
            assert value in row_counts
            assert bisect_left(row_counts, value) / len(row_counts) <= quantile + 0.005
            assert bisect_right(row_counts, value) / len(row_counts) >= quantile - 0.005


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir"])
def test_claim_model_outperforms_median_markup_baseline_on_held_out_runs(
    spark, request, tables
):
    def mean_absolute_log_error(result, prediction_column):
        pairs = bag(result, "total_claim_cost", prediction_column).elements()
        return fmean(abs(log(predicted / float(actual))) for actual, predicted in pairs)

    data_dir = request.getfixturevalue(tables)
    baseline = run_sql(data_dir, assurance_sql.MEDIAN_MARKUP_CLAIMS)

    assert mean_absolute_log_error(
        assurance.expected_claim_cost(spark, data_dir), "expected_claim"
    ) <= 0.9 * mean_absolute_log_error(baseline, "guess")


def test_scores_every_eligible_claim_in_latest_runs(spark, data_dir):
    scored_claims = assurance.expected_claim_cost(spark, data_dir).toArrow()
    eligible_claims = run_sql(data_dir, assurance_sql.MEDIAN_MARKUP_CLAIMS)

    assert bag(scored_claims.drop_columns("expected_claim")) == bag(
        eligible_claims.drop_columns("guess")
    )
    assert all(
        isfinite(prediction) and prediction > 0
        for prediction in scored_claims["expected_claim"].to_pylist()
    )


def test_predictions_have_no_target_leakage(spark, tmp_path):
    unseen_features = {"encounterclass": "new", "payer": None, "start_time": "soon"}
    rows = [
        *(row("encounters", n, RUN_IDS[0]) for n in range(10, 30)),
        row("encounters", 1, RUN_IDS[1]),
        row(
            "encounters",
            2,
            RUN_IDS[1],
            total_claim_cost="99999",
            payer_coverage="99999",
        ),
        row("encounters", 3, RUN_IDS[1], **unseen_features),
    ]

    scored_df = assurance.expected_claim_cost(
        spark, write_tables(tmp_path, encounters=rows), scored_runs=1
    )

    assert collect_as_dict(
        scored_df, "encounter_id", "expected_claim"
    ) == pytest.approx({uuid(n): 100.0 for n in (1, 2, 3)})


def test_returns_no_predictions_without_training_rows(spark, tmp_path):
    assert assurance.expected_claim_cost(
        spark, write_tables(tmp_path, encounters=[row("encounters")])
    ).isEmpty()
