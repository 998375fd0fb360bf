"""Tests for sampling and fault injection: exact sample sizes, determinism, and detection by validation."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from gatehouse.datasets import DATASETS_BY_NAME
from gatehouse.operators.gate import judge
from gatehouse.plans import batches
from gatehouse.scaling.sampling import mark_sample_by_count, mark_sample_by_fraction
from gatehouse.sources.deliveries import DeliveredTables
from tests.support import (
    RUN_IDS,
    bag,
    make_run_history,
    collect_as_dict,
    run_sql,
    make_valid_run,
    write_tables,
)

RUN_SIZES = {"one": 1, "two": 2, "nine": 9, "ten": 10, "large": 30_000}


@pytest.fixture
def runs(spark):
    """Build one run per `RUN_SIZES` entry. Most rows are duplicates, and some differ only in which column is null."""
    stack_args = ", ".join(f"'{run_id}', {size}" for run_id, size in RUN_SIZES.items())
    return spark.sql(
        f"""SELECT run_id, CASE WHEN n % 4 = 1 THEN n END AS a, CASE WHEN n % 100 = 2 THEN n - 1 END AS b
        FROM stack({len(RUN_SIZES)}, {stack_args}) AS (run_id, size) LATERAL VIEW explode(sequence(1, size)) AS n"""
    )


def source(data_dir, table, columns):
    return bag(run_sql(data_dir, f"SELECT {columns} FROM {table}"))


def expected_counts_per_run(data_dir, table, count_fn):
    return Counter(
        {
            run_key: count_fn(size)
            for run_key, size in source(data_dir, table, "run_id").items()
        }
    )


def test_sample_by_count_selects_and_numbers_rows_per_run(runs):
    marked_df = mark_sample_by_count(runs, 3, seed=1)

    assert bag(marked_df.drop("pick")) == bag(runs)
    assert bag(marked_df.dropna(subset="pick"), "run_id", "pick") == Counter(
        (run_id, index)
        for run_id, size in RUN_SIZES.items()
        for index in range(min(size, 3))
    )


def test_sample_by_fraction_is_exact_and_unbiased_by_duplicates(runs):
    marked_df = mark_sample_by_fraction(runs, 5, seed=1)
    sampled_df = marked_df.where("picked")

    assert bag(marked_df.drop("picked")) == bag(runs)
    assert bag(sampled_df, "run_id") == {
        (run_id,): max(size // 5, 1) for run_id, size in RUN_SIZES.items()
    }
    assert sampled_df.where("a IS NOT NULL").count() == pytest.approx(
        RUN_SIZES["large"] / 4 / 5, rel=0.1
    )


def test_sample_depends_on_seed_but_not_partitioning(runs):
    baseline = bag(mark_sample_by_fraction(runs, 5, seed=1))

    assert (
        bag(
            mark_sample_by_fraction(
                runs.repartition(7).sortWithinPartitions("b"), 5, seed=1
            )
        )
        == baseline
    )
    assert bag(mark_sample_by_fraction(runs, 5, seed=2)) != baseline


def test_inject_missing_required_nulls_one_fifth_of_birthdates(spark, data_dir):
    dirty_df = batches.inject_missing_required(spark, data_dir)

    assert bag(dirty_df, "run_id", "id", "original_birthdate") == source(
        data_dir, "patients", "run_id, id, birthdate"
    )
    assert bag(dirty_df.where("injected"), "run_id") == expected_counts_per_run(
        data_dir, "patients", lambda n: max(n // 5, 1)
    )
    assert dirty_df.where(
        "birthdate IS DISTINCT FROM IF(injected, NULL, original_birthdate)"
    ).isEmpty()


def test_inject_malformed_ids_corrupts_three_ids_per_run(spark, data_dir):
    dirty_df = batches.inject_malformed_ids(spark, data_dir)
    expected_counts = expected_counts_per_run(
        data_dir, "organizations", lambda n: min(n, 3)
    )

    assert bag(dirty_df, "run_id", "original_id", "name") == source(
        data_dir, "organizations", "run_id, id, name"
    )
    assert bag(dirty_df.where("injected"), "run_id", "id") == Counter(
        (run_id, f"not-a-uuid-{index}")
        for (run_id,), count in expected_counts.items()
        for index in range(count)
    )
    assert dirty_df.where("NOT injected AND id IS DISTINCT FROM original_id").isEmpty()


def test_inject_duplicate_rows_adds_three_duplicates_per_run(spark, data_dir):
    dirty_df = batches.inject_duplicate_rows(spark, data_dir)
    source_rows = source(data_dir, "encounters", "run_id, id, patient, start_time")

    assert bag(dirty_df.where("NOT injected").drop("injected")) == source_rows
    assert bag(dirty_df.where("injected").drop("injected")) <= source_rows
    assert bag(dirty_df.where("injected"), "run_id") == expected_counts_per_run(
        data_dir, "encounters", lambda n: min(n, 3)
    )


def test_inject_bad_chronology_backdates_three_stop_times_per_run(spark, data_dir):
    dirty_df = batches.inject_bad_chronology(spark, data_dir)
    source_rows = source(
        data_dir, "conditions", "run_id, encounter, code, start_time, stop_time"
    )

    assert bag(dirty_df.drop("stop_time", "injected")) == source_rows
    assert bag(dirty_df.where("injected"), "run_id") == expected_counts_per_run(
        data_dir, "conditions", lambda n: min(n, 3)
    )
    assert dirty_df.where(
        "stop_time IS DISTINCT FROM IF(injected, '1900-01-01', original_stop_time)"
    ).isEmpty()


def test_each_injected_fault_fails_only_its_matching_check(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "sound", **make_run_history(make_valid_run(RUN_IDS[0], size=6))
    )
    scenarios = {
        "providers": ("missing_required", ["mandatory_fields"]),
        "organizations": ("malformed_ids", ["id_format"]),
        "conditions": ("duplicate_rows", ["duplicates"]),
        "patients": ("bad_chronology", ["chronology"]),
        "encounters": ("missing_required", ["mandatory_fields"]),
        "payers": ("bad_chronology", []),
    }
    for dataset, (fault, _) in scenarios.items():
        batches.inject_fault(
            spark,
            data_dir,
            dataset=dataset,
            fault=fault,
            out_dir=str(tmp_path / "dirty"),
        )

    validation_df = judge(
        DeliveredTables.read(
            spark, str(tmp_path / "dirty"), map(DATASETS_BY_NAME.get, scenarios)
        )
    )

    assert collect_as_dict(validation_df, "dataset", "failed_checks") == {
        dataset: checks for dataset, (_, checks) in scenarios.items()
    }


def test_fault_injection_cannot_overwrite_source(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_valid_run())
    original_bytes = (tmp_path / "organizations.parquet").read_bytes()

    with pytest.raises(AnalysisException, match="already exists"):
        batches.inject_malformed_ids(spark, data_dir, out_dir=data_dir)

    assert (tmp_path / "organizations.parquet").read_bytes() == original_bytes
