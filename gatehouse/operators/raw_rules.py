"""Business rules applied to raw string data, to validate a run before any warehouse exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import ENCOUNTER_CLASSES
from gatehouse.functions.columns import matching_names
from gatehouse.functions.numbers import exceeds_exactly, is_negative, nearest_double
from gatehouse.functions.text import missing_as_null
from gatehouse.operators.links import (
    compute_key_stats,
    select_child_keys,
    select_parent_keys,
)

_AMOUNT_COLUMNS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")
_FAILURE_CONDITIONS = {
    "no_orphan_keys": "orphan_rows > 0",
    "no_duplicate_natural_keys": "duplicate_patient_rows > 0",
    "metric_validity": "negative_values + over_covered > 0",
    "categorical_conformance": "bad_classes > 0",
}


def validate_raw_runs(encounters_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Validate each run in isolation, without rounding. Return five violation counts, failed_rules and passed."""
    run_key = ["run_id"]
    key_dfs = [
        select_parent_keys(patients_df, "patient", "id", run_key),
        select_child_keys(encounters_df, "patient", "patient", run_key),
    ]
    key_stats_df = compute_key_stats(key_dfs, run_key, missing_is_null=True).selectExpr(
        "run_id",
        "IF(parent_rows = 0, 0, orphan_rows + child_nulls) AS orphan_rows",
        "repeated_rows AS duplicate_patient_rows",
    )
    return (
        key_stats_df.join(_count_value_violations(encounters_df), run_key, "left")
        .fillna(0)
        .withColumn(
            "failed_rules",
            matching_names(
                {
                    rule: F.expr(condition)
                    for rule, condition in _FAILURE_CONDITIONS.items()
                }
            ),
        )
        .withColumn("passed", F.array_size("failed_rules") == 0)
    )


def _count_value_violations(encounters_df: DataFrame) -> DataFrame:
    """Count negative amounts, over-covered encounters and distinct invalid encounter classes per run.

    Amounts are compared as doubles; the few that tie at double precision are grouped and compared exactly.
    """
    coverage = F.col("payer_coverage")
    claim = F.col("total_claim_cost")
    encounter_class = F.col("encounterclass")
    needs_exact_comparison = (F.col("covered") == F.col("claimed")) & (
        coverage != claim
    )
    grouped_df = (
        encounters_df.withColumns(
            {"covered": nearest_double(coverage), "claimed": nearest_double(claim)}
        )
        .groupBy(
            "run_id",
            F.when(
                ~encounter_class.isin(*ENCOUNTER_CLASSES),
                missing_as_null(encounter_class),
            ).alias("bad_class"),
            F.when(needs_exact_comparison, coverage).alias("close_coverage"),
            F.when(needs_exact_comparison, claim).alias("close_claim"),
        )
        .agg(
            F.count("*").alias("visits"),
            sum(F.count_if(is_negative(F.col(name))) for name in _AMOUNT_COLUMNS).alias(
                "negatives"
            ),
            F.count_if(F.col("covered") > F.col("claimed")).alias("clearly_over"),
        )
    )
    exceeds_claim_exactly = F.isnotnull("close_claim") & exceeds_exactly(
        F.col("close_coverage"), F.col("close_claim")
    )
    return grouped_df.groupBy("run_id").agg(
        F.sum("negatives").alias("negative_values"),
        F.sum(
            F.when(exceeds_claim_exactly, F.col("visits")).otherwise(
                F.col("clearly_over")
            )
        ).alias("over_covered"),
        F.count_distinct("bad_class").alias("bad_classes"),
    )
