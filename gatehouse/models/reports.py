"""The five standard reports over the star schema.

The fact table is always aggregated by dimension key before it is joined to the dimension. That leaves
a few rows per join key, so a high-volume clinic or payer cannot skew the join and no broadcast is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import alias_columns, sums
from gatehouse.functions.numbers import coverage_ratio, exact_mean, exact_sum
from gatehouse.functions.times import month_start, week_start
from gatehouse.models.marts import (
    CONDITIONS_DETAIL,
    DIM_CLINICS,
    DIM_PAYERS,
    DIM_PROVIDERS,
    FCT_APPOINTMENTS,
    StarSchema,
)

# Grouping columns that `appointment_totals` uses for each report on the fact table.
_GRAINS = {
    "clinic": ("clinic_key", "appointment_week"),
    "provider": ("provider_key",),
    "payer": ("payer_key",),
    "month": ("appointment_month", "encounter_class"),
}
_GRAIN_BY_COLUMN = {
    column: grain for grain, columns in _GRAINS.items() for column in columns
}

# Key and label columns that identify each entity in the reports.
_CLINIC_COLUMNS = ("clinic_key", "clinic_name")
_PROVIDER_COLUMNS = ("provider_key", "provider_name", "speciality")
_PAYER_COLUMNS = ("payer_key", "payer_name", "ownership")
_DIAGNOSIS_COLUMNS = ("condition_code", "condition_description")


def join_dimension_labels(
    totals: DataFrame, dimension: DataFrame, join_key: str, *labels: str
) -> DataFrame:
    """Inner-join totals to a dimension, dropping unmatched keys and placing the key and label columns first."""
    value_columns = [name for name in totals.columns if name != join_key]
    return totals.join(dimension.select(join_key, *labels), join_key).select(
        join_key, *labels, *value_columns
    )


def clinic_activity(fact: DataFrame, clinics: DataFrame) -> DataFrame:
    """Return the appointment count and total claim cost per known clinic and week."""
    weekly_totals = fact.groupBy(
        "clinic_key", week_start(F.col("start_ts")).alias("appointment_week")
    ).agg(
        F.count("*").alias("appointment_count"),
        exact_sum("total_claim_cost").alias("total_claim_cost"),
    )
    return join_dimension_labels(weekly_totals, clinics, *_CLINIC_COLUMNS)


def provider_workload(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the appointment count, average claim cost and first and last appointment per known provider."""
    workload = fact.groupBy("provider_key").agg(
        F.count("*").alias("appointment_count"),
        exact_mean("total_claim_cost").alias("avg_claim_cost"),
        F.min("start_ts").alias("first_appointment"),
        F.max("start_ts").alias("last_appointment"),
    )
    return join_dimension_labels(workload, providers, *_PROVIDER_COLUMNS)


def payer_coverage(fact: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the total claim cost, total coverage and coverage ratio per known payer."""
    total_cost = exact_sum("total_claim_cost")
    total_coverage = exact_sum("payer_coverage")
    totals = fact.groupBy("payer_key").agg(
        F.count("*").alias("appointment_count"),
        total_cost.alias("total_claim_cost"),
        total_coverage.alias("total_payer_coverage"),
        coverage_ratio(total_coverage, total_cost).alias("coverage_ratio"),
    )
    return join_dimension_labels(totals, payers, *_PAYER_COLUMNS)


def monthly_trends(fact: DataFrame) -> DataFrame:
    """Return the appointment count and claim cost per month and encounter class, across all clinics."""
    return fact.groupBy(
        month_start(F.col("start_ts")).alias("appointment_month"), "encounter_class"
    ).agg(
        F.count("*").alias("appointment_count"),
        exact_sum("total_claim_cost").alias("total_claim_cost"),
        exact_mean("total_claim_cost").alias("avg_claim_cost"),
    )


def top_diagnoses(conditions_detail: DataFrame) -> DataFrame:
    """Count occurrences and distinct patients per diagnosis, most frequent first."""
    counts = conditions_detail.groupBy(*_DIAGNOSIS_COLUMNS).agg(
        F.count("*").alias("diagnosis_count"),
        F.count_distinct("patient_key").alias("distinct_patients"),
    )
    return counts.orderBy(F.desc("diagnosis_count"), *_DIAGNOSIS_COLUMNS)


def standard_reports(star_schema: StarSchema) -> dict[str, DataFrame]:
    """Return all five reports, keyed by their view and table name."""
    fact = star_schema[FCT_APPOINTMENTS]
    return {
        "rpt_clinic_activity": clinic_activity(fact, star_schema[DIM_CLINICS]),
        "rpt_provider_workload": provider_workload(fact, star_schema[DIM_PROVIDERS]),
        "rpt_payer_coverage": payer_coverage(fact, star_schema[DIM_PAYERS]),
        "rpt_monthly_trends": monthly_trends(fact),
        "rpt_top_diagnoses": top_diagnoses(star_schema[CONDITIONS_DETAIL]),
    }


def appointment_totals(fact: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates for the four fact table reports in a single pass."""
    start_ts = F.col("start_ts")
    grain = F.col("grain")
    return (
        fact.withColumns(
            {
                "appointment_week": week_start(start_ts),
                "appointment_month": month_start(start_ts),
            }
        )
        .withColumn("grain", F.explode(F.lit(list(_GRAINS))))
        .groupBy(
            grain,
            *alias_columns(
                {
                    column: F.when(grain == name, F.col(column))
                    for column, name in _GRAIN_BY_COLUMN.items()
                }
            ),
        )
        .agg(
            F.count("*").alias("appointment_count"),
            F.count("total_claim_cost").alias("claims"),
            exact_sum("total_claim_cost").alias("total_claim_cost"),
            exact_sum("payer_coverage").alias("total_payer_coverage"),
            F.min(start_ts).alias("first_appointment"),
            F.max(start_ts).alias("last_appointment"),
        )
    )


def merge_appointment_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("grain", *_GRAIN_BY_COLUMN).agg(
        *sums(
            ["appointment_count", "claims", "total_claim_cost", "total_payer_coverage"]
        ),
        F.min("first_appointment").alias("first_appointment"),
        F.max("last_appointment").alias("last_appointment"),
    )


def diagnosis_totals(conditions_detail: DataFrame) -> DataFrame:
    """Count rows by diagnosis and patient, the coarsest grain that allows an exact distinct patient count."""
    return conditions_detail.groupBy(*_DIAGNOSIS_COLUMNS, "patient_key").agg(
        F.count("*").alias("diagnosis_count")
    )


def merge_diagnosis_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_DIAGNOSIS_COLUMNS, "patient_key").agg(
        *sums(["diagnosis_count"])
    )


def reports_from_totals(
    appointments: DataFrame, diagnoses: DataFrame, dimensions: StarSchema
) -> dict[str, DataFrame]:
    """Build the `standard_reports` from merged totals, without reading the fact or detail tables."""

    def select_grain(grain: str, *measures: Column | str) -> DataFrame:
        return appointments.where(F.col("grain") == grain).select(
            *_GRAINS[grain], "appointment_count", *measures
        )

    total_cost = F.col("total_claim_cost")
    total_coverage = F.col("total_payer_coverage")
    avg_cost = F.try_divide(total_cost.cast("double"), "claims").alias("avg_claim_cost")
    provider_totals = select_grain(
        "provider", avg_cost, "first_appointment", "last_appointment"
    )
    payer_totals = select_grain(
        "payer",
        total_cost,
        total_coverage,
        coverage_ratio(total_coverage, total_cost).alias("coverage_ratio"),
    )
    diagnosis_counts = diagnoses.groupBy(*_DIAGNOSIS_COLUMNS).agg(
        *sums(["diagnosis_count"]), F.count("patient_key").alias("distinct_patients")
    )
    return {
        "rpt_clinic_activity": join_dimension_labels(
            select_grain("clinic", total_cost),
            dimensions[DIM_CLINICS],
            *_CLINIC_COLUMNS,
        ),
        "rpt_provider_workload": join_dimension_labels(
            provider_totals, dimensions[DIM_PROVIDERS], *_PROVIDER_COLUMNS
        ),
        "rpt_payer_coverage": join_dimension_labels(
            payer_totals, dimensions[DIM_PAYERS], *_PAYER_COLUMNS
        ),
        "rpt_monthly_trends": select_grain("month", total_cost, avg_cost),
        "rpt_top_diagnoses": diagnosis_counts.orderBy(
            F.desc("diagnosis_count"), *_DIAGNOSIS_COLUMNS
        ),
    }
