"""The most frequent diagnoses per clinic.

A diagnosis counts once for every clinic that has an appointment with its encounter id, normally just one.
A placeholder id, such as an empty string, can appear in every clinic and on a large share of the
diagnoses, so a direct join would fan out. To avoid this, diagnoses are pre-aggregated by encounter and code
before the join to clinics, and distinct patients are counted only for the top-ranked codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import sums
from gatehouse.models.reports import join_dimension_labels
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize, scratch_scope


def top_by_clinic(
    detail: DataFrame, fact: DataFrame, clinics: DataFrame, top: int = 5
) -> DataFrame:
    """Return the `top` diagnosis codes per known clinic with their rank, count and distinct patient count."""
    diagnosis_keys = ["encounter_id", "condition_code"]
    clinic_code_keys = ["clinic_key", "condition_code"]
    encounter_clinics = fact.select("encounter_id", "clinic_key").dropna().distinct()
    diagnoses = detail.select(*diagnosis_keys, "patient_key").dropna(
        subset=diagnosis_keys
    )
    rank = F.row_number().over(
        Window.partitionBy("clinic_key").orderBy(
            F.desc("diagnosis_count"), "condition_code"
        )
    )

    with scratch_scope(detail.sparkSession) as persist_result:
        counts = diagnoses.groupBy(*diagnosis_keys).agg(
            F.count("*").alias("diagnosis_count")
        )
        counts_with_clinic = materialize(
            join_lookup(counts, encounter_clinics, ["encounter_id"])
        )
        totals = counts_with_clinic.groupBy(*clinic_code_keys).agg(
            *sums(["diagnosis_count"])
        )
        top_codes = materialize(
            totals.withColumn("diagnosis_rank", rank).where(
                F.col("diagnosis_rank") <= top
            )
        )

        top_code_encounters = join_lookup(
            counts_with_clinic.drop("diagnosis_count"), top_codes, clinic_code_keys
        )
        report = persist_result(
            join_lookup(diagnoses.distinct(), top_code_encounters, diagnosis_keys)
            .groupBy(
                "clinic_key", "diagnosis_rank", "condition_code", "diagnosis_count"
            )
            .agg(F.count_distinct("patient_key").alias("distinct_patients"))
        )
    return join_dimension_labels(report, clinics, "clinic_key", "clinic_name")
