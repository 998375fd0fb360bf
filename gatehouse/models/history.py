"""Patient version history (SCD Type 2). The patient dimension keeps only the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.models.staging import STG_PATIENTS
from gatehouse.scaling.latest import get_latest_rows

TRACKED_COLUMNS = (
    "birthdate",
    "deathdate",
    "marital_status",
    "race",
    "ethnicity",
    "gender",
    "city",
    "state",
    "county",
    "fips",
    "zip",
)


def patient_history(raw: DataFrame) -> DataFrame:
    """Return one row per patient version, valid from `valid_from_run` (inclusive) to `valid_to_run` (exclusive).

    A version starts at a patient's first run and whenever a value in `TRACKED_COLUMNS` differs from their
    previous run. Absence from a snapshot does not close a version. Rows are first deduplicated to the latest
    per patient and run, so a window partition holds one row per run however often an id is duplicated.
    """
    keyed = raw.where("id IS NOT NULL").withColumn(
        "patient_in_run", F.struct("id", "run_id")
    )
    latest = get_latest_rows(
        keyed, "patient_in_run", ["id", *STG_PATIENTS.deciding_columns(TRACKED_COLUMNS)]
    )
    patient_window = Window.partitionBy("patient_id").orderBy("run_id")
    attributes = F.struct(*TRACKED_COLUMNS)
    next_run = F.lead("run_id").over(patient_window)
    return (
        STG_PATIENTS.typed(latest, ["patient_id", *TRACKED_COLUMNS])
        .withColumn(
            "is_new", ~attributes.eqNullSafe(F.lag(attributes).over(patient_window))
        )
        .where("is_new")
        .select(
            F.col("patient_id").alias("patient_key"),
            F.row_number().over(patient_window).alias("version_no"),
            F.col("run_id").alias("valid_from_run"),
            next_run.alias("valid_to_run"),
            next_run.isNull().alias("is_current"),
            *TRACKED_COLUMNS,
        )
    )
