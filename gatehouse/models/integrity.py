"""Primary and foreign key tests on the star schema, and queries for the failing rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import typed_literal, sums, switch
from gatehouse.functions.numbers import exact_sum
from gatehouse.models.marts import (
    CONDITIONS_DETAIL,
    DIM_PATIENTS,
    DIMENSION_KEYS,
    FCT_APPOINTMENTS,
    Mart,
    StarSchema,
)
from gatehouse.models.staging import STG_ENCOUNTERS
from gatehouse.operators.links import (
    compute_key_stats,
    select_child_keys,
    select_parent_keys,
)
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import union_all


class _KeyTest(NamedTuple):
    """A test definition, with the link and `compute_key_stats` metric that supply its failure count."""

    model: str
    column_name: str
    test: str
    link: str
    counted: str


_FACT = FCT_APPOINTMENTS.name
_DETAIL = CONDITIONS_DETAIL.name
_PRIMARY_KEYS = {FCT_APPOINTMENTS: "encounter_id", **DIMENSION_KEYS}
_TESTS = (
    *(
        _KeyTest(mart.name, key, "unique", key, "repeated_keys")
        for mart, key in _PRIMARY_KEYS.items()
    ),
    *(
        _KeyTest(mart.name, key, "not_null", key, "parent_nulls")
        for mart, key in _PRIMARY_KEYS.items()
    ),
    _KeyTest(_FACT, "patient_key", "not_null", "patient_key", "child_nulls"),
    _KeyTest(_DETAIL, "encounter_id", "not_null", "encounter_id", "child_nulls"),
    _KeyTest(_DETAIL, "patient_key", "not_null", "detail_patient", "child_nulls"),
    *(
        _KeyTest(_FACT, key, "relationships", key, "orphan_rows")
        for key in DIMENSION_KEYS.values()
    ),
    _KeyTest(_DETAIL, "encounter_id", "relationships", "encounter_id", "orphan_rows"),
)


def run_key_tests(star: StarSchema) -> DataFrame:
    """Run the unique, not_null and relationships tests with one shuffle of the keys and return failure counts."""
    fact = star[FCT_APPOINTMENTS]
    detail = star[CONDITIONS_DETAIL]
    key_dfs = [
        *(
            select_parent_keys(star[mart], key, key)
            for mart, key in _PRIMARY_KEYS.items()
        ),
        *(select_child_keys(fact, key, key) for key in DIMENSION_KEYS.values()),
        select_child_keys(detail, "encounter_id", "encounter_id"),
        select_child_keys(
            detail.where("patient_key IS NULL"), "detail_patient", "patient_key"
        ),
    ]
    fields_ddl = ", ".join(f"{name} STRING" for name in _KeyTest._fields)
    tests = typed_literal(
        [test._asdict() for test in _TESTS], f"ARRAY<STRUCT<{fields_ddl}>>"
    )
    link_stats = F.col("links")[F.col("link")]
    failures = switch(
        F.col("counted"), {test.counted: link_stats[test.counted] for test in _TESTS}
    )
    return (
        compute_key_stats(key_dfs)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("link", F.struct("*")))).alias(
                "links"
            )
        )
        .select("links", F.inline(tests))
        .select(
            "model",
            "column_name",
            "test",
            F.coalesce(failures, F.lit(0)).alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def reconcile(stored: StarSchema, expected: StarSchema) -> DataFrame:
    """Count stored, expected, missing and surplus rows per mart, and per run for non-dimension marts.

    Full rows are compared null-safely, including duplicates. A modified row counts as both missing and surplus.
    """

    def reconcile_mart(mart: Mart) -> DataFrame:
        is_stored = F.col("is_stored")
        stored_count = F.col("stored_rows")
        expected_count = F.col("expected_rows")
        tagged = stored[mart].withColumn("is_stored", F.lit(True)), expected[
            mart
        ].withColumn("is_stored", F.lit(False))
        return (
            union_all(tagged)
            .groupBy(*mart.columns)
            .agg(
                F.count_if(is_stored).alias("stored_rows"),
                F.count_if(~is_stored).alias("expected_rows"),
            )
            .groupBy(
                F.lit(mart.name).alias("mart"),
                *([] if mart.is_dimension else ["run_id"]),
            )
            .agg(
                *sums(["stored_rows", "expected_rows"]),
                F.sum(expected_count - F.least(stored_count, expected_count)).alias(
                    "missing_rows"
                ),
                F.sum(stored_count - F.least(stored_count, expected_count)).alias(
                    "surplus_rows"
                ),
            )
        )

    return union_all(map(reconcile_mart, stored))


def orphan_rows(star: StarSchema) -> DataFrame:
    """Return one row per fact row and unmatched dimension key. Null keys are reported only for `patient_key`.

    The unmatched keys are computed first and are normally few, so the fact table itself is not shuffled.
    """
    fact = star[FCT_APPOINTMENTS]
    id_cols = ["run_id", "encounter_id"]
    fk_cols = ["dimension", "orphan_key"]
    keys = union_all(
        df.select(F.lit(mart.name), key, F.lit(in_dimension)).toDF(*fk_cols, "known")
        for mart, key in DIMENSION_KEYS.items()
        for df, in_dimension in ((fact, False), (star[mart], True))
    )
    unmatched_keys = (
        keys.groupBy(*fk_cols)
        .agg(F.bool_or("known").alias("known"))
        .where("NOT known")
        .select(*fk_cols)
    )
    foreign_keys = fact.unpivot(
        id_cols,
        [F.col(key).alias(mart.name) for mart, key in DIMENSION_KEYS.items()],
        *fk_cols,
    )
    null_patient_rows = fact.where("patient_key IS NULL").select(
        *id_cols, F.lit(DIM_PATIENTS.name).alias("dimension")
    )
    orphans = join_lookup(
        foreign_keys.where("orphan_key IS NOT NULL"),
        unmatched_keys,
        fk_cols,
        "left_semi",
    )
    return union_all([orphans, null_patient_rows]).select(*id_cols, *fk_cols)


def repeated_encounters(raw: DataFrame) -> DataFrame:
    """Return duplicate ids in the raw encounters, with the claim cost in excess of each id's latest claim.

    Most ids are unique, so a count over the id column alone filters them out before any claims are parsed.
    """
    duplicate_ids = (
        raw.where("id IS NOT NULL")
        .groupBy("id")
        .count()
        .where("count > 1")
        .select("id")
    )
    latest_claim = F.max(F.struct("loaded_at", "total_claim_cost")).total_claim_cost
    zero = F.lit(0)
    excess_claim = F.coalesce(exact_sum("total_claim_cost"), zero) - F.coalesce(
        latest_claim, zero
    )
    return (
        STG_ENCOUNTERS.build(join_lookup(raw, duplicate_ids, ["id"], "left_semi"))
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            latest_claim.alias("latest_claim"),
            excess_claim.cast("decimal(38, 2)").alias("excess_claim"),
        )
    )
