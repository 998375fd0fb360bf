"""Test that optimizations for large and skewed inputs match the standard Spark operations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatehouse.cli import JOBS
from gatehouse.models import diagnoses
from gatehouse.scaling.joins import join_lookup, build_key_filter, salted_join
from gatehouse.scaling.ranking import with_ranks
from tests.support import bag, row, run_sql, uuid, write_tables
from tests.test_jobs_match_sql import SQL_STATEMENTS

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Build a skewed DataFrame: a third of the rows are duplicates with key 0, and some others have null keys."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 5000 END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def names(spark):
    """Build a lookup table with two rows for each even key."""
    return spark.range(4000).selectExpr("id - id % 2 AS key", "string(id) AS name")


@pytest.fixture
def nothing_is_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(nothing_is_broadcast, skewed, names, how):
    assert bag(salted_join(skewed, names, ["key"], how)) == bag(
        skewed.join(names, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(
    nothing_is_broadcast, configure, skewed, names
):
    configure("spark.sql.adaptive.enabled", "false")

    joined_df = join_lookup(skewed, names, ["key"], "left_semi").withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_counts = [
        count for (key, _), count in bag(joined_df, "key", "task").items() if key == 0
    ]

    assert sum(hot_key_counts) == ROWS // 3
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_lookup_broadcast_depends_on_measured_size(spark, configure, skewed, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    large_lookup_df = spark.range(100_000).selectExpr(
        "id AS key", "md5(string(id)) AS name"
    )

    join_lookup(skewed, large_lookup_df, ["key"], "left").explain()
    assert "Broadcast" not in capsys.readouterr().out

    join_lookup(skewed, large_lookup_df.where("key < 10"), ["key"], "left").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("keys", [0, 7, 3000])
def test_key_filter_handles_any_number_of_keys(spark, skewed, keys):
    key_filter = build_key_filter(spark.range(keys).toDF("key"), "key")

    assert bag(key_filter(skewed)) == bag(skewed.where(F.col("key") < keys))


def test_with_ranks_matches_window_rank(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 4, 0) AS clinic", "id * id % 23 AS visits"
    )
    rank_window = Window.orderBy(F.desc("visits"))
    expected_df = df.withColumns(
        {
            "overall": F.rank().over(rank_window),
            "local": F.rank().over(rank_window.partitionBy("clinic")),
        }
    )

    assert bag(with_ranks(df, "visits", overall=[], local=["clinic"])) == bag(
        expected_df
    )


def test_placeholder_encounter_ids_do_not_cause_join_fanout(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    clinics = range(100)
    placeholders = ["", *(f"unknown-{number}" for number in range(11))]
    encounters = [
        row("encounters", number, organization=uuid(rng.choice(clinics[2:])))
        for number in range(3000)
    ]
    for placeholder in placeholders:
        encounters += [
            row("encounters", id=placeholder, organization=uuid(clinic))
            for clinic in rng.sample(clinics, 45)
        ]
    encounter_ids = [*map(uuid, rng.choices(range(3000), k=4000)), *placeholders * 2000]
    patient_ids = [None, *map(uuid, range(4))]
    codes = [str(code) for code in range(20)]
    data_dir = write_tables(
        tmp_path,
        organizations=[row("organizations", number) for number in clinics[1:]],
        encounters=encounters,
        conditions=[
            row(
                "conditions",
                encounter=encounter_id,
                patient=rng.choice(patient_ids),
                code=rng.choice(codes),
            )
            for encounter_id in encounter_ids
        ],
    )
    join_row_counts = []

    def join_lookup_spy(*args):
        joined_df = join_lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(diagnoses, "join_lookup", join_lookup_spy)

    result_df = JOBS["top_diagnoses_by_clinic"](spark, data_dir)

    assert bag(result_df) == bag(
        run_sql(data_dir, SQL_STATEMENTS["top_diagnoses_by_clinic"])
    )
    assert max(join_row_counts) <= len(encounter_ids)


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_rejected_files",
        "mark_duplicate_conditions",
        "failing_encounter_rows",
        "orphan_appointments",
        "repeated_encounters",
        "provider_ranking",
        "top_diagnoses_by_clinic",
        "utilization_by_patient_group",
        "slice_recent_weeks",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(
    spark, nothing_is_broadcast, larger_sample_dir, name
):
    assert bag(JOBS[name](spark, larger_sample_dir)) == bag(
        run_sql(larger_sample_dir, SQL_STATEMENTS[name])
    )
