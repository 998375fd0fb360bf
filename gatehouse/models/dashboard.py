"""Business and dashboard queries over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import alias_columns, sums
from gatehouse.functions.numbers import coverage_ratio, exact_mean, exact_sum
from gatehouse.functions.times import month_start, week_start
from gatehouse.models.reports import join_dimension_labels
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.ranking import with_ranks
from gatehouse.scaling.storage import materialize

# 2^14 registers give the patient HyperLogLog sketches a standard error of 0.8%.
_SKETCH_BITS = 14


def appointments_by_name(
    fact: DataFrame, dimension: DataFrame, join_key: str, name_col: str
) -> DataFrame:
    """Count appointments per name in a dimension, highest first. Members that share a name are combined."""
    return (
        join_dimension_labels(
            fact.groupBy(join_key).count(), dimension, join_key, name_col
        )
        .groupBy(name_col)
        .agg(F.sum("count").alias("appointments"))
        .orderBy(F.desc("appointments"), name_col)
    )


def payer_mix(fact: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the appointment count, covered and claimed cost, and share of total claims per payer name."""
    metrics = {
        "appointments": F.count("*"),
        "total_covered": exact_sum("payer_coverage"),
        "total_claimed": exact_sum("total_claim_cost"),
    }
    per_payer = join_dimension_labels(
        fact.groupBy("payer_key").agg(*alias_columns(metrics)),
        payers,
        "payer_key",
        "payer_name",
    )
    per_name = materialize(per_payer.groupBy("payer_name").agg(*sums(metrics)))
    grand_total = per_name.agg(F.sum("total_claimed").cast("double")).scalar()
    claim_share = F.try_divide(F.col("total_claimed").cast("double"), grand_total)
    return per_name.withColumn("claim_share", claim_share).orderBy(
        F.desc("appointments"), "payer_name"
    )


def executive_overview(fact: DataFrame) -> DataFrame:
    """Compute KPIs for each month, for appointments with no start time and for all time.

    The fact table is scanned once and aggregated by month and dimension member, which feeds both the monthly
    and all-time distinct counts. Amounts are carried only on the clinic rows, which have the lowest cardinality.
    """
    unpivot_expr = """stack(3,
        'patients', patient_key, NULL, NULL,
        'providers', provider_key, NULL, NULL,
        'clinics', clinic_key, total_claim_cost, payer_coverage
    ) AS (kind, member, claim, coverage)"""
    metrics = {
        "visits": F.count("*"),
        "claims": F.count("claim"),
        "claimed": exact_sum("claim"),
        "covered": exact_sum("coverage"),
    }
    monthly = (
        fact.withColumn("month", month_start(F.col("start_ts")))
        .selectExpr("month", unpivot_expr)
        .groupBy("month", "kind", "member")
        .agg(*alias_columns(metrics))
    )
    all_time = monthly.groupBy("kind", "member").agg(*sums(metrics))
    kpis = [
        F.expr(
            "coalesce(sum(visits) FILTER (WHERE kind = 'clinics'), 0) AS appointment_count"
        ),
        F.expr("count(member) FILTER (WHERE kind = 'patients') AS distinct_patients"),
        F.expr("count(member) FILTER (WHERE kind = 'providers') AS distinct_providers"),
        F.expr("count(member) FILTER (WHERE kind = 'clinics') AS distinct_clinics"),
        F.expr("sum(claimed) AS total_claim_cost"),
        F.expr("sum(covered) AS total_payer_coverage"),
        F.expr("try_divide(double(sum(claimed)), sum(claims)) AS avg_claim_cost"),
        coverage_ratio(F.sum("covered"), F.sum("claimed")).alias("coverage_ratio"),
    ]
    monthly_kpis = monthly.groupBy(
        F.expr("coalesce(left(string(month), 7), 'unknown') AS period")
    ).agg(*kpis)
    return all_time.select(F.lit("all").alias("period"), *kpis).unionByName(
        monthly_kpis
    )


def provider_ranking(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank known providers by appointment count, across the network and within their own clinic."""
    provider_stats = fact.groupBy("provider_key").agg(
        F.count("*").alias("appointment_count"),
        exact_mean("total_claim_cost").alias("avg_claim_cost"),
    )
    workload = materialize(
        join_dimension_labels(
            provider_stats, providers, "provider_key", "provider_name", "clinic_key"
        )
    )
    return with_ranks(
        workload, "appointment_count", network_rank=[], clinic_rank=["clinic_key"]
    )


def daily_appointment_counts(fact: DataFrame) -> DataFrame:
    """Count appointments per day from the first appointment to the last, filling gaps with zero."""
    day = F.col("calendar_date")
    daily_counts = materialize(
        fact.groupBy(F.col("start_ts").cast("date").alias("calendar_date")).count()
    )
    date_spine = (
        daily_counts.selectExpr(
            "min(calendar_date) AS first_day", "max(calendar_date) AS last_day"
        )
        .selectExpr(
            "first_day",
            "explode(sequence(0, datediff(last_day, first_day))) AS elapsed",
        )
        .selectExpr("date_add(first_day, elapsed) AS calendar_date")
    )
    return date_spine.join(daily_counts, "calendar_date", "left").select(
        day,
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        week_start(day).alias("week_start"),
        month_start(day).alias("month_start"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.coalesce("count", F.lit(0)).alias("appointment_count"),
    )


def utilization(fact: DataFrame, patients: DataFrame, payers: DataFrame) -> DataFrame:
    """Aggregate appointments of known patients by age band at the visit, gender and payer ownership."""
    age = F.col("age")
    age_band = (
        F.when(age >= 65, "65+")
        .when(age >= 45, "45-64")
        .when(age >= 18, "18-44")
        .when(age >= 0, "0-17")
    )
    visits = fact.select("patient_key", "payer_key", "start_ts", "total_claim_cost")
    matched_visits = join_lookup(
        visits, patients.select("patient_key", "birthdate", "gender"), ["patient_key"]
    )
    return (
        join_lookup(
            matched_visits,
            payers.select("payer_key", "ownership"),
            ["payer_key"],
            "left",
        )
        .withColumn("age", _age_in_years(F.col("birthdate"), F.col("start_ts")))
        .groupBy(age_band.otherwise("unknown").alias("age_band"), "gender", "ownership")
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_distinct("patient_key").alias("distinct_patients"),
            exact_sum("total_claim_cost").alias("total_claim_cost"),
        )
    )


def approx_distinct_patients(detail: DataFrame) -> DataFrame:
    """Estimate distinct patients per diagnosis code and run, and across all runs (null run_id).

    Only fixed-size HyperLogLog sketches are shuffled, and the all-runs estimate comes from their union.
    """
    # Hash the keys because sketches ignore empty strings, which count as a value here.
    patient_hash = F.when(F.isnotnull("patient_key"), F.xxhash64("patient_key"))
    return (
        detail.groupBy("condition_code", "run_id")
        .agg(
            F.count("*").alias("diagnoses"),
            F.hll_sketch_agg(patient_hash, _SKETCH_BITS).alias("patients"),
        )
        .withColumn("run_id", F.explode(F.array("run_id", F.lit(None))))
        .groupBy("condition_code", "run_id")
        .agg(
            F.sum("diagnoses").alias("diagnosis_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def _age_in_years(birthdate: Column, as_of: Column) -> Column:
    def to_mmdd(date: Column) -> Column:
        return 100 * F.month(date) + F.day(date)

    return (
        F.year(as_of)
        - F.year(birthdate)
        - (to_mmdd(as_of) < to_mmdd(birthdate)).cast("int")
    )
