"""Profile delivered data: missing values, cast failures, id turnover, schema drift and orphan keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.datasets import DATASETS, FILE_KEY, Dataset, header_name
from gatehouse.functions.columns import any_of, dataset_setting, joined
from gatehouse.functions.text import MISSING_MARKERS, is_blank, is_missing
from gatehouse.operators.checks import count_records
from gatehouse.operators.gate import in_bounds
from gatehouse.operators.links import JOIN_KEY_COLUMNS, count_orphan_keys
from gatehouse.scaling.shaping import union_all
from gatehouse.scaling.storage import materialize
from gatehouse.sources.deliveries import DeliveredTables, LandedFiles, identity_mapper


def profile_missing_values(delivered: DeliveredTables) -> DataFrame:
    """Count null, empty, missing-marker, whitespace-only and present values per dataset and column.

    Present values are the vast majority, so their count is derived from the row count instead of aggregated.
    """
    value = F.col("value")
    missing_conditions = {
        "null_rows": F.isnull(value),
        "empty_rows": value == "",
        "marker_rows": value.isin(*MISSING_MARKERS),
        "blank_rows": is_blank(value),
    }
    values_df = union_all(
        df.unpivot([], dataset.columns, "column_name", "value").withColumn(
            "dataset", F.lit(dataset.name)
        )
        for dataset, df in delivered.tables.items()
    )
    missing_counts_df = (
        values_df.where(any_of(missing_conditions.values()))
        .groupBy("dataset", "column_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in missing_conditions.items()
            )
        )
    )
    row_counts_df = (
        delivered.records()
        .groupBy("dataset")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "column_name", F.explode(dataset_setting(lambda dataset: dataset.columns))
        )
    )
    counts_df = row_counts_df.join(
        missing_counts_df, ["dataset", "column_name"], "left"
    ).fillna(0)
    return counts_df.withColumn(
        "present_rows",
        F.col("row_count") - sum(F.col(name) for name in missing_conditions),
    )


def count_cast_failures(
    delivered: DeliveredTables,
    parsers: Mapping[Dataset, Mapping[str, Callable[[Column], Column]]],
) -> DataFrame:
    """Count non-blank values, and those that parse to null, for each file and column with a parser."""

    def flag_cast_failures(
        dataset: Dataset, name: str, parse: Callable[[Column], Column]
    ) -> DataFrame:
        value = F.col(name)
        is_present = F.trim(value) != ""
        failed_value = F.when(is_present & F.isnull(parse(value)), value)
        values_df = delivered.tables[dataset].select(
            F.lit(dataset.name), "run_id", F.lit(name), is_present, failed_value
        )
        return values_df.toDF("dataset", "run_id", "column_name", "given", "lost")

    # min() on strings needs a sort aggregate, so reduce the input with a hash aggregate first.
    return (
        union_all(
            flag_cast_failures(dataset, *entry)
            for dataset in delivered.tables
            for entry in parsers[dataset].items()
        )
        .groupBy("dataset", "run_id", "column_name", "lost")
        .agg(F.count_if("given").alias("given"))
        .groupBy("dataset", "run_id", "column_name")
        .agg(
            F.sum("given").alias("given_rows"),
            F.sum(F.when(F.isnotnull("lost"), F.col("given")).otherwise(0)).alias(
                "lost_rows"
            ),
            F.min("lost").alias("first_lost"),
        )
    )


def compute_id_turnover(snapshots: DeliveredTables) -> DataFrame:
    """Count the distinct ids in each snapshot file, and those added or dropped since the previous snapshot.

    Ids are deduplicated first, so each id's window partition holds at most one row per run.
    """
    id_window = Window.partitionBy("dataset", "id").orderBy("run_id")
    dataset_window = Window.partitionBy("dataset").orderBy("run_id")
    # Within a file, only the ids with the latest last_seen can have been in the previous snapshot.
    files_df = (
        snapshots.records(identity_mapper(["id"]))
        .where(~is_missing(F.col("id")))
        .distinct()
        .withColumn("last_seen", F.lag("run_id").over(id_window))
        .groupBy(*FILE_KEY, "last_seen")
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("count").alias("ids"),
            F.max(F.struct("last_seen", "count")).alias("recent"),
        )
        .withColumn("previous_run_id", F.lag("run_id").over(dataset_window))
    )
    retained_count = F.expr("IF(recent.last_seen = previous_run_id, recent.count, 0)")
    previous_count = F.lag("ids", 1, 0).over(dataset_window)
    return files_df.select(
        "dataset",
        "run_id",
        "previous_run_id",
        "ids",
        (F.col("ids") - retained_count).alias("new_ids"),
        (previous_count - retained_count).alias("dropped_ids"),
        F.try_divide(previous_count - retained_count, previous_count).alias(
            "dropped_share"
        ),
    )


def summarize_parse_results(landed: LandedFiles, records_df: DataFrame) -> DataFrame:
    """Return each landed file's layout, with its row_count and parseable flag based on `records_df`."""
    counts_df = count_records(records_df, {"malformed_rows": F.col("malformed")})
    files_df = landed.layouts().join(counts_df, FILE_KEY, "left").fillna(0)
    return files_df.withColumn("parseable", F.expr("has_header AND malformed_rows = 0"))


def profile_landed_files(landed: LandedFiles) -> DataFrame:
    """Report schema drift, row count against its bounds, and orphan references for each parseable file.

    The files are parsed once, and only their key columns are materialized for the counts.
    """
    records_df = materialize(
        landed.records(identity_mapper(JOIN_KEY_COLUMNS)).select(
            *FILE_KEY, "malformed", *JOIN_KEY_COLUMNS
        )
    )
    files_df = summarize_parse_results(landed, records_df).where("parseable")
    delivered = DeliveredTables(
        {
            dataset: records_df.where(F.col("dataset") == dataset.name)
            for dataset in DATASETS
        }
    )
    orphans_df = count_orphan_keys(delivered).selectExpr(
        "run_id", "child AS dataset", "column_name", "orphan_rows"
    )
    return (
        _with_checkable_foreign_keys(files_df)
        .join(orphans_df, [*FILE_KEY, "column_name"], "left")
        .fillna(0)
        .groupBy(
            *FILE_KEY,
            joined("lacking").alias("missing_columns"),
            joined("undeclared").alias("unexpected_columns"),
            "row_count",
            in_bounds(F.col("row_count")).alias("in_bounds"),
        )
        .agg(
            F.sum(F.when(F.isnotnull("column_name"), F.col("orphan_rows"))).alias(
                "orphan_references"
            )
        )
    )


def _with_checkable_foreign_keys(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per checkable foreign key (column_name).

    A key is checkable if the file has its column and the run has the parent file with an id column.
    A file with no checkable keys keeps one row, with a null column_name.
    """

    def get_fk_metadata(dataset: Dataset) -> list[dict]:
        keys = dataset.foreign_keys
        return [
            {
                "column_name": key.column,
                "header": header_name(key.column),
                "parent": key.parent,
            }
            for key in keys
        ]

    foreign_keys = dataset_setting(
        get_fk_metadata,
        "ARRAY<STRUCT<column_name STRING, header STRING, parent STRING>>",
    )
    datasets_with_id = F.collect_set(
        F.when(~F.array_contains("lacking", header_name("id")), F.col("dataset"))
    )
    checkable_keys = F.filter(
        foreign_keys,
        lambda fk: F.array_contains("parents", fk.parent)
        & ~F.array_contains("lacking", fk.header),
    )
    with_parents_df = files_df.withColumn(
        "parents", datasets_with_id.over(Window.partitionBy("run_id"))
    )
    return with_parents_df.select("*", F.inline_outer(checkable_keys))
