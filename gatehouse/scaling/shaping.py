"""DataFrame helpers for building efficient query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_run(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition many small runs across all cores before writing one folder per run.

    Based on data size, Spark would use a single task, but the cost depends on the number of files.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    # Hash run_id, or Spark might reuse an earlier shuffle on that column and then coalesce its partitions.
    return df.repartition(num_partitions, F.xxhash64("run_id"))


def count_table_rows(
    tables: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Count the rows of each named table in a single aggregation, returning 0 for empty tables."""
    sources_df = union_all(
        df.select(F.lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    )
    source = F.col("source")
    counts_df = sources_df.select(
        *(F.count_if(source == index).alias(name) for index, name in enumerate(tables))
    )
    return counts_df.unpivot([], list(tables), name_column, count_column)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    A regular filter is pushed below the projection and repeats the parsing for every column
    reference. A generator is not pushed down, so each value is computed once.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
