"""Helpers for running NumPy code in Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatehouse.llm.arrays import lengths_to_offsets, run_offsets
from gatehouse.scaling.storage import scratch_scope

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
_ITEMS_PER_SLICE = 2 << 20


@contextmanager
def workspace(
    spark: SparkSession, codec: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` for a job that materializes each step as a table, compressed with `codec` if given.

    Later steps never reuse earlier shuffle files, so Spark is set to delete them as soon as a step's table
    is written. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    overrides = {_SHUFFLE_CLEANUP_CONF: "true"} | (
        {_PARQUET_CODEC_CONF: codec} if codec else {}
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield stack.enter_context(scratch_scope(spark))


def choose_partition_count(spark: SparkSession, size: int, partition_size: int) -> int:
    """Return a partition count high enough to stay within `partition_size` and use every core."""
    return max(math.ceil(size / partition_size), spark.sparkContext.defaultParallelism)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` after making this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to record batch slices that each hold a few megabytes of the `sized_by` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, sized_by)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    size: int = _ITEMS_PER_SLICE,
) -> Batches:
    """Split batches into slices of about `size` bytes or list items of the `sized_by` column. Rows are never split."""
    for batch in batches:
        column = batch[sized_by]
        row_sizes = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        slice_ids = lengths_to_offsets(row_sizes.fill_null(0).to_numpy())[:-1] // size
        for start, end in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH so it can be imported from an uninstalled checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
