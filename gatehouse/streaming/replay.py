"""Replay stored tables as streams to backfill streaming tables in bounded micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatehouse.scaling.storage import (
    FileEntry,
    JsonStateStore,
    get_file_entry,
    get_folder_size,
    materialize,
    scratch_scope,
)
from gatehouse.sources.tables import SCHEMAS, read_table, row_block_id, table_path
from gatehouse.sources.warehouse import Table, Warehouse

NUM_BATCHES = 3

_MAX_FILES_PER_BATCH = 20_000
_BYTES_PER_FILE = 1024 * 1024
_ROWS_PER_BLOCK = 100_000

# By default, Spark ignores new files that are more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"


def file_stream_reader(
    spark: SparkSession, schema: str | StructType, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up existing and new files regardless of modification time."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def batch_size(spark: SparkSession, folder: str) -> int:
    """Return the files per batch to read a folder in about `NUM_BATCHES` batches, capped for very large folders."""
    return min(
        math.ceil(max(get_folder_size(spark, folder).files, 1) / NUM_BATCHES),
        _MAX_FILES_PER_BATCH,
    )


def replay_table(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    together: Sequence[str],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the selected columns of an input table, which must be append-only. Later calls pick up new rows.

    A directory is streamed in place, so a rewritten file would be treated as new data. A single-file table
    cannot be streamed or split into batches, so it is staged in the warehouse inbox first.
    There, adjacent rows with the same values in the `together` columns are co-located in one file.
    """
    spark = warehouse.spark
    path = table_path(data_dir, name)
    source = get_file_entry(spark, path)
    if source.is_dir:
        return (
            file_stream_reader(spark, SCHEMAS[name], batch_size(spark, path))
            .parquet(path)
            .select(*columns)
        )
    tasks = min(
        math.ceil(source.size_bytes / NUM_BATCHES / _BYTES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    df = read_table(spark, data_dir, name).repartition(
        NUM_BATCHES * tasks, *together, row_block_id(_ROWS_PER_BLOCK)
    )
    df = df.select(*columns)
    inbox = warehouse.table(f"inbox/{name}")
    _append_new_rows_to_inbox(inbox, df, source)
    return file_stream_reader(spark, df.schema, tasks).parquet(inbox.path)


def _append_new_rows_to_inbox(
    inbox: Table, source_df: DataFrame, source: FileEntry
) -> None:
    """Append rows missing from the inbox. Skip if the source file's size and modification time are unchanged."""
    state_store = JsonStateStore(inbox.spark, inbox.path)
    if not inbox.is_whole():
        inbox.replace(source_df)
    elif state_store.read() == list(source):
        return
    else:
        staged_df = inbox.read(source_df.schema)
        if not staged_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{source.path} has lost or changed rows that a stream of this warehouse has taken in"
            )
        with scratch_scope(inbox.spark):
            inbox.append(materialize(source_df.exceptAll(staged_df)))
    state_store.write(source)
