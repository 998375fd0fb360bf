"""Run checkpointed streams and merge their micro-batches into tables exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.sources.merged_table import Combine, MergedTable
from gatehouse.sources.tables import empty_table
from gatehouse.sources.warehouse import Warehouse


def drain(writer: DataStreamWriter, warehouse: Warehouse, name: str) -> None:
    """Process all available data, resuming from the checkpoint for `name`."""
    writer.option("checkpointLocation", warehouse.progress_path(name))
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_stream(
    changes: DataFrame, table: MergedTable, combine: Combine, as_deltas: bool = False
) -> DataFrame:
    """Merge each micro-batch into `table` and return its contents. For `as_deltas`, see `MergedTable.add`.

    The table records the last merged batch ID, so a batch that Spark replays after a restart is skipped.
    """
    write = table.add if as_deltas else table.merge

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress()
        if last_batch_id is None or last_batch_id < batch_id:
            write(batch_df, combine, progress=batch_id)

    drain(changes.writeStream.foreachBatch(merge_batch), table.warehouse, table.name)
    return table.read(
        combine(empty_table(changes.sparkSession, changes.schema)).schema, combine
    )
