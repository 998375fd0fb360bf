"""Validate and load deliveries as they land.

The streams carry only the names of new files; their contents are read from the landing store in parallel.
Cascading skips depend on the whole run, so all of a run's files are revalidated whenever a new one arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse import stages
from gatehouse.datasets import FILE_KEY
from gatehouse.intake import land_folder, landed_files, landed_lines
from gatehouse.operators.checks import Policy
from gatehouse.scaling.joins import build_key_filter
from gatehouse.scaling.shaping import repartition_by_run
from gatehouse.scaling.storage import (
    escape_glob,
    exists,
    tune_for_small_files,
    materialize,
    scratch_scope,
)
from gatehouse.sources.deliveries import LandedFiles
from gatehouse.sources.warehouse import Table, Warehouse
from gatehouse.streaming.replay import batch_size, file_stream_reader
from gatehouse.streaming.sinks import drain

_FILE_ENTRY = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_GATED_FILE = "file_id BIGINT, run_id STRING"


def gate_deliveries(
    files: DataFrame,
    get_landing_store: Callable[[], LandedFiles],
    warehouse: Warehouse,
    policy: Policy = Policy.STRICT,
) -> None:
    """Apply the standard pre-validation and load stages to each run in the `files` stream.

    `get_landing_store` is called for every micro-batch to pick up newly landed files.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store = get_landing_store()
        filter_runs = build_key_filter(batch_df.select("run_id").distinct(), "run_id")

        def read_runs(runs: DataFrame) -> LandedFiles:
            return store.narrowed_to(store.files.join(runs, "run_id", "left_semi"))

        processed_files = filter_runs(_gated_files_table(warehouse).read(_GATED_FILE))
        _gate_changed_runs(
            filter_runs(store.files), processed_files, read_runs, warehouse, policy
        )

    drain(files.writeStream.foreachBatch(process_batch), warehouse, "landing_gate")


def follow_drop_folder(
    root: str, data_dir: str, warehouse: Warehouse, policy: Policy = Policy.STRICT
) -> None:
    """Incrementally ingest files from a drop folder into `data_dir`, then validate and load the affected runs.

    Spark's file source ignores zero-byte files and files overwritten in place, though either can invalidate
    a run, so a final pass reconciles the folder with the landing store.
    Before that, each micro-batch reads only the stored folders of its own runs, regardless of history size.
    """
    spark = warehouse.spark
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no drop folder at {root}")

    def ingest_runs(run_ids: list[str] | None) -> None:
        def read_runs(runs: DataFrame) -> LandedFiles:
            lines = landed_lines(spark, data_dir, _run_ids(runs))
            return LandedFiles(
                materialize(files.join(runs, "run_id", "left_semi").hint("rebalance")),
                lines,
            )

        land_folder(spark, root, data_dir, run_ids)
        with scratch_scope(spark):
            files = materialize(
                landed_files(spark, data_dir, run_ids).select(
                    "file_id", *FILE_KEY, "header"
                )
            )
            processed_files = (
                _gated_files_table(warehouse).of_runs(run_ids).read(_GATED_FILE)
            )
            _gate_changed_runs(files, processed_files, read_runs, warehouse, policy)

    with tune_for_small_files(spark):
        file_stream = file_stream_reader(
            spark, _FILE_ENTRY, batch_size(spark, root)
        ).load(f"{escape_glob(root)}/*", "binaryFile")
        runs = file_stream.select(
            F.split_part("path", F.lit("/"), F.lit(-2)).alias("run_id")
        )
        drain(
            runs.writeStream.foreachBatch(lambda df, _: ingest_runs(_run_ids(df))),
            warehouse,
            "drop_folder",
        )
        ingest_runs(None)


def _run_ids(runs: DataFrame) -> list[str]:
    """Collect the distinct run IDs. They are folder names Spark has already listed, which bounds the result size."""
    return [run_id for (run_id,) in runs.select("run_id").distinct().collect()]


def _gated_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("progress/gated_files", ["run_id"])


def _gate_changed_runs(
    current_files: DataFrame,
    processed_files: DataFrame,
    read_runs: Callable[[DataFrame], LandedFiles],
    warehouse: Warehouse,
    policy: Policy,
) -> None:
    """Validate and load the runs whose files have changed since they were last processed.

    Files are marked as processed last. Loads overwrite their run's partition and audit entries are keyed by
    a hash of the changes, so retrying after a failure creates no duplicates.
    """
    files = current_files.select("file_id", "run_id")
    with scratch_scope(warehouse.spark):
        combined_files = files.distinct().union(processed_files)
        changes = materialize(
            combined_files.groupBy(*files.columns).count().where("count = 1")
        )
        (digest,) = changes.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()
        if digest is None:
            return
        landed = read_runs(changes)
        verdicts = stages.prevalidate(
            warehouse, landed, policy, segment=f"gate-{digest}"
        )
        stages.load(warehouse, landed, verdicts, segment=f"load-{digest}")
        _gated_files_table(warehouse).replace_partitions(
            repartition_by_run(landed.files.select(*files.columns).distinct())
        )
