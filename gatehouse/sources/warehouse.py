"""Warehouse directory layout and table read/write operations.

    raw/<dataset>.parquet/run_id=*/   delivered text that passed pre-validation
    quarantine/run_id=*/dataset=*/    currently rejected files, one row per line
    superseded/run_id=*/dataset=*/    rejected files that were redelivered, partitioned by version
    manifest/run_id=*/                validation status of every file, as JSON
    marts/<model>/                    the star schema
    reports/<report>/                 report tables
    audit/                            append-only history: run_audit.parquet, run_audit.json and alerts
    current/<table>/                  incrementally merged tables, see `MergedTable`
    inbox/<table>/                    historical data staged for replay as a stream
    progress/<name>/                  checkpoints for the streaming jobs and the build

`raw` and `audit` use the same layout as an input directory, so either can be a job's `data_dir`.
The root itself is never written to or overwritten, only the tables under it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gatehouse.datasets import FILE_KEY, Dataset
from gatehouse.scaling.storage import (
    escape_glob,
    exists,
    list_entries,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_text_file,
)
from gatehouse.session import run_in_parallel
from gatehouse.sources.tables import empty_table, filter_by_run

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_WRITES = 8
_LINES_SCHEMA = "run_id STRING, dataset STRING, line_no BIGINT, line STRING"
_STATUS_SCHEMA = "run_id STRING, dataset STRING, status STRING, row_count BIGINT, failed_checks ARRAY<STRING>"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
}


@dataclass(frozen=True)
class Table:
    """A warehouse table's location, partitioning and file format."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    run_ids: frozenset[str] | None = None

    def of_runs(self, run_ids: Iterable[str] | None) -> Table:
        """Restrict reads to the given run partitions without listing the others. `None` applies no filter."""
        return self if run_ids is None else replace(self, run_ids=frozenset(run_ids))

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def is_whole(self) -> bool:
        """Check for the `_SUCCESS` marker, present if the last `replace` completed or `mark_whole` was called."""
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def mark_whole(self) -> None:
        write_text_file(self.spark, f"{self.path}/_SUCCESS", "")

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not (folders := self._folders()):
            return empty_table(self.spark, read_schema)
        # Partition values are never null here, but Spark reads an empty string back as null.
        columns = [
            f"coalesce({name}, '') AS {name}" if name in self.partition_by else name
            for name in read_schema.names
        ]
        return self._scan(folders, read_schema).selectExpr(*columns)

    def versions(self) -> dict[str, str]:
        """Return a hash of the file names in each run partition. Any write to a partition changes its hash."""
        names = {
            run: sorted(path.rpartition("/")[2] for path in paths)
            for (run,), paths in self._files().items()
        }
        return {
            run: blake2b(" ".join(files).encode(), digest_size=8).hexdigest()
            for run, files in names.items()
        }

    def check_layout(self) -> None:
        """Raise if the existing table is partitioned differently, since writing to it would hide its rows.

        Only one directory is sampled per top-level partition column.
        """
        paths = (entry.path for entry in list_entries(self.spark, self.path, "[^_.]*"))
        self._files_in(
            list(
                {
                    path.rpartition("/")[2].partition("=")[0]: escape_glob(path)
                    for path in paths
                }.values()
            )
        )

    def stored_columns(self, run_ids: Collection[str] | None = None) -> list[str]:
        """Return the column names from the merged file schemas, regardless of the declared schema.

        If `run_ids` is given and the table is partitioned by run, only the files of those runs are opened.
        """
        if run_ids is not None and self.partition_by:
            paths = [
                escape_glob(path)
                for (run,), paths in self._files().items()
                if run in run_ids
                for path in paths
            ]
        else:
            paths = [self.path] if self.exists() else []
        try:
            return (
                self.spark.read.option("mergeSchema", "true")
                .load(paths, self.file_format)
                .columns
                if paths
                else []
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return []
            raise

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`. Idempotent.

        If a complete table exists, `df` is materialized first, so a failed computation leaves the old data readable.
        The table is unavailable only while the materialized rows are copied in.
        """
        with scratch_scope(self.spark):
            output_df = materialize(df) if self.is_whole() else df
            self._writer(output_df).option("partitionOverwriteMode", "static").mode(
                "overwrite"
            ).save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite). Idempotent.

        Each write has its own staging directory, so writers never collide or pick up files from a killed job.
        """
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).save(self.path)

    def clear(self, partitions: DataFrame) -> None:
        """Truncate the given partitions, which `replace_partitions` cannot do.

        Lists only the affected runs, once, and issues one write per non-empty partition, directly to its directory.
        """
        targets = set(
            map(tuple, partitions.select(*self.partition_by).distinct().collect())
        )
        files = self.of_runs(run_id for run_id, *_ in targets)._files()
        folders = [
            files[partition][0].rpartition("/")[0]
            for partition in targets & files.keys()
        ]
        workers = min(len(folders), _MAX_CONCURRENT_WRITES)
        run_in_parallel(
            self.spark,
            [partial(self._write_nothing, folders[i::workers]) for i in range(workers)],
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table. Not idempotent: a retry writes duplicates."""
        self._writer(df).mode("append").save(self.path)

    def _write_nothing(self, folders: Sequence[str]) -> None:
        """Empty the directories. The write is partitioned because an unpartitioned one would leave a data file."""
        empty_df = empty_table(self.spark, "unused STRING, part STRING")
        for folder in folders:
            empty_df.write.save(
                folder,
                self.file_format,
                "overwrite",
                "part",
                partitionOverwriteMode="static",
            )

    def _folders(self) -> list[str]:
        if self.run_ids is None:
            return [self.path] if self.exists() else []
        paths = (
            entry.path for entry in list_entries(self.spark, self.path, "run_id=*")
        )
        return [
            escape_glob(path)
            for path in paths
            if _decode_partition_value(path.rpartition("=")[2]) in self.run_ids
        ]

    def _files(self) -> dict[tuple[str, ...], list[str]]:
        return self._files_in(self._folders())

    def _files_in(self, roots: list[str]) -> dict[tuple[str, ...], list[str]]:
        """Group data file paths by partition values, using Spark's file index without opening any file."""
        if not roots:
            return {}
        scan = self.spark.read.load(
            roots, self.file_format, "unused STRING", recursiveFileLookup=True
        )
        # Fetch all URIs in one Py4J call; `DataFrame.inputFiles` would make one call per file.
        file_uris = self.spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan._jdf.inputFiles()
        )
        files = defaultdict(list)
        for path in map(unquote, filter(None, file_uris.mkString(" ").split(" "))):
            folders = path.split("/")[-1 - len(self.partition_by) : -1]
            names, _, values = zip(*(folder.partition("=") for folder in folders))
            if names != tuple(self.partition_by):
                raise ValueError(
                    f"{self.path} is not partitioned by {', '.join(self.partition_by)}"
                )
            files[tuple(map(_decode_partition_value, values))].append(path)
        return files

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            folders,
            self.file_format,
            schema,
            recursiveFileLookup=not self.partition_by,
            **_FORMAT_OPTIONS[self.file_format],
            **({} if self.run_ids is None else {"basePath": self.path}),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


@dataclass(frozen=True)
class Warehouse:
    """The tables under a root directory on any Hadoop-compatible file system."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, defaulting to a new, empty one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def table(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by, file_format)

    def raw_table(self, dataset: Dataset) -> Table:
        return self.table(f"raw/{dataset.name}.parquet", ["run_id"])

    def raw(self, dataset: Dataset) -> DataFrame:
        return self.raw_table(dataset).read(dataset.raw_schema)

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine", FILE_KEY)

    def quarantined(self, run_id: str | None = None) -> DataFrame:
        """Return the lines of rejected files. Header lines have a null line_no."""
        return filter_by_run(self.quarantine.read(_LINES_SCHEMA), run_id)

    def quarantined_in(self, run_ids: Iterable[str]) -> DataFrame:
        """Return the quarantined lines for the given runs without listing other partitions."""
        return self.quarantine.of_runs(run_ids).read(_LINES_SCHEMA)

    @property
    def superseded(self) -> Table:
        return self.table("superseded", [*FILE_KEY, "version"])

    def superseded_lines(self, run_id: str | None = None) -> DataFrame:
        """Return the lines of rejected files replaced by a redelivery, distinguished by `version`."""
        return filter_by_run(
            self.superseded.read(f"{_LINES_SCHEMA}, version STRING"), run_id
        )

    @property
    def manifest(self) -> Table:
        return self.table("manifest", ["run_id"], "json")

    def statuses(self, run_id: str | None = None) -> DataFrame:
        """Return the latest validation result for each file from the status manifest."""
        return filter_by_run(self.manifest.read(_STATUS_SCHEMA), run_id)

    def published(self) -> dict[str, Table]:
        """Return the tables built for downstream consumers, keyed by path relative to the root."""
        entries = list_entries(self.spark, self.root, "{marts,reports,current}/*")
        names = sorted(
            "/".join(entry.path.split("/")[-2:]) for entry in entries if entry.is_dir
        )
        return {name: self.table(name) for name in names}

    def progress_path(self, name: str) -> str:
        return f"{self.root}/progress/{name}"


def _decode_partition_value(written: str) -> str:
    return "" if written == _EMPTY_PARTITION_VALUE else unquote(written)
