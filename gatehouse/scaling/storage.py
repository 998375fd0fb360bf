"""Shared scratch storage for the cluster, and file system operations that Spark has no API for."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gatehouse.session import configured

# Subfolder for everything this process writes to the shared folder.
_OWN_NAME = f"gatehouse-{uuid4().hex}"
_owned_scratch_folders: set[str] = set()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scope_folder", default=None
)

_BYTES_TO_OPEN_A_FILE = 256 * 1024
_BYTES_TO_PARSE_IN_A_TASK = 16 * 1024 * 1024

# Up to this many entries, fetching them individually takes fewer JVM calls than fetching them in bulk.
_FEW_ENTRIES = 32


class FileEntry(NamedTuple):
    path: str
    is_dir: bool
    size_bytes: int
    modified_millis: int


class FolderSize(NamedTuple):
    files: int
    size_bytes: int


@dataclass(frozen=True)
class JsonStateStore:
    """Stores a small JSON value in a folder. An interrupted write leaves the previous value intact.

    Writes alternate between two state files. A truncated file is detected by its missing trailing newline.
    """

    spark: SparkSession
    folder: str

    def read(self) -> Any:
        """Return the most recently written value, or None if there is none."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        version = self._latest()[0] + 1
        write_text_file(
            self.spark,
            f"{self.folder}/_state-{version % 2}",
            json.dumps([version, value]) + "\n",
        )

    def _latest(self) -> list[Any]:
        payloads = (
            read_text_file(self.spark, f"{self.folder}/_state-{slot}")
            for slot in (0, 1)
        )
        return max(
            (json.loads(payload) for payload in payloads if payload.endswith("\n")),
            default=[0, None],
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch data is deleted on exit.

    Yields a function that materializes a DataFrame so that it outlives the scope.
    """
    outer_folder = _get_scratch_folder(spark)
    with staging_folder(spark, outer_folder, "stage") as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield lambda rows: _store(rows, f"{outer_folder}/rows-{uuid4().hex}")
        finally:
            _scoped_scratch_folder.reset(token)


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, purpose: str = "_staging"
) -> Iterator[str]:
    """Yield a unique path under `parent` and delete it recursively on exit."""
    folder = f"{parent}/{purpose}-{uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def remove_scratch(spark: SparkSession) -> None:
    """Delete any scratch folders this process created. DataFrames that read from them become invalid."""
    while _owned_scratch_folders:
        file_system, path = _resolve_hadoop_path(spark, _owned_scratch_folders.pop())
        file_system.delete(path, True)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared folder and reading it back.

    The result survives executor loss, has no lineage, and its size is known to the planner.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "rows"), partition_by)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily size tasks for CSV deliveries, which are mostly small files that are expensive to parse.

    By default, Spark starts one task per folder when listing, assumes an open cost of 4 MB per file, and
    assigns 128 MB of a large file to a single task.
    """
    conf = spark._jconf
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(
            min(conf.filesOpenCostInBytes(), _BYTES_TO_OPEN_A_FILE)
        ),
        "spark.sql.files.maxPartitionBytes": str(
            min(conf.filesMaxPartitionBytes(), _BYTES_TO_PARSE_IN_A_TASK)
        ),
    }
    return configured(spark, settings)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_file_entry(spark: SparkSession, location: str) -> FileEntry:
    file_system, path = _resolve_hadoop_path(spark, location)
    return _to_file_entry(file_system.getFileStatus(path))


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the size of a file in bytes, or None for a folder."""
    entry = get_file_entry(spark, location)
    return None if entry.is_dir else entry.size_bytes


def get_folder_size(spark: SparkSession, location: str) -> FolderSize:
    """Return the file count and total size under a folder, including marker files such as _SUCCESS."""
    file_system, path = _resolve_hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_entries(spark: SparkSession, folder: str, *patterns: str) -> list[FileEntry]:
    """List glob matches under a folder. Unlike Spark's file sources, this includes folders and empty files."""
    (file_system, _), jvm = _resolve_hadoop_path(spark, folder), spark._jvm
    to_hadoop_path = jvm.org.apache.hadoop.fs.Path
    to_scala_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    statuses = jvm.scala.collection.mutable.ArrayBuffer()
    for pattern in patterns:
        if (
            matches := file_system.globStatus(
                to_hadoop_path(f"{escape_glob(folder)}/{pattern}")
            )
        ) is not None:
            statuses.addAll(to_scala_seq(matches))
    if (count := statuses.size()) <= _FEW_ENTRIES:
        return [_to_file_entry(statuses.apply(index)) for index in range(count)]
    getters = ("getPath", "isDirectory", "getLen", "getModificationTime")
    raw_entries = zip(
        *(_map_statuses_in_jvm(spark, statuses, getter) for getter in getters),
        strict=True,
    )
    return [
        FileEntry(path, is_dir == "true", int(size), int(modified))
        for path, is_dir, size, modified in raw_entries
    ]


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a newly written file to its final path, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a single file, overwriting any existing file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a file written by `write_text_file`, returning an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark)}/{_OWN_NAME}"
    _owned_scratch_folders.add(folder)
    return _scoped_scratch_folder.get() or folder


def _to_file_entry(status: Any) -> FileEntry:
    return FileEntry(
        status.getPath().toString(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )


def _map_statuses_in_jvm(spark: SparkSession, statuses: Any, getter: str) -> list[str]:
    """Call a getter on each FileStatus and return the results as strings. The loop runs in the JVM."""
    lang = spark._jvm.java.lang
    method = lang.Class.forName("org.apache.hadoop.fs.FileStatus").getMethod(
        getter, None
    )
    handle = lang.invoke.MethodHandles.publicLookup().unreflect(method)
    function = lang.invoke.MethodHandleProxies.asInterfaceInstance(
        lang.Class.forName("scala.Function1"), handle
    )
    return statuses.map(function).mkString("\0").split("\0")


def _store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
