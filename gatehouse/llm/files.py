"""Helpers for writing binary files to shared storage and reading byte ranges from Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gatehouse.scaling.storage import exists, get_folder_size, qualify_path


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create an output folder and return its qualified path. Raise `FileExistsError` if it already contains files."""
    if exists(spark, location) and get_folder_size(spark, location).files:
        raise FileExistsError(f"{location} already holds files")
    qualified_path = qualify_path(spark, location)
    file_system, path = _resolve_filesystem(qualified_path)
    file_system.create_dir(path)
    return qualified_path


def list_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Recursively list the `path` and `length` of non-empty files matching a glob pattern, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(location).select("path", "length").where("length > 0")


def file_exists(address: str) -> bool:
    file_system, path = _resolve_filesystem(address)
    return file_system.get_file_info(path).is_file


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`. Raise `EOFError` if the file is too short."""
    data = file.read_at(size, offset)
    if len(data) != size:
        raise EOFError(f"the file ends within bytes {offset} to {offset + size}")
    return data


@contextmanager
def publish(address: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, then rename the file to `address` on success.

    A failed task leaves no partial output visible to readers, and a retried task writes the same file.
    """
    file_system, path = _resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:") or "://" not in address:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", address)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))
