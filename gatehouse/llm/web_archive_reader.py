"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

A package holds its WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes under
`indexes/`. One task per package reads the ZIP central directory and streams the indexes to map each
capture to a byte range in the package. Those ranges are then repartitioned, so large packages are read in
parallel, and filtering on the index skips records that do not match.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.llm import zip_directory
from gatehouse.llm.files import list_files, open_file
from gatehouse.llm.tasks import Batches, map_partitions, choose_partition_count
from gatehouse.llm.warc_records import GZIP_WINDOW_BITS, parse_record, payload_digest
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_CAPTURES_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 << 20
# Records that start in the same offset bucket of this size are fetched with a single range read.
_RANGE_READ_BYTES = 1 << 20

_CAPTURE_SCHEMA = "package STRING, member STRING, position BIGINT, length BIGINT, url STRING, timestamp STRING, mime STRING"
_RECORD_SCHEMA = (
    "package STRING, member STRING, position BIGINT, record_id STRING, record_type STRING, url STRING, "
    "refers_to STRING, fields MAP<STRING, STRING>, http_head BINARY, payload BINARY, payload_digest STRING, "
    "problem STRING"
)


def list_captures(
    spark: SparkSession, location: str, pattern: str = "*.wacz"
) -> DataFrame:
    """List the index entries of all packages at or under `location`, with each record's `position` and `length`.

    Raises an error naming the package if it has no ZIP directory or index, or if its index references a
    missing or ZIP-compressed WARC file, because not all of its records could be located.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))

    def read_indexes(batches: Batches) -> Batches:
        for package_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            try:
                for captures in batched(
                    _iter_captures(package_path), _CAPTURES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(captures), schema)
            except (ValueError, KeyError, EOFError) as error:
                raise ValueError(
                    f"cannot read the package {package_path}: {error!r}"
                ) from error

    return map_partitions(
        list_files(spark, location, pattern), read_indexes, _CAPTURE_SCHEMA
    )


def read_records(
    spark: SparkSession,
    location: str,
    predicate: Column | None = None,
    pattern: str = "*.wacz",
) -> DataFrame:
    """Return one row per WARC record, optionally filtered by a `predicate` on the `list_captures` columns.

    `fields` holds the WARC headers keyed by lowercase name. `payload` is the content after the HTTP headers
    (empty for revisit records), and `payload_digest` is computed from it. A corrupt record produces a row
    with its location and the error in `problem`. Records listed in multiple indexes are deduplicated.
    """
    captures_df = list_captures(spark, location, pattern)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    filtered_df = captures_df if predicate is None else captures_df.where(predicate)
    filtered_df = materialize(
        filtered_df.select("package", "member", "position", "length")
    )

    def fetch_records(batches: Batches) -> Batches:
        captures = (capture for batch in batches for capture in batch.to_pylist())
        for package_path, package_captures in groupby(captures, itemgetter("package")):
            with open_file(package_path) as file:
                for _, bucket_captures in groupby(
                    package_captures, itemgetter("stretch")
                ):
                    yield pa.RecordBatch.from_pylist(
                        _read_record_range(file, list(bucket_captures)), schema
                    )

    n_partitions = choose_partition_count(
        spark, filtered_df.agg(F.sum("length")).first()[0] or 0, _BYTES_PER_TASK
    )
    ranges_df = (
        filtered_df.withColumn(
            "stretch", F.floor(F.col("position") / _RANGE_READ_BYTES)
        )
        .repartition(n_partitions, "package", "stretch")
        .distinct()
        .sortWithinPartitions("package", "position")
    )
    return map_partitions(ranges_df, fetch_records, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the record each revisit refers to, across all packages.

    `original` is null for non-revisit records and unmatched references. `records_df` is scanned multiple times.
    """
    revisits_df, non_revisits_df = (
        records_df.where(null_check("refers_to"))
        for null_check in (F.isnotnull, F.isnull)
    )
    originals_df = non_revisits_df.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    resolved_df = join_lookup(revisits_df, originals_df, ["refers_to"], "left")
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


def _iter_captures(package_path: str) -> Iterator[dict[str, Any]]:
    with open_file(package_path) as file:
        members = zip_directory.read_directory(file)
        indexes = [
            name
            for name in members
            if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError("it has no index")

        @cache
        def get_data_offset(name: str) -> int:
            if name not in members or members[name].method != zip_directory.STORED:
                raise ValueError(
                    f"{name} is absent, or compressed by ZIP and so closed to range reads"
                )
            return zip_directory.data_offset(file, members[name])

        for index in indexes:
            chunks = zip_directory.stream_member(file, members[index])
            for line in _iter_lines(
                zip_directory.inflate(chunks, GZIP_WINDOW_BITS)
                if index.endswith(".gz")
                else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    _, timestamp, entry_json = line.decode().split(" ", 2)
                    entry = json.loads(entry_json)
                    member = f"archive/{entry['filename'].removeprefix('archive/')}"
                    byte_range = {
                        "position": get_data_offset(member) + int(entry["offset"]),
                        "length": int(entry["length"]),
                    }
                    yield entry | byte_range | {
                        "package": package_path,
                        "member": member,
                        "timestamp": timestamp,
                    }


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_range(
    file: pa.NativeFile, captures: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    start = min(captures[0]["position"], file.size())
    end = min(
        max(capture["position"] + capture["length"] for capture in captures),
        file.size(),
    )
    data = memoryview(file.read_at(end - start, start))
    return [
        capture
        | _record_to_row(
            bytes(data[capture["position"] - start :][: capture["length"]])
        )
        for capture in captures
    ]


def _record_to_row(data: bytes) -> dict[str, Any]:
    try:
        record = parse_record(data)
    except ValueError as error:
        return {"problem": str(error)}
    return record._asdict() | {
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
        "refers_to": record.fields.get("warc-refers-to"),
        "payload_digest": payload_digest(record.payload),
    }
