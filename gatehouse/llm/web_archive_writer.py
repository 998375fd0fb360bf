"""Archive web pages as WARC records in ZIP packages (WACZ), deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import json
import re
import string
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.files import create_output_folder, publish
from gatehouse.llm.tasks import Batches, map_partitions, slice_batches, workspace
from gatehouse.llm.warc_records import build_record, payload_digest
from gatehouse.scaling.joins import join_lookup

PAGE_ID_FIELD = "WARC-Page-ID"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HOST_AND_PATH = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")

Page = dict[str, Any]


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    pages_per_package: int = 50_000,
    compression_level: int = 1,
) -> DataFrame:
    """Write `pages` (page_id, url, html) as WACZ packages in a new directory; return `package` and `n_records`.

    The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at least
    `min_revisit_bytes`, the lowest page id gets a response record and the rest get revisit records referencing it.
    A missing URL defaults to `urn:page:<id>`, and characters that are invalid in a URL are percent-encoded.
    Rows with a null id are dropped. Duplicate rows are written as identical records.
    """
    spark, output_dir = pages.sparkSession, create_output_folder(
        pages.sparkSession, output_dir
    )
    page_id = F.col("page_id")
    payload = F.col("payload")
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    payloads = pages.where(page_id.isNotNull()).select(
        page_id.cast("bigint"),
        F.coalesce(
            F.nullif("url", F.lit("")),
            F.concat(F.lit("urn:page:"), page_id.cast("string")),
        ).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("content", F.sha2(payload, 256))

    def write_partition(batches: Batches) -> Batches:
        page_iter = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for package_index, first_page in enumerate(page_iter):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}-{package_index:04d}.wacz"
            with publish(path) as file, zipfile.ZipFile(file, "w") as package:
                package_pages = chain(
                    [first_page], islice(page_iter, pages_per_package - 1)
                )
                n_records = _write_package_contents(
                    package, package_pages, capture_time, compression_level
                )
            yield pa.record_batch({"package": [path], "n_records": [n_records]})

    with workspace(spark) as persist_result:
        originals = (
            payloads.where(F.octet_length(payload) >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.min(F.struct(page_id, "url")).alias("original"),
                F.max(page_id).alias("last_id"),
            )
            .where("original.page_id < last_id")
        )
        with_originals = join_lookup(
            payloads, originals.drop("last_id"), ["content"], "left"
        )
        sorted_pages = with_originals.sortWithinPartitions(page_id, "content", "url")
        return persist_result(
            map_partitions(
                sorted_pages, write_partition, "package STRING, n_records BIGINT"
            )
        )


def _write_package_contents(
    package: zipfile.ZipFile,
    pages: Iterable[Page],
    capture_time: datetime,
    compression_level: int,
) -> int:
    """Stream the records into the package, add the index, page list and manifest, and return the record count."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            fields, block = _build_fields_and_block(page, date)
            record = build_record(fields, block, compression_level)
            url = fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "mime": (
                    "warc/revisit" if fields["WARC-Type"] == "revisit" else "text/html"
                ),
                "status": "200",
                "digest": fields["WARC-Payload-Digest"],
                "length": len(record),
                "offset": offset,
                "filename": _WARC_NAME,
            }
            index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n")
            page_entries.append({"id": str(page["page_id"]), "url": url, "ts": date})
            offset += len(record)
            yield record

    resources = [_add_member(package, f"archive/{_WARC_NAME}", generate_records())]
    resources.append(
        _add_member(
            package, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
        )
    )
    resources.append(
        _add_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in page_entries),
        )
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, Any]:
    """Write an uncompressed ZIP member and return its manifest entry."""
    member = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    with package.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }


def _build_fields_and_block(page: Page, date: str) -> tuple[dict[str, str], bytes]:
    original = page["original"]
    http_headers = _HTTP_HEAD.format(len(page["payload"])).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        PAGE_ID_FIELD: str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return fields, http_headers + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], page["content"], date),
        "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_headers


def _record_id(page_id: int, content_hash: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {content_hash} {date}').urn}>"


def _as_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), used as the index sort key."""
    parts = _HOST_AND_PATH.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}".replace("!", "%21")
        if parts
        else quote(url)
    )
