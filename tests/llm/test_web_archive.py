"""Test WACZ packages: round trips, third-party compatibility and simulated corruption."""

import base64
import gzip
import json
import zipfile
from collections import Counter
from hashlib import sha1, sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatehouse.llm import jobs, zip_directory
from gatehouse.llm.files import open_file
from gatehouse.llm.web_archive_reader import (
    list_captures,
    read_records,
    resolve_revisits,
)
from gatehouse.llm.web_archive_writer import write_packages
from tests.llm.support import (
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
)
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"


def create_page_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def build_expected_records(rows):
    first_id_by_html = {}
    for page_id, html in sorted(valid_documents(rows)):
        original_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(sha1(html.encode()).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(html.encode()), digest, *type_and_reference


def write_third_party_package(
    path, archive_method=zipfile.ZIP_STORED, index_name="indexes/index.cdx.gz"
):
    """Write a package of plain WARC 1.0 records with folded headers, one chunked body and a block-gzipped index."""
    bodies = {
        "one": "\r\nplain",
        "two": "Transfer-Encoding: chunked\r\n\r\n3\r\nchu\r\n4;x=y\r\nnked\r\n0\r\n\r\n",
    }
    archive, index = b"", [b"!meta 0 {}\n"]
    for name, body in bodies.items():
        block = f"HTTP/1.1 200 OK\r\n{body}"
        header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://{name}.example/\r\n"
        record = f"{header}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        entry = {
            "url": name,
            "offset": str(len(archive)),
            "length": str(len(record)),
            "filename": "crawl.warc",
        }
        index += [f"example,{name})/ 20250101000000 {json.dumps(entry)}\n".encode()] * 2
        archive += record
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            index_name, b"".join(map(gzip.compress, index)), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/crawl.warc", archive, archive_method)


def test_round_trips_edge_case_pages_and_heavily_duplicated_payload(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *(
            (page_id, "<p>not found</p>", f"http://example.com/{page_id}")
            for page_id in range(300, 100, -1)
        ),
        (1, WARC_LIKE_PAYLOAD, "http://example.com/a b\r\nWARC-Type: revisit"),
        (
            2,
            generate_text(1, 400_000, vocabulary=50),
            "https://www.Example.com/é?q=1#top",
        ),
        (3, "<p>same address</p>", "https://www.Example.com/é?q=1#top"),
        (4, "<p>odd address</p>", "!"),
    ]
    pq.write_table(create_page_table(rows), tmp_path / "pages.parquet")

    assert bag(jobs.archived_pages(spark, str(tmp_path))) == Counter(
        build_expected_records(rows)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(create_page_table([]), tmp_path / "pages.parquet")

    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()


def test_job_returns_expected_records_for_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", ("page_id", "html"))

    assert bag(jobs.archived_pages(spark, sample_dir)) == Counter(
        build_expected_records(rows)
    )


def test_revisits_resolve_across_packages_readable_by_standard_tools(spark, tmp_path):
    rows = [
        (
            page_id,
            "tiny" if page_id % 2 else "long enough",
            f"http://example.com/{page_id}",
        )
        for page_id in range(6)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(create_page_table(rows)))

    written_df = write_packages(
        pages_df, str(tmp_path), min_revisit_bytes=5, pages_per_package=1
    )
    revisits_df = resolve_revisits(
        read_records(spark, str(tmp_path)), "url", "payload"
    ).where("record_type = 'revisit'")

    assert bag(written_df, "n_records") == {(1,): 6}
    assert bag(revisits_df.select("original.*")) == {
        ("http://example.com/0", b"long enough"): 2
    }
    with zipfile.ZipFile(min(tmp_path.glob("*.wacz"))) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            content = package.read(resource["path"])
            assert (resource["hash"], resource["bytes"]) == (
                f"sha256:{sha256(content).hexdigest()}",
                len(content),
            )


def test_reads_third_party_package_with_and_without_index_filter(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl 100%.wacz")

    all_records_df, filtered_df = (
        read_records(spark, str(tmp_path), predicate)
        for predicate in (None, F.col("url") == "two")
    )

    assert collect_as_dict(all_records_df, "url", "payload") == {
        "http://one.example/": b"plain",
        "http://two.example/": b"chunked",
    }
    assert bag(filtered_df, "payload") == {(b"chunked",): 1}


def test_corrupt_record_is_reported_without_affecting_other_records(spark, tmp_path):
    write_packages(
        spark.createDataFrame(
            create_page_table([(1, "first"), (2, "second")])
        ).coalesce(1),
        str(tmp_path),
    )
    (path,) = tmp_path.glob("*.wacz")
    data = bytearray(path.read_bytes())
    data[
        list_captures(spark, str(tmp_path)).agg(F.min("position")).first()[0] + 40
    ] ^= 0xFF
    path.write_bytes(data)

    records_df = read_records(spark, str(tmp_path)).selectExpr(
        "payload", "problem IS NOT NULL"
    )

    assert bag(records_df) == {(None, True): 1, (b"second", False): 1}


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"archive_method": zipfile.ZIP_DEFLATED}, "closed to range reads"),
        ({"index_name": "other"}, "has no index"),
    ],
)
def test_deflated_archive_or_missing_index_raises(spark, tmp_path, fault, message):
    write_third_party_package(tmp_path / "bad.wacz", **fault)

    with pytest.raises(PySparkException, match=f"bad.wacz.*{message}"):
        list_captures(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(tmp_path, monkeypatch, zip64):
    contents = {
        "empty": b"",
        "é/stored": b"PK\x01\x02" * 100,
        "deflated": b"z" * 5_000_000,
        "small": b"x",
    }
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and enough text after it to pass for a record"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )

    with open_file(str(tmp_path / "a.zip")) as file:
        members = zip_directory.read_directory(file)
        extracted = {
            name: b"".join(zip_directory.stream_member(file, member))
            for name, member in members.items()
        }

    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    assert extracted == contents
    assert [member.size for member in members.values()] == list(
        map(len, contents.values())
    )


@pytest.mark.parametrize(
    "content", [b"", b"PK\x05\x06", b"no archive at all, only some text"]
)
def test_missing_central_directory_raises(content):
    with pytest.raises(ValueError, match="no ZIP directory"):
        zip_directory.read_directory(pa.BufferReader(content))
