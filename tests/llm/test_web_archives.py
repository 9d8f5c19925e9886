"""All pages and archive corruption in these tests are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lakehaul.llm import web_archives
from lakehaul.llm.warc import Capture, decode_record, encode_record
from lakehaul.llm.web_archives import (
    locate_records,
    read_records,
    write_archives,
    list_committed_packages,
)
from lakehaul.llm.zip_directory import CorruptArchiveError, read_central_directory
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import map_with_lost_tasks, prose, with_conflicting_columns
from tests.support import to_multiset, local_path

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_RESPONSE_METADATA = 200, "text/html; charset=utf-8", None
MEMBERS = {
    "archive/é.warc": b"stored " * 50,
    "indexes/a.cdxj": b"deflated " * 500_000,
    "empty": b"",
}


def build_zip(
    members: dict[str, bytes],
    comment: bytes = b"",
    warc_method: int = zipfile.ZIP_STORED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                warc_method if name.startswith("archive/") else zipfile.ZIP_DEFLATED,
            )
    return buffer.getvalue()


def extract_zip(content: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(content)
    return {
        member.name: b"".join(member.blocks(file))
        for member in read_central_directory(file)
    }


@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + b"x" * 40, b"x" * 65_535])
def test_reads_members_regardless_of_zip_comment(comment):
    assert extract_zip(build_zip(MEMBERS, comment)) == MEMBERS
    assert extract_zip(build_zip({}, comment)) == {}


def test_reads_sizes_and_offsets_from_zip64_records(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content = bytearray(build_zip(MEMBERS))
    assert b"PK\x06\x06" in content
    content[-10:-2] = b"\xff" * 8
    assert extract_zip(bytes(content)) == MEMBERS


def test_rejects_corrupt_package():
    content = build_zip(MEMBERS)
    for corrupted in (
        b"",
        content[:-5],
        content[9:],
        content.replace(b"stored", b"STORED"),
    ):
        with pytest.raises(CorruptArchiveError):
            extract_zip(corrupted)


def test_rejects_corrupt_record():
    capture = Capture(1, "http://example.org/", sha256(b"page").hexdigest())
    record = encode_record(capture, b"page", "2024-01-01T00:00:00Z")
    assert decode_record(record).payload == b"page"
    for corrupted in (
        record[:-9],
        gzip.decompress(record)[:-9],
        gzip.decompress(record).replace(b"\npage", b"\nPAGE"),
    ):
        with pytest.raises(CorruptArchiveError):
            decode_record(corrupted)


CHUNKED_BODY = (
    b"4;note=x\r\nthe \r\nA\r\nwhole\r\npag\r\n1\r\ne\r\n0\r\nTrailer: 1\r\n\r\n"
)
DECODED_BODY = b"the whole\r\npage"
INVALID_CHUNKED_BODIES = [DECODED_BODY, CHUNKED_BODY[:25], b"f" * 40 + b"\r\n"]


@pytest.mark.parametrize(
    ("body", "digested", "payload"),
    [
        (CHUNKED_BODY, DECODED_BODY, DECODED_BODY),
        (CHUNKED_BODY, CHUNKED_BODY, DECODED_BODY),
        *((body,) * 3 for body in INVALID_CHUNKED_BODIES),
    ],
)
def test_decodes_payload_and_metadata_from_chunked_response(body, digested, payload):
    block = (
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: Chunked\r\nContent-Encoding: br\r\n\r\n"
        + body
    )
    headers = [
        "WARC/1.0",
        "WARC-Type: response",
        "WARC-Target-URI: <http://example.org/>",
        f"WARC-Payload-Digest: sha256:{sha256(digested).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    record = decode_record(
        "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )
    assert (record.payload, record.payload_digest) == (
        payload,
        sha256(payload).hexdigest(),
    )
    assert (record.url, record.status, record.content_encoding) == (
        "http://example.org/",
        404,
        "br",
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, as_if_large, tmp_path):
    duplicate_html = "é" * 50
    adversarial_html = "WARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00" * 5
    pages = {
        (7, "http://example.org/7", duplicate_html): ("revisit", 3),
        (3, "http://example.org/3", duplicate_html): ("response", None),
        (3, "http://example.org/tie", duplicate_html): ("response", None),
        (None, None, duplicate_html): ("revisit", 3),
        (None, "http://example.org/no id", prose(1)): ("response", None),
        (4, "http://example.org/4", "x" * 99): ("response", None),
        (5, "http://example.org/5", "x" * 99): ("response", None),
        (6, "http://example.org/\r\nWARC-Type: revisit", adversarial_html): (
            "response",
            None,
        ),
        (-8, "", None): ("response", None),
        (0, "http://example.org/long", prose(2, 600_000)): ("response", None),
    }
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, pages, PAGES_SCHEMA).repartition(2)
    )
    packages = write_archives(pages_df, str(tmp_path / "with space"), package_bytes=900)
    expected = []
    for (page_id, _, html), (record_type, refers_to) in pages.items():
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        expected.append(
            (
                page_id,
                record_type,
                len(payload),
                sha256(payload).hexdigest(),
                refers_to,
                stored_payload,
                *HTML_RESPONSE_METADATA,
            )
        )
    assert to_multiset(
        read_records(locate_records(packages)).drop("url")
    ) == to_multiset(expected)

    assert packages.count() > 2
    for path, n_records in packages.collect():
        with zipfile.ZipFile(local_path(path)) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == n_records
            )


def test_reads_third_party_package_and_skips_filtered_records(spark, tmp_path):
    def build_record(url: str) -> bytes:
        headers = f"warc-type: resource\r\nWARC-Target-URI: {url}\r\nContent-Length: 2"
        return f"WARC/1.0\r\n{headers}\r\n\r\nhi\r\n\r\n".encode()

    def build_index_line(url: str, filename: str, offset: int, data: bytes) -> bytes:
        entry = {
            "url": url,
            "filename": filename,
            "offset": str(offset),
            "length": str(len(data)),
        }
        return gzip.compress(f"key 2024 {json.dumps(entry)}\n".encode())

    uncompressed = build_record("urn:a")
    compressed = gzip.compress(build_record("urn:b"))
    corrupted = b"no record"
    index = build_index_line("urn:broken", "1.warc", 0, corrupted) + build_index_line(
        "urn:a", "1.warc", len(corrupted), uncompressed
    )
    index += build_index_line("urn:b", "2.warc.gz", 0, compressed)
    members = {
        "indexes/index.cdx.gz": index,
        "archive/1.warc": corrupted + uncompressed,
        "archive/2.warc.gz": compressed,
    }
    (tmp_path / "foreign.wacz").write_bytes(build_zip(members))
    (tmp_path / "deflated.wacz").write_bytes(
        build_zip(members, warc_method=zipfile.ZIP_DEFLATED)
    )

    def locate_package_records(filename: str):
        return locate_records(
            create_local_dataframe(
                spark, [(str(tmp_path / filename),), (None,)], "path string"
            )
        )

    records_df = read_records(
        locate_package_records("foreign.wacz").where("url != 'urn:broken'")
    )
    assert to_multiset(records_df.select("url", "payload")) == to_multiset(
        [("urn:a", b"hi"), ("urn:b", b"hi")]
    )
    with pytest.raises(PythonException, match="deflated.wacz: no stored member 1.warc"):
        locate_package_records("deflated.wacz").collect()


def test_ignores_uncommitted_packages_from_lost_tasks(spark, tmp_path, monkeypatch):
    pages_df = spark.range(0, 40, numPartitions=2).selectExpr(
        "id AS page_id", "'urn:page' AS url", "STRING(id) AS html"
    )
    monkeypatch.setattr(web_archives, "map_partitions", map_with_lost_tasks)
    write_archives(pages_df, str(tmp_path))
    packages = list_committed_packages(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*.wacz"))) == 2 * packages.count()
    assert to_multiset(
        read_records(locate_records(packages)).select("page_id")
    ) == to_multiset(spark.range(40))


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages = write_archives(
        create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert packages.collect() == read_records(locate_records(packages)).collect() == []
