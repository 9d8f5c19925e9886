"""Encode and decode WARC response records and the revisit records that deduplicate their payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from lakehaul.llm.zip_directory import CorruptArchiveError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Capture:
    """The fields that identify a WARC record. The page ID is stored in an extension header."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target_uri(self) -> str:
        """The URL with whitespace and control characters percent-encoded for safe use in a header."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or "about:blank"
        )

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url} {self.digest}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no `payload`, only the size and digest of the original payload.

    The payload is the HTTP body with chunked transfer encoding removed. Its `content_encoding` is not decoded.
    """

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    payload: bytes | None
    status: int | None
    content_type: str | None
    content_encoding: str | None


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a response record as a gzip member. If `original` is given, encode a revisit with no payload instead."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([b"WARC/1.1", header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        4,
        mtime=0,
    )


def decode_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record, validating any payload against its declared SHA-256 digest."""
    try:
        data = zlib.decompress(data, wbits=31) if data.startswith(_GZIP_MAGIC) else data
    except zlib.error as error:
        raise CorruptArchiveError(
            f"a record cannot be decompressed: {error}"
        ) from error
    headers, rest = _split_headers(data)
    block_length = _parse_int(headers.get("content-length"))
    if (
        not data.startswith(b"WARC/")
        or block_length is None
        or block_length > len(rest)
    ):
        raise CorruptArchiveError("the index does not point at a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, body = (
        _split_headers(rest[:block_length]) if is_http else ({}, rest[:block_length])
    )

    status_match = _STATUS_LINE.match(rest) if is_http else None
    content_type = (http_headers if is_http else headers).get("content-type")
    content_fields = (
        status_match and int(status_match[1]),
        content_type,
        http_headers.get("content-encoding"),
    )
    id_fields = (
        _parse_int(headers.get("page-id")),
        _target_uri(data, headers),
        headers.get("warc-type", ""),
    )
    expected_digest = _parse_sha256_digest(headers.get("warc-payload-digest", ""))
    if headers.get("warc-type") == "revisit":
        refers_to = _parse_int(headers.get("refers-to-page-id"))
        return Record(
            *id_fields,
            _parse_int(http_headers.get("content-length")),
            expected_digest,
            refers_to,
            None,
            *content_fields,
        )
    payload = (
        _decode_chunked_body(body)
        if http_headers.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )
    digest = hashlib.sha256(payload).hexdigest()
    # Some crawlers compute the digest over the raw body, including the chunk framing.
    if (
        expected_digest not in (None, digest)
        and expected_digest != hashlib.sha256(body).hexdigest()
    ):
        raise CorruptArchiveError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
    return Record(*id_fields, len(payload), digest, None, payload, *content_fields)


def _target_uri(record: bytes, headers: dict[str, str]) -> str | None:
    """Return the record's URL, stripping the enclosing angle brackets that WARC 1.0 allows."""
    url = headers.get("warc-target-uri")
    return (
        re.sub(r"^<(.*)>$", r"\1", url)
        if url and record.startswith(b"WARC/1.0")
        else url
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if it is truncated or the crawler already decoded it."""
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, pos):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        pos = end + 2
    return body


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_sha256_digest(header_value: str) -> str | None:
    """Normalize a hex or Base32 SHA-256 digest to hex. Return None for other algorithms."""
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm not in ("sha256", "sha-256"):
        return None
    return (
        value
        if len(value) == 64
        else base64.b32decode(value.upper().ljust(56, "=")).hex()
    )
