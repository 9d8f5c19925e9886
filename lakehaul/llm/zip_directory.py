"""Locate the members of a ZIP file by parsing its central directory, with ZIP64 support."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from lakehaul.errors import LakehaulError

STORED, DEFLATED = 0, 8
_READ_BYTES = 2**20
# The signature and struct layout of each record type. Unused fields are skipped.
_EOCD_RECORD = b"PK\x05\x06", struct.Struct("<12xLLH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD_RECORD = b"PK\x06\x06", struct.Struct("<40xQQ")
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xLLLHHH8xL")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_MAX_COMMENT_LENGTH = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class CorruptArchiveError(LakehaulError):
    """Raised when an archive is truncated, inconsistent, or in a format that does not support range reads."""


@dataclass(frozen=True)
class Member:
    """A central directory entry. `n_bytes` is the member's compressed size."""

    name: str
    method: int
    crc32: int
    n_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, whose extra field may differ from the central directory's."""
        size = _LOCAL_HEADER[1].size
        return (
            self.header_offset
            + size
            + sum(_unpack_record(_LOCAL_HEADER, file.read_at(size, self.header_offset)))
        )

    def blocks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the decompressed content in blocks and verify its CRC after the last one."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        decompress = (
            zlib.decompressobj(-zlib.MAX_WBITS).decompress
            if self.method == DEFLATED
            else bytes
        )
        start, crc32 = self.data_offset(file), 0
        for bytes_read in range(0, self.n_bytes, _READ_BYTES):
            block = decompress(
                file.read_at(
                    min(_READ_BYTES, self.n_bytes - bytes_read), start + bytes_read
                )
            )
            crc32 = zlib.crc32(block, crc32)
            yield block
        if crc32 != self.crc32:
            raise CorruptArchiveError(f"{self.name} does not match its checksum")


def read_central_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP file using two or three small reads at the end of the file."""
    directory = file.read_at(*_locate_central_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        pos += _CENTRAL_DIRECTORY_HEADER[1].size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        members.append(Member(name, method, crc32, compressed_size, offset))
        pos += name_len + extra_len + comment_len
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_len = min(
        file.size(), _ZIP64_LOCATOR[1].size + _EOCD_RECORD[1].size + _MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The EOCD signature can also appear inside a comment, so only accept a record whose comment ends at EOF.
    pos = max(len(tail) - _EOCD_RECORD[1].size + len(_EOCD_RECORD[0]), 0)
    while (pos := tail.rfind(_EOCD_RECORD[0], 0, pos)) >= 0:
        size, offset, comment_len = _unpack_record(_EOCD_RECORD, tail, pos)
        if pos + _EOCD_RECORD[1].size + comment_len != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR[1].size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
            return _unpack_record(
                _ZIP64_EOCD_RECORD,
                file.read_at(
                    _ZIP64_EOCD_RECORD[1].size,
                    *_unpack_record(_ZIP64_LOCATOR, tail, locator_pos),
                ),
            )
        return size, offset
    raise CorruptArchiveError("the file does not end with a ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    n_zip64_values = values.count(_SEE_ZIP64)
    while n_zip64_values:
        if len(extra) < 4 + 8 * n_zip64_values:
            raise CorruptArchiveError("a directory entry lacks its ZIP64 field")
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_zip64_values}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise CorruptArchiveError(f"expected a ZIP record {signature!r}")
    return layout.unpack_from(data, offset)
