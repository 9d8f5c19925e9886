"""Write web pages to ZIP-packaged WARC archives and read records by byte range without extracting the ZIP.

Packages follow the WACZ layout: WARC files are stored uncompressed under `archive/`, and CDXJ indexes
under `indexes/` give each record's offset and length. Locating and fetching records are separate steps,
so filtering the index avoids reading unneeded records and many tasks can read one large package in parallel.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.llm.documents import sanitize_text
from lakehaul.llm.files import create_whole, open_random_access, require_empty_folder
from lakehaul.llm.warc import Capture, decode_record, encode_record
from lakehaul.llm.workers import (
    Batches,
    Columns,
    find_equal_runs,
    map_partitions,
    slice_batches,
)
from lakehaul.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_central_directory,
)
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize_as_parquet

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
# Records that start in the same byte range share one read, unless the gap between them exceeds `_LONGEST_GAP`.
_RANGE_BYTES, _LONGEST_GAP = 2 * 2**20, 64 * 2**10
_ROWS_PER_BATCH = 10_000
_RECORDS = """page_id long, url string, record_type string, payload_bytes long, payload_digest string,
    refers_to long, payload binary, status int, content_type string, content_encoding string"""


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write one WARC record per row of `pages_df` (`page_id`, `url`, `html`) to an empty shared `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as the response
    and the rest as revisits. Rows tied for the lowest ID are all responses, and null IDs sort last.
    Null HTML is written as an empty payload and a null URL as `about:blank`. Other columns are ignored.

    Return the same manifest (`path`, `n_records`) as `list_committed_packages`; empty input produces no packages.
    The manifest excludes packages from failed task attempts, so retries do not cause duplicate pages on read.
    """
    folder = require_empty_folder(pages_df.sparkSession, folder)
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        sanitize_text("url"),
        sanitize_text("html").cast("binary"),
    )
    payloads_df = payloads_df.toDF("page_id", "url", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )
    digests_df = materialize_as_parquet(
        payloads_df.where(F.length("payload") >= min_revisit_bytes).drop("payload"),
        "digests",
    )
    original_expr = F.expr(
        "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(original_expr, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    joined_df = join_lookup(
        payloads_df, materialize_as_parquet(originals_df, "originals"), ["digest"]
    )
    write_partition = partial(
        _write_packages,
        folder,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        package_bytes,
    )
    map_partitions(
        joined_df, write_partition, "path string, n_records long"
    ).write.parquet(f"{folder}/packages")
    return list_committed_packages(pages_df.sparkSession, folder)


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of packages that `write_archives` committed to `folder`."""
    return spark.read.parquet(f"{folder}/packages")


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return `path`, `url`, `offset` and `length` for each indexed record of the packages in the `path` column.

    Only ZIP directories and indexes are read. Offsets are relative to the start of the ZIP file. A package with
    no index, or with a ZIP-compressed WARC file, does not support range reads and raises `CorruptArchiveError`.
    """
    n_partitions = int(
        packages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paths_df = packages_df.select("path").dropna().repartition(n_partitions)
    return map_partitions(
        paths_df,
        _locate_record_batches,
        "path string, url string, offset long, length long",
    )


def read_records(locations_df: DataFrame) -> DataFrame:
    """Fetch the records listed by `locate_records`, or any subset, and parse them into `warc.Record` rows."""
    range_id = F.expr(f"offset DIV {_RANGE_BYTES}")
    n_partitions = int(
        locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Set the partition count explicitly: the size of the index rows does not reflect how much data they point to.
    partitioned_df = locations_df.select("path", "offset", "length").repartition(
        n_partitions, "path", range_id
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("path", "offset"), _fetch_records, _RECORDS
    )


def _write_packages(
    folder: str, captured_at: datetime, package_bytes: int, batches: Batches
) -> Iterator[Columns]:
    records = _encode_records(batches, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    for first in records:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        yield [path], [
            _write_package(
                path,
                chain([first], records),
                f"{captured_at:%Y%m%d%H%M%S}",
                package_bytes,
            )
        ]


def _encode_records(batches: Batches, date: str) -> Iterator[tuple[str, bytes]]:
    for batch in slice_batches(batches, "payload"):
        for row in batch.to_pylist():
            capture = Capture(row["page_id"], row["url"], row["digest"])
            original_page = row["original"]
            is_revisit = (
                original_page is not None
                and original_page["page_id"] != capture.page_id
            )
            original = (
                Capture(original_page["page_id"], original_page["url"], capture.digest)
                if is_revisit
                else None
            )
            yield capture.target_uri, encode_record(
                capture, row["payload"], date, original
            )


def _write_package(
    path: str, records: Iterator[tuple[str, bytes]], timestamp: str, package_bytes: int
) -> int:
    """Write records until the package reaches `package_bytes` or the input ends, and return the record count."""
    index_lines = []
    n_bytes = 0
    warc_hash = hashlib.sha256()
    filename = posixpath.basename(_WARC_MEMBER)
    with create_whole(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for url, record in records:
                entry = {
                    "url": url,
                    "filename": filename,
                    "offset": n_bytes,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
                )
                warc_hash.update(record)
                n_bytes += member.write(record)
                if n_bytes >= package_bytes:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
        members = [
            (_WARC_MEMBER, n_bytes, warc_hash),
            (_INDEX_MEMBER, len(index), hashlib.sha256(index)),
        ]
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for name, size, digest in members
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT sort key used by CDXJ indexes, e.g. `org,example)/path`."""
    host, _, rest = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{rest}"


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(path) as file:
            yield file
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{path}: {error}") from error


def _locate_record_batches(batches: Batches) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(path) as file:
            for entries in batched(_iter_index_entries(file), _ROWS_PER_BATCH):
                yield [path] * len(entries), *zip(*entries)


def _iter_index_entries(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    members = read_central_directory(file)
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if not indexes:
        raise CorruptArchiveError("there is no CDXJ index")
    warc_ranges = {
        member.name.removeprefix("archive/"): (member.data_offset(file), member.n_bytes)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    for index in indexes:
        blocks = (
            _gunzip(index.blocks(file))
            if index.name.endswith(".gz")
            else index.blocks(file)
        )
        for line in _iter_lines(blocks):
            if line.startswith(b"!meta "):
                continue
            entry = json.loads(line.split(b" ", 2)[2])
            name = entry["filename"]
            offset = int(entry["offset"])
            length = int(entry["length"])
            start, n_bytes = warc_ranges.get(name.removeprefix("archive/"), (0, 0))
            if not 0 <= offset < offset + length <= n_bytes:
                raise CorruptArchiveError(
                    f"no stored member {name} holds the bytes from {offset} to {offset + length}"
                )
            yield entry.get("url"), start + offset, length


def _gunzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(wbits=31)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from filter(bytes.strip, lines)


def _fetch_records(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for package_slice in find_equal_runs(
            batch["path"].dictionary_encode().indices.to_numpy()
        ):
            rows = batch[package_slice]
            starts = rows["offset"].to_numpy()
            ends = starts + rows["length"].to_numpy()
            n_gaps = np.cumsum(np.append(False, starts[1:] - ends[:-1] > _LONGEST_GAP))
            with _open_package(rows["path"][0].as_py()) as file:
                for read_group in find_equal_runs(starts // _RANGE_BYTES + n_gaps):
                    read_offset = starts[read_group.start]
                    data = file.read_at(
                        ends[read_group].max() - read_offset, read_offset
                    )
                    spans = map(
                        slice,
                        starts[read_group] - read_offset,
                        ends[read_group] - read_offset,
                    )
                    yield tuple(zip(*(decode_record(data[span]) for span in spans)))
