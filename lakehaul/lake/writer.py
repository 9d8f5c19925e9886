"""Write Parquet files with a configurable codec and target file size."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakehaul.storage import Storage

TARGET_FILE_BYTES = 128 * 2**20
# Reading up to this many footers directly is faster than starting a Spark job.
_MAX_FOOTERS_WITHOUT_JOB = 32
# Files larger than this multiple of the target size are rewritten as smaller files.
_OVERSIZE_FACTOR = 1.5
# Spark puts the write job ID (the "stamp") in every file name, which distinguishes a write's files from orphan files.
PART_FILE_PATTERN = r"^part-[0-9]+-([0-9a-f-]{36})-c[0-9]+[.]([a-z0-9]+[.])?parquet$"


@dataclass(frozen=True)
class WriteSettings:
    """Settings for writing a table's data files.

    `max_writers` caps the number of tasks that publish a load, to avoid saturating a slow link to the object
    store. Set it to None on a large cluster. It never applies to edits or compaction.
    Each folder holds up to `files_per_folder` files, and an edit rewrites every folder it touches.
    """

    codec: str = "zstd"
    level: int = 3
    target_file_bytes: int = TARGET_FILE_BYTES
    max_writers: int | None = 24
    files_per_folder: int = 64

    def __post_init__(self):
        if (
            min(
                self.target_file_bytes,
                self.files_per_folder,
                1 if self.max_writers is None else self.max_writers,
            )
            < 1
        ):
            raise ValueError("file size, folder size and writers must be positive")

    @property
    def table_properties(self) -> dict[str, str]:
        """The settings as Iceberg table properties."""
        return {
            "write.format.default": "parquet",
            "write.parquet.compression-codec": self.codec,
            "write.parquet.compression-level": str(self.level),
            "write.target-file-size-bytes": str(self.target_file_bytes),
        }

    def limit_writers(self, df: DataFrame) -> DataFrame:
        """Coalesce to at most `max_writers` partitions, without a shuffle."""
        return df if self.max_writers is None else df.coalesce(self.max_writers)


class DataFile(NamedTuple):
    """Metadata for a Parquet file. `name` is relative to its folder."""

    name: str
    size_bytes: int
    n_rows: int

    @property
    def stamp(self) -> str:
        return re.match(PART_FILE_PATTERN, self.name)[1]


def build_part_file_glob(job_ids: Iterable[str]) -> str:
    """Build a glob pattern matching the part files written by the given jobs."""
    return (
        "part-*-{"
        + ",".join(sorted(set(job_ids)))
        + "}-c*[0-9].{,zstd.,snappy.,gz.,lz*.,br.}parquet"
    )


@dataclass(frozen=True)
class SizeStats:
    """File, byte and row counts for a set of Parquet files."""

    n_files: int = 0
    n_bytes: int = 0
    n_rows: int = 0

    @classmethod
    def of(cls, files: Collection[DataFile]) -> SizeStats:
        return cls(
            len(files),
            sum(file.size_bytes for file in files),
            sum(file.n_rows for file in files),
        )

    def __add__(self, other: SizeStats) -> SizeStats:
        return SizeStats(
            self.n_files + other.n_files,
            self.n_bytes + other.n_bytes,
            self.n_rows + other.n_rows,
        )

    @property
    def row_bytes(self) -> float | None:
        """The average row size in bytes, or None if there are no rows."""
        return self.n_bytes / self.n_rows if self.n_rows else None

    def has_small_files(self, target_file_bytes: int) -> bool:
        """Return whether the average file size is less than half the target."""
        return 2 * self.n_bytes < self.n_files * target_file_bytes


def write_parquet(
    df: DataFrame,
    storage: Storage,
    folder: str,
    settings: WriteSettings,
    row_bytes: float | None = None,
    marker: bool = False,
) -> list[DataFile]:
    """Write `df` to a new folder without a shuffle and return the non-empty files.

    Spark can only limit files by row count, so hitting the target size requires a `row_bytes` estimate.
    If it is missing or inaccurate, oversized files are rewritten using their measured row size.
    If `marker` is set, a `_SUCCESS` file is added once the write completes.
    """
    files = _write_data_files(df, storage, folder, settings, row_bytes)
    oversized = [
        file
        for file in files
        if file.size_bytes > _OVERSIZE_FACTOR * settings.target_file_bytes
        and file.n_rows > 1
    ]
    if oversized:
        paths = [f"{folder}/{file.name}" for file in oversized]
        rewrite_df = df.sparkSession.read.schema(df.schema).parquet(*paths)
        files = sorted(
            {
                *_write_data_files(
                    rewrite_df,
                    storage,
                    folder,
                    settings,
                    SizeStats.of(oversized).row_bytes,
                )
            }
            - {*oversized}
        )
        storage.record_written(folder, [file.name for file in oversized])
        storage.discard_files(paths)
    if marker:
        storage.create_once(f"{folder}/_SUCCESS", "")
    return files


def _write_data_files(
    df: DataFrame,
    storage: Storage,
    folder: str,
    settings: WriteSettings,
    row_bytes: float | None,
) -> list[DataFile]:
    """Append `df` and list the folder's non-empty files. Row counts come from the files, so task retries cannot inflate them."""
    options = {
        "compression": settings.codec,
        "parquet.compression.codec.zstd.level": settings.level,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "maxRecordsPerFile": (
            int(settings.target_file_bytes / row_bytes) + 1 if row_bytes else 0
        ),
    }
    df.write.options(**options).parquet(folder, mode="append")
    files = storage.parquet_footers(folder, _MAX_FOOTERS_WITHOUT_JOB)
    if files is None:
        written_df = df.sparkSession.read.schema(StructType()).parquet(folder)
        files = (
            written_df.groupBy("_metadata.file_name", "_metadata.file_size")
            .count()
            .collect()
        )
    return [
        DataFile(name, size, n_rows) for name, size, n_rows in sorted(files) if n_rows
    ]
