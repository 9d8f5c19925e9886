"""Versioned lake tables: immutable segments (folders of Parquet files) and a log of the segments in each version."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import datetime
from itertools import batched, groupby
from operator import attrgetter
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lakehaul.errors import (
    CommitConflict,
    DamagedTable,
    NameCollision,
    SchemaMismatch,
    UnknownVersion,
)
from lakehaul.functions.names import encode_portable_name, quoted
from lakehaul.functions.times import as_utc
from lakehaul.lake.catalog import create_version_view
from lakehaul.lake.versions import Segment, Version, VersionLog, new_id
from lakehaul.lake.writer import (
    SizeStats,
    WriteSettings,
    build_part_file_glob,
    write_parquet,
)
from lakehaul.operators.frames import create_local_dataframe, select_columns
from lakehaul.operators.joins import KeySet

if TYPE_CHECKING:
    from lakehaul.lake.root import Lake

Segments = tuple[Segment, ...]

_log = logging.getLogger(__name__)
# A task rewriting one full file may exceed the target size by this factor, to avoid writing a tiny second file.
_REWRITE_SLACK = 1.25
_MAX_RETRIES = 3
_REGISTRATION_LOCK = threading.Lock()


class StreamBatch(NamedTuple):
    """Identifies a streaming micro-batch. It is recorded in the version so that replays can be detected."""

    stream_id: str
    batch_id: int


class LakeTable:
    """A table in a lake. Each change commits a new version, and earlier versions are retained until they expire."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.spark = lake.spark
        self.name = name.lower()
        self.folder = f"{lake.storage.root}/tables/{encode_portable_name(self.name)}"
        self.data_folder = f"{self.folder}/data"
        self.catalog_name = (
            lake.namespace
            and f"{quoted(lake.namespace)}.{quoted(encode_portable_name(self.name))}"
        )
        self.log = VersionLog(lake.storage, f"{self.folder}/_log")

    def exists(self) -> bool:
        return self.log.newest() is not None

    def history(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        return [self.log.read(number) for number in self.log.retained()]

    def version(
        self, number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Return version `number`, the latest version committed at or before `as_of`, or by default the current one."""
        if number is not None and as_of is not None:
            raise ValueError("give a version number or a time, not both")
        head = self.log.newest()
        if head is None:
            raise UnknownVersion(f"table {self.name} has no versions")
        if as_of is not None:
            number = self._number_as_of(as_utc(as_of), head)
        if number is None or number == head.number:
            return head
        if not self.log.is_retained(number):
            raise UnknownVersion(
                f"version {number} of {self.name} is unknown or has expired"
            )
        return self.log.read(number)

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read a version, resolved as in `LakeTable.version`. Later commits do not affect the result."""
        return self.scan(self.version(version, as_of))

    def snapshot(self) -> tuple[Version, DataFrame]:
        """Return the current version and its rows, for a read-modify-write that uses this version as its base."""
        base = self.version()
        return base, self.scan(base)

    def scan(
        self,
        version: Version,
        segments: Segments | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        """Read a version, or only the given `segments` of it. Unrelated files in their folders are ignored."""
        session = session or self.spark
        segments = version.segments if segments is None else segments
        if not segments:
            return create_local_dataframe(session, [], version.schema)
        file_glob = build_part_file_glob(segment.stamp for segment in segments)
        return session.read.schema(version.schema).parquet(
            *map(self.path_of, segments), pathGlobFilter=file_glob
        )

    def path_of(self, segment: Segment) -> str:
        return f"{self.data_folder}/{segment.folder}"

    def has_applied(self, batch: StreamBatch) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been committed."""
        head = self.log.newest()
        return (
            head is not None
            and head.stream_batches.get(batch.stream_id, -1) >= batch.batch_id
        )

    def check_source(self, source_name: str | None) -> None:
        """Raise `NameCollision` if the table was loaded from a different source."""
        head = source_name and self.log.newest()
        if (
            head
            and head.source_name
            and head.source_name.lower() != source_name.lower()
        ):
            raise NameCollision(
                f"{self.name} holds {head.source_name}; loading {source_name} would overwrite it"
            )

    def create(self, schema: StructType) -> Version:
        """Create an empty table if it does not exist, and return its current version."""
        return (
            self._commit_after(None, "create", _normalize_schema(schema), ())
            or self.version()
        )

    def replace(
        self,
        df: DataFrame,
        *,
        row_bytes: float | None = None,
        source_name: str | None = None,
        run_id: int | None = None,
    ) -> Version:
        """Create the table, or overwrite its data and schema.

        Concurrent overwrites each commit their own version, and the last commit becomes current. A table
        loaded from one source rejects loads from another source that maps to the same table name.
        """
        self.check_source(source_name)
        schema = _normalize_schema(df.schema)
        if (
            row_bytes is None
            and (previous := self.log.newest())
            and previous.schema == schema
        ):
            row_bytes = previous.size.row_bytes
        segments = self._write(df, self.lake.settings, row_bytes)
        while True:
            head = self.log.newest()
            if version := self._commit_after(
                head,
                "replace",
                schema,
                segments,
                source_name=source_name,
                run_id=run_id,
            ):
                return version

    def append(self, df: DataFrame, *, batch: StreamBatch | None = None) -> Version:
        """Append `df`, which must match the table's schema. No existing data file is read or rewritten."""
        head = self.version()
        self._check_schema(df, head, may_grow=False)
        new_segments = self._write(df, head.settings, head.size.row_bytes)
        while not (
            version := self._commit_after(
                head, "append", head.schema, head.segments + new_segments, head, batch
            )
        ):
            head = self.version()
            self._check_schema(df, head, may_grow=False)
        return version

    def rewrite(
        self,
        operation: str,
        row_filter: Column | KeySet,
        transform: Callable[[DataFrame], DataFrame],
        *,
        base: Version | None = None,
        batch: StreamBatch | None = None,
    ) -> Version:
        """Apply a copy-on-write change, rewriting only the affected segments.

        `row_filter` is a predicate or key set selecting the rows to update or delete. `transform`
        receives all rows of the segments containing a match and returns their replacement, including
        any inserted rows. It may append columns to the schema.

        A change computed from a specific version passes it as `base`, and raises `CommitConflict` if
        that version is no longer current. Without `base`, conflicts are retried up to `_MAX_RETRIES` times.
        """

        def attempt_rewrite(version: Version) -> Version:
            folders = self._folders_holding(version, row_filter)
            affected, unchanged = version.divide(
                lambda segment: segment.folder in folders
            )
            return self.swap(
                operation,
                version,
                unchanged,
                transform(self.scan(version, affected)),
                batch=batch,
            )

        if base:
            return attempt_rewrite(base)
        for _ in range(_MAX_RETRIES):
            with suppress(CommitConflict):
                return attempt_rewrite(self.version())
        return attempt_rewrite(self.version())

    def swap(
        self,
        operation: str,
        base: Version,
        unchanged_segments: Segments,
        df: DataFrame,
        *,
        batch: StreamBatch | None = None,
        same_rows: bool = False,
    ) -> Version:
        """Commit the `unchanged_segments` of `base` together with `df` as the next version.

        Raises `CommitConflict` on a concurrent commit. `same_rows` declares that `df` holds exactly the remaining
        rows of `base`: the row count is then validated, and concurrent appends do not conflict.
        """
        self._check_schema(df, base, may_grow=True)
        row_bytes = base.size.row_bytes and base.size.row_bytes / _REWRITE_SLACK
        head = base
        new_segments = self._write(df, base.settings, row_bytes)
        n_rows = sum(
            segment.size.n_rows for segment in unchanged_segments + new_segments
        )
        if same_rows and n_rows != base.size.n_rows:
            self._discard(new_segments)
            raise DamagedTable(
                f"the files of {self.name} hold {n_rows} rows, but {base.size.n_rows} were committed"
            )
        while head is base or (same_rows and head.extends(base)):
            segments = (
                unchanged_segments + new_segments + head.segments[len(base.segments) :]
            )
            if version := self._commit_after(
                head, operation, _normalize_schema(df.schema), segments, head, batch
            ):
                return version
            head = self.version()
        self._discard(new_segments)
        raise CommitConflict(
            f"{self.name} changed after version {base.number}; run the {operation} again"
        )

    def rollback(self, number: int) -> Version:
        """Commit a new version with the rows and schema of an earlier one. No data is copied."""
        while True:
            head = self.version()
            target = self.version(number)
            if version := self._commit_after(
                head, "rollback", target.schema, target.segments, target
            ):
                return version

    def register(self) -> None:
        """Point the table's catalog view at its current version. Called automatically on commit."""
        if not self.catalog_name:
            return
        with _REGISTRATION_LOCK:
            self.lake.create_namespace()
            registered_number = None
            while (current := self.version()).number != registered_number:
                create_version_view(
                    self.spark, self.catalog_name, current, self.data_folder
                )
                registered_number = current.number

    def _number_as_of(self, timestamp: datetime, head: Version) -> int:
        """Return the number of the version that was current at `timestamp`.

        Expired versions are included, so that time travel to one fails instead of returning the wrong version.
        """
        for number in range(head.number, 0, -1):
            if self.log.read(number).committed_at <= timestamp:
                return number
        raise UnknownVersion(f"{self.name} has no version from {timestamp} or before")

    def _folders_holding(
        self, version: Version, row_filter: Column | KeySet
    ) -> set[str]:
        """Return the folders containing rows that match `row_filter`, reading only the columns it needs."""
        if not version.segments:
            return set()
        df = self.scan(version).selectExpr("*", "_metadata.file_path AS _file")
        if isinstance(row_filter, KeySet):
            matched_df = row_filter.matching(
                select_columns(df, [*row_filter.columns, "_file"])
            )
        else:
            matched_df = df.where(row_filter)
        folders_df = matched_df.selectExpr(
            "substring_index(substring_index(_file, '/', -2), '/', 1)"
        ).distinct()
        return {folder for (folder,) in folders_df.collect()}

    def _check_schema(self, df: DataFrame, version: Version, may_grow: bool) -> None:
        actual = _normalize_schema(df.schema).fields
        expected = version.schema.fields
        if (actual[: len(expected)] if may_grow else actual) != expected:
            raise SchemaMismatch(
                f"{self.name} is {version.schema.simpleString()}, not {df.schema.simpleString()}"
            )

    def _write(
        self, df: DataFrame, settings: WriteSettings, row_bytes: float | None
    ) -> Segments:
        """Write `df` to new, uncommitted segments of bounded size. All of them are deleted on failure."""
        storage = self.lake.storage
        temp_folder = storage.new_folder(self.data_folder)
        segments = []
        try:
            files = sorted(
                write_parquet(df, storage, temp_folder, settings, row_bytes),
                key=attrgetter("stamp"),
            )
            for write_id, file_group in groupby(files, attrgetter("stamp")):
                for segment_files in batched(file_group, settings.files_per_folder):
                    folder = storage.new_folder(self.data_folder)
                    segments.append(
                        Segment(
                            folder.rpartition("/")[2],
                            write_id,
                            len(df.columns),
                            SizeStats.of(segment_files),
                        )
                    )
                    storage.move_files(
                        [file.name for file in segment_files], temp_folder, folder
                    )
        except BaseException:
            self._discard(segments)
            raise
        finally:
            storage.discard(temp_folder)
        return tuple(segments)

    def _discard(self, segments: Iterable[Segment]) -> None:
        for segment in segments:
            self.lake.storage.discard(self.path_of(segment))

    def _commit_after(
        self,
        head: Version | None,
        operation: str,
        schema: StructType,
        segments: Segments,
        base: Version | None = None,
        batch: StreamBatch | None = None,
        *,
        source_name: str | None = None,
        run_id: int | None = None,
    ) -> Version | None:
        """Commit the version after `head`, derived from `base`. Return None if another writer committed first."""
        stream_batches = dict(head.stream_batches) if head else {}
        if batch:
            stream_batches[batch.stream_id] = batch.batch_id
        version = Version(
            target_name=self.name,
            number=head.number + 1 if head else 1,
            version_id=max(new_id(), head.version_id + 1 if head else 0),
            base_version_id=base.version_id if base else None,
            operation=operation,
            committed_at=self.lake.now(),
            size=sum((segment.size for segment in segments), SizeStats()),
            schema=schema,
            settings=base.settings if base else self.lake.settings,
            segments=segments,
            source_name=source_name or (head.source_name if head else None),
            run_id=run_id,
            stream_batches=stream_batches,
        )
        if not self.log.add(version):
            return None
        _log.info(
            "%s: %s committed as version %d, %d rows",
            self.name,
            operation,
            version.number,
            version.size.n_rows,
        )
        self.register()
        return version


def _normalize_schema(schema: StructType) -> StructType:
    """Return a nullable schema with only column names and types, as a Parquet scan reports it."""
    return StructType(
        [StructField(column.name, column.dataType) for column in schema.toNullable()]
    )
