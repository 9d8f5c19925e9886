"""Table maintenance: compaction, version expiry and orphan file cleanup.

Unreferenced files are deleted only if the current run wrote them. Files from earlier runs or other
programs are never deleted: each is recorded in one Parquet removal list under the table's
`_removals` folder, for the storage owner's own deletion tool.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from lakehaul.audits.files import find_orphan_files
from lakehaul.functions.times import as_utc
from lakehaul.lake.inventory import Inventory, list_table_files
from lakehaul.lake.table import LakeTable
from lakehaul.lake.writer import (
    SizeStats,
    WriteSettings,
    build_part_file_glob,
    write_parquet,
)
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.scratch import materialize

if TYPE_CHECKING:
    from lakehaul.lake.root import Lake

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retention:
    """Retention policy for versions and orphan files. `orphan_age` must exceed the longest-running write.

    A load that has staged no batch for `silent_run_age` is reported as killed, and its staging folder as stale.
    """

    version_age: timedelta = timedelta(minutes=1)
    keep_versions: int = 1
    orphan_age: timedelta = timedelta(days=3)
    silent_run_age: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.keep_versions < 1:
            raise ValueError("a table must keep at least one version")


@dataclass(frozen=True)
class CompactionResult:
    """The table's file, byte and row counts before and after compaction."""

    before: SizeStats
    after: SizeStats


@dataclass(frozen=True)
class CleanupResult:
    """Counts of unreferenced files that were deleted, added to `removal_list`, or already pending in earlier lists."""

    files_removed: int = 0
    files_listed: int = 0
    removal_list: str | None = None
    files_waiting: int = 0


@dataclass(frozen=True)
class ExpiryResult:
    """The expired version numbers and the cleanup result for files that only those versions referenced."""

    versions: tuple[int, ...]
    files: CleanupResult


@dataclass(frozen=True)
class MaintenanceReport:
    """The results of the three steps of `maintain`."""

    compaction: CompactionResult
    expiry: ExpiryResult
    orphans: CleanupResult


def maintain(table: LakeTable, rewrite_all: bool = True) -> MaintenanceReport:
    """Compact the table, expire old versions, then remove orphan files.

    Compaction runs first so that expiry can release the files it makes obsolete.
    """
    compaction = compact(table, rewrite_all)
    now = table.lake.now()
    retention = table.lake.retention
    expiry = expire(table, now - retention.version_age, retention.keep_versions)
    return MaintenanceReport(
        compaction, expiry, remove_orphan_files(table, now - retention.orphan_age)
    )


def compact(table: LakeTable, rewrite_all: bool = True) -> CompactionResult:
    """Rewrite the current files to the table's target file size, committing a new version with the same rows.

    No shuffle is needed: the scan bin-packs small files and splits large ones into one task per output file.
    If `rewrite_all` is false, only segments whose files average under half the target size are rewritten, which
    suits routine maintenance of very large tables. Concurrent streaming appends are left untouched. Raises
    `DamagedTable` if the files' row count differs from the committed row count.
    """
    base = table.version()
    target_bytes = base.settings.target_file_bytes
    to_compact, unchanged = base.divide(
        lambda segment: rewrite_all or segment.size.has_small_files(target_bytes)
    )
    if not rewrite_all and sum(segment.size.n_files for segment in to_compact) < 2:
        return CompactionResult(base.size, base.size)
    df = table.scan(
        base, to_compact, _create_compaction_session(table.spark, target_bytes)
    )
    return CompactionResult(
        base.size, table.swap("compact", base, unchanged, df, same_rows=True).size
    )


def expire(table: LakeTable, older_than: datetime, keep: int = 1) -> ExpiryResult:
    """Expire versions committed before `older_than`, except the latest `keep`.

    Expired versions become unreadable, and files that only they referenced are cleaned up.
    """
    if keep < 1:
        raise ValueError("a table must keep at least one version")
    candidates = map(table.log.read, table.log.retained()[:-keep])
    expiring = [
        old_version
        for old_version in candidates
        if old_version.committed_at < as_utc(older_than)
    ]
    if not expiring:
        return ExpiryResult((), CleanupResult())

    # A writer killed just after its commit may have left the catalog pointing at a version that is about to expire.
    table.register()
    for old_version in expiring:
        table.log.expire(old_version.number)
    unreferenced = {
        segment for old_version in expiring for segment in old_version.segments
    }
    unreferenced -= {
        segment for version in table.history() for segment in version.segments
    }
    storage = table.lake.storage
    removed = {
        segment for segment in unreferenced if storage.discard(table.path_of(segment))
    }

    n_listed, removal_list = 0, None
    if remaining := {
        segment
        for segment in unreferenced - removed
        if storage.exists(table.path_of(segment))
    }:
        file_glob = build_part_file_glob(segment.stamp for segment in remaining)
        files_df = table.spark.read.load(
            list(map(table.path_of, remaining)), "binaryFile", pathGlobFilter=file_glob
        )
        files_df = files_df.selectExpr("path AS file_path", "length AS size_bytes")
        n_listed, removal_list = _write_removal_list(table.lake, table.folder, files_df)
    cleanup = CleanupResult(
        sum(segment.size.n_files for segment in removed), n_listed, removal_list
    )
    return ExpiryResult(tuple(old_version.number for old_version in expiring), cleanup)


def remove_orphan_files(
    table: LakeTable, older_than: datetime, dry_run: bool = False
) -> CleanupResult:
    """Clean up table files written before `older_than` that no retained version references.

    A dry run deletes nothing and adds them all to the removal list.
    """
    listing_df = list_table_files(table)
    inventory = Inventory(table.lake, [table])
    orphans_df = find_orphan_files(
        listing_df,
        inventory.table_versions(),
        inventory.version_files(listing_df),
        older_than,
    )
    return _clean_up_unused_files(
        table.lake, table.folder, orphans_df.select("file_path", "size_bytes"), dry_run
    )


def remove_lake_orphan_files(
    lake_files: DataFrame,
    table_versions: DataFrame,
    version_files: DataFrame,
    older_than: datetime,
    *,
    dry_run: bool = True,
    lake: Lake | None = None,
) -> DataFrame:
    """Clean up and return the orphan files of all tables, using a listing such as an object store inventory.

    This is the lake-wide equivalent of `remove_orphan_files`. The listing must be no newer than the
    version logs. A dry run only finds the files and does not require `lake`.
    """
    orphans_df = find_orphan_files(
        lake_files, table_versions, version_files, older_than
    )
    if dry_run:
        return orphans_df
    if lake is None:
        raise ValueError("name the lake whose files are to be cleared away")
    orphans_df = materialize(orphans_df)
    _clean_up_unused_files(
        lake, lake.storage.root, orphans_df.select("file_path", "size_bytes")
    )
    return orphans_df


def _clean_up_unused_files(
    lake: Lake, folder: str, unused_df: DataFrame, dry_run: bool = False
) -> CleanupResult:
    """Delete the unused files that this run wrote under `folder`, and add the rest to a removal list there."""
    storage = lake.storage
    owned_paths = [] if dry_run else storage.made_under(folder)
    owned_df = create_local_dataframe(
        lake.spark, enumerate(owned_paths), "own_index bigint, file_path string"
    )
    joined_df = unused_df.join(owned_df, "file_path", "left")
    # Files from other runs all fall in the null group, so the collect is bounded by the number of owned paths.
    counts_by_index = dict(joined_df.groupBy("own_index").count().collect())

    n_remaining = counts_by_index.pop(None, 0)
    n_listed, removal_list = 0, None
    if n_remaining:
        n_listed, removal_list = _write_removal_list(
            lake, folder, joined_df.where("own_index IS NULL").drop("own_index")
        )
    n_removed = storage.discard_files([owned_paths[index] for index in counts_by_index])
    return CleanupResult(n_removed, n_listed, removal_list, n_remaining - n_listed)


def _write_removal_list(
    lake: Lake, folder: str, files_df: DataFrame
) -> tuple[int, str | None]:
    """Write files not already listed to a new removal list under `folder`. Return their count and the list's path."""
    storage = lake.storage
    table_glob = f"{storage.root}/tables/*" if folder == storage.root else folder
    if existing_lists := [
        *storage.matches(f"{storage.root}/_removals/*"),
        *storage.matches(f"{table_glob}/_removals/*"),
    ]:
        files_df = files_df.join(
            lake.spark.read.schema("file_path string").parquet(*existing_lists),
            "file_path",
            "anti",
        )
    removal_list = storage.new_folder(f"{folder}/_removals")
    n_listed = SizeStats.of(
        write_parquet(files_df, storage, removal_list, WriteSettings())
    ).n_rows
    if not n_listed:
        storage.discard(removal_list)
        return 0, None
    _log.warning(
        "%d unused files remain; they are listed in %s", n_listed, removal_list
    )
    return n_listed, removal_list


def _create_compaction_session(
    spark: SparkSession, partition_bytes: int
) -> SparkSession:
    """Return a copy of the session that scans files in partitions of `partition_bytes`. The original is unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if defaults.get(name) != value
    }
    settings |= {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
