"""Permanently erase data subjects from lake tables.

A delete alone is not enough, because earlier versions still contain the rows. Erasure runs in two
steps so that in-flight reads can finish in between: first `erase_keys`, then `purge_history`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from lakehaul.lake.edits import delete_keys
from lakehaul.lake.maintenance import (
    CleanupResult,
    ExpiryResult,
    remove_orphan_files,
    expire,
)
from lakehaul.lake.table import LakeTable
from lakehaul.lake.versions import Version
from lakehaul.operators.frames import select_columns
from lakehaul.operators.joins import KeySet


@dataclass(frozen=True)
class ErasureResult:
    """The version that committed the delete, with counts of the rows and distinct keys erased."""

    version: Version
    rows_erased: int
    keys_erased: int


@dataclass(frozen=True)
class PurgeResult:
    """Purge outcome. `is_complete` is false while an earlier version is retained or files are pending removal."""

    expiry: ExpiryResult
    leftovers: CleanupResult
    is_complete: bool


def erase_keys(table: LakeTable, keys: KeySet) -> ErasureResult:
    """Delete all rows matching `keys` in a single commit, and count the erased rows and keys."""
    base_version = table.version()
    n_matched_keys = (
        keys.matching(select_columns(table.scan(base_version), keys.columns))
        .distinct()
        .count()
    )
    version = delete_keys(table, keys, base_version)
    return ErasureResult(
        version, base_version.size.n_rows - version.size.n_rows, n_matched_keys
    )


def purge_history(
    table: LakeTable, erasure_version: Version, grace: timedelta = timedelta(minutes=1)
) -> PurgeResult:
    """Expire versions older than `grace`, and remove all orphan files that predate the erasure.

    Orphan cleanup covers uncommitted uploads, which may also contain erased rows. All writes that
    started before the erasure must therefore have finished before this is called.
    """
    expiry = expire(table, table.lake.now() - grace)
    cleanup = remove_orphan_files(table, erasure_version.committed_at)
    has_pending_files = (
        expiry.files.files_listed or cleanup.files_listed or cleanup.files_waiting
    )
    return PurgeResult(
        expiry,
        cleanup,
        not has_pending_files and table.log.retained()[0] >= erasure_version.number,
    )
