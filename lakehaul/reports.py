"""Audit reports built from a lake's run journal, version logs and file listing."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from lakehaul.audits import files, runs, schemas, versions
from lakehaul.audits.lineage import trace_lineage
from lakehaul.lake.inventory import Inventory, list_lake_files
from lakehaul.lake.root import Lake
from lakehaul.plans.compaction import pack_files
from lakehaul.plans.duration import predict_durations, get_run_durations


class LakeMetadata:
    """The five metadata tables used by the audits. Each is loaded on first access and cached."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.now = lake.now()
        self.expired_before = self.now - lake.retention.version_age
        self.orphaned_before = self.now - lake.retention.orphan_age
        self.keep_versions = lake.retention.keep_versions
        self.file_bytes = lake.settings.target_file_bytes

    @cached_property
    def runs(self) -> DataFrame:
        return self._lake.journal.load_runs(self._lake.retention.silent_run_age)

    @cached_property
    def columns(self) -> DataFrame:
        return self._lake.journal.source_columns()

    @cached_property
    def versions(self) -> DataFrame:
        return self._inventory.table_versions()

    @cached_property
    def used(self) -> DataFrame:
        return self._inventory.version_files(self.listed)

    @cached_property
    def listed(self) -> DataFrame:
        return list_lake_files(self._lake)

    @cached_property
    def _inventory(self) -> Inventory:
        return Inventory(self._lake)

    def files(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the file listing, the table versions and the files those versions reference.

        The logs are read before the listing so that a concurrent commit cannot make a file appear missing.
        """
        logs = self.versions, self.used
        return self.listed, *logs

    def folders(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Like `files`, but aggregated by data directory, since versions only record sizes at that level."""
        listed_df, committed_df = self._inventory.folder_sizes(self.listed)
        return listed_df, self.versions, committed_df

    def flagged_versions(self) -> DataFrame:
        return versions.flag_expired(
            self.versions, self.expired_before, self.keep_versions
        )


REPORTS: dict[str, Callable[[LakeMetadata], DataFrame]] = {
    "runs": lambda lake: lake.runs,
    "freshness": lambda lake: runs.audit_freshness(lake.runs, lake.now),
    "overlaps": lambda lake: runs.find_overlapping_runs(lake.runs, lake.now),
    "connection-peaks": lambda lake: runs.compute_peak_connections(lake.runs, lake.now),
    "durations": lambda lake: predict_durations(
        get_run_durations(lake.runs), get_run_durations(lake.runs)
    ),
    "conditions": lambda lake: runs.resolve_run_conditions(lake.runs),
    "mistyped-placeholders": lambda lake: runs.find_mistyped_placeholders(lake.runs),
    "name-collisions": lambda lake: runs.find_name_collisions(lake.runs),
    "column-names": lambda lake: schemas.audit_column_names(lake.columns),
    "column-types": lambda lake: schemas.audit_column_types(lake.columns),
    "schema-drift": lambda lake: schemas.find_schema_drift(lake.runs, lake.columns),
    "versions": LakeMetadata.flagged_versions,
    "lineage": lambda lake: trace_lineage(lake.versions),
    "restore-points": lambda lake: versions.find_restore_points(
        lake.runs, lake.versions
    ),
    "row-counts": lambda lake: versions.audit_row_counts(lake.runs, lake.versions),
    "storage": lambda lake: files.summarize_storage_by_class(
        *lake.files(), lake.file_bytes
    ),
    "compaction-plan": lambda lake: pack_files(
        files.get_current_files(lake.versions, lake.used), lake.file_bytes
    ),
    "freed-files": lambda lake: files.find_freed_files(
        lake.flagged_versions(), lake.used
    ),
    "orphan-files": lambda lake: files.find_orphan_files(
        *lake.files(), lake.orphaned_before
    ),
    "missing-files": lambda lake: files.find_missing_files(*lake.folders()),
    "staging": lambda lake: files.audit_staged_batches(lake.listed, lake.runs),
}


def run_report(lake: Lake, name: str) -> DataFrame:
    """Run one of `REPORTS` against the lake's current state, using its retention policy and target file size."""
    return REPORTS[name](LakeMetadata(lake))
