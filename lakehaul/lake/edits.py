"""Row-level table operations, each applied as a single commit.

For Parquet tables, an operation rewrites the affected directories and returns the new version. For Iceberg
tables, it delegates to the catalog and returns None.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from lakehaul.lake.iceberg import IcebergTable
from lakehaul.lake.table import LakeTable, StreamBatch
from lakehaul.lake.versions import Version
from lakehaul.operators.changes import ChangeSet, with_assignments, without_rows
from lakehaul.operators.joins import KeySet

Table = LakeTable | IcebergTable


def delete_where(table: Table, condition: Column) -> Version | None:
    """Delete rows matching `condition`. Rows where it evaluates to null are kept."""
    if isinstance(table, IcebergTable):
        return table.delete(condition)
    return table.rewrite("delete", condition, lambda df: without_rows(df, condition))


def delete_keys(
    table: Table, keys: KeySet, base_version: Version | None = None
) -> Version | None:
    """Delete all rows matching `keys`."""
    if isinstance(table, IcebergTable):
        return table.replace_keys(keys.rows, table.read().where("false"))
    return table.rewrite("delete", keys, keys.others, base=base_version)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> Version | None:
    """Update rows matching `condition`. All assignments are evaluated against the original row."""
    if isinstance(table, IcebergTable):
        return table.update(condition, assignments)
    return table.rewrite(
        "update", condition, lambda df: with_assignments(df, condition, assignments)
    )


def merge_changes(
    table: Table, changes: ChangeSet, batch: StreamBatch | None = None
) -> Version | None:
    """Apply inserts, updates and deletes by key."""
    if isinstance(table, IcebergTable):
        return table.replace_keys(
            changes.keys.rows, changes.written(table.read().columns)
        )
    return table.rewrite("merge", changes.keys, changes.apply, batch=batch)


def overwrite_where(
    table: Table, condition: Column, source_df: DataFrame
) -> Version | None:
    """Replace rows matching `condition` with `source_df`."""
    if isinstance(table, IcebergTable):
        return table.replace_where(condition, source_df)
    return table.rewrite(
        "reload",
        condition,
        lambda df: without_rows(df, condition).unionByName(source_df),
    )


def overwrite_keys(
    table: Table,
    keys: KeySet,
    source_df: DataFrame,
    operation: str,
    base_version: Version | None = None,
) -> Version | None:
    """Replace rows matching `keys` with `source_df`, adding any new columns to the table's schema."""
    if isinstance(table, IcebergTable):
        return table.replace_keys(keys.rows, source_df)
    return table.rewrite(
        operation,
        keys,
        lambda df: keys.others(df).unionByName(source_df, allowMissingColumns=True),
        base=base_version,
    )
