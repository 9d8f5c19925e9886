"""Publish the valid rows of an extract that may contain dirty reads, and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakehaul.lake.table import LakeTable
from lakehaul.lake.versions import Version
from lakehaul.operators.dirty_reads import split_valid_and_rejected


def publish_valid_rows(
    extract_df: DataFrame,
    target: LakeTable,
    quarantine: LakeTable,
    keys: Sequence[str],
    parent_df: DataFrame,
    orphan_reason: str = "no_parent",
) -> tuple[Version, Version]:
    """Overwrite `target` with the rows that pass `split_valid_and_rejected`, and `quarantine` with the rest.

    The quarantine table is committed first, so rows are never silently dropped from the target.
    """
    valid_df, rejected_df = split_valid_and_rejected(
        extract_df, keys, parent_df, orphan_reason
    )
    quarantine_version = quarantine.replace(rejected_df)
    return target.replace(valid_df), quarantine_version
