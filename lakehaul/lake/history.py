"""Statistics and diffs for a table's retained versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.lake.table import LakeTable
from lakehaul.operators.compare import diff_rows
from lakehaul.operators.frames import exact_sum, union_all


def compute_version_stats(table: LakeTable, amount: str) -> DataFrame:
    """Compute the column count, row count and sum of `amount` per retained version, to help pick a rollback target.

    The aggregates come from the data files rather than the log, which also verifies that each version is readable.
    """
    current_version = table.version()
    return union_all(
        table.scan(version).agg(
            F.lit(version.number).cast("bigint").alias("version_no"),
            F.lit(version.operation).alias("operation"),
            F.lit(len(version.schema)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            exact_sum(amount).alias(f"{amount}_sum"),
            F.lit(version.number == current_version.number).alias("is_current"),
        )
        for version in table.history()
    )


def diff_versions(table: LakeTable, from_version: int, to_version: int) -> DataFrame:
    """Return the rows removed and added between two versions. Shared segments are not scanned."""
    before = table.version(from_version)
    after = table.version(to_version)
    shared_segments = set(before.segments) & set(after.segments)
    (_, only_before), (_, only_after) = (
        version.divide(shared_segments.__contains__) for version in (before, after)
    )
    return diff_rows(table.scan(before, only_before), table.scan(after, only_after))
