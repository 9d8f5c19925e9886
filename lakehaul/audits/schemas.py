"""Audit recorded source schemas for column name collisions, lossy type mappings and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.audits.runs import SOURCE_NAME_PARTS, with_lower_source_names
from lakehaul.functions.names import unicode_lower
from lakehaul.functions.source_types import normalize_type, to_lake_type, is_lossy_type
from lakehaul.operators.joins import join_lookup
from lakehaul.operators.ordered import scan_groups


def audit_column_names(source_columns: DataFrame) -> DataFrame:
    """Return each column's `lake_name` and flag name collisions within a run, which cause the load to fail."""
    normalized = source_columns.select(
        "run_id",
        "column_no",
        "column_name",
        unicode_lower("column_name").alias("lake_name"),
    )
    collisions = (
        normalized.groupBy("run_id", "lake_name")
        .agg(F.expr("count(*) > 1 AS collides"))
        .where("collides")
    )
    return join_lookup(normalized, collisions, ["run_id", "lake_name"]).withColumn(
        "collides", F.isnotnull("collides")
    )


def audit_column_types(source_columns: DataFrame) -> DataFrame:
    """Return each column's `lake_type` and lossy-conversion flag `loses_detail`. Both are null for unknown types."""
    normalized_type = F.col("cleaned")
    mapped_columns = source_columns.withColumn(
        "cleaned", normalize_type("source_type")
    ).withColumn("lake_type", to_lake_type(normalized_type))
    is_lossy = F.when(F.isnotnull("lake_type"), is_lossy_type(normalized_type))
    return mapped_columns.select(
        "run_id", "column_no", "lake_type", is_lossy.alias("loses_detail")
    )


def find_schema_drift(load_runs: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Return columns that were `added`, `dropped` or `retyped` between consecutive runs of a source.

    Runs with no recorded schema are skipped. Names and types are compared case-insensitively.
    """
    runs = with_lower_source_names(load_runs).select(
        "run_id", "started_at", *SOURCE_NAME_PARTS
    )
    adjacent_runs = scan_groups(
        runs.join(source_columns.select("run_id").distinct(), "run_id", "semi"),
        SOURCE_NAME_PARTS,
        ["started_at", "run_id"],
        previous={"run_before": F.col("run_id")},
        following={"run_after": F.col("run_id")},
    ).select("run_id", "run_before", "run_after")
    columns = source_columns.select(
        "run_id",
        "column_no",
        unicode_lower("column_name").alias("lake_name"),
        normalize_type("source_type").alias("type"),
    )
    # Emit each column twice: as the new state for its own run and as the old state for the next run.
    column_states = join_lookup(columns, adjacent_runs, ["run_id"], "inner").selectExpr(
        "lake_name",
        "column_no",
        "type",
        "stack(2, run_id, run_before, true, run_after, run_id, false) AS (later, earlier, is_new)",
    )
    type_pairs = (
        column_states.where("later IS NOT NULL AND earlier IS NOT NULL")
        .groupBy("later", "lake_name", "earlier")
        .agg(
            F.expr("min_by(type, IF(is_new, NULL, column_no)) AS old_type"),
            F.expr("min_by(type, IF(is_new, column_no, NULL)) AS new_type"),
        )
    )
    return type_pairs.where("NOT old_type <=> new_type").selectExpr(
        "later AS run_id",
        "lake_name",
        "earlier AS previous_run_id",
        "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END change_type",
        "old_type",
        "new_type",
    )
