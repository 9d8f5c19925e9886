"""Reconcile the files referenced by table versions with the files in storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.audits.runs import with_target_name
from lakehaul.audits.versions import flag_current
from lakehaul.functions.paths import file_key, file_name, parent_folder
from lakehaul.functions.times import as_utc
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize


def _with_file_key(files: DataFrame) -> DataFrame:
    return files.withColumn("file_key", file_key("file_path"))


def _join_version_files(versions: DataFrame, version_files: DataFrame) -> DataFrame:
    """Inner join `version_files` to `versions` on `version_id` and add `file_key`."""
    return _with_file_key(join_lookup(version_files, versions, ["version_id"], "inner"))


def get_current_files(table_versions: DataFrame, version_files: DataFrame) -> DataFrame:
    """Return the files in each table's current version."""
    current_versions = table_versions.groupBy("target_name").agg(
        F.max("version_id").alias("version_id")
    )
    return _join_version_files(current_versions, version_files).select(
        "target_name", "file_path", "size_bytes"
    )


def find_freed_files(
    flagged_versions: DataFrame, version_files: DataFrame
) -> DataFrame:
    """Return files referenced only by `expired` versions. An unexpired version of any table retains a file."""
    file_refs = _join_version_files(
        flagged_versions.select("version_id", "expired"), version_files
    )
    file_stats = file_refs.groupBy("file_key").agg(
        F.expr("max(size_bytes) AS size_bytes"),
        F.expr("count(DISTINCT version_id) AS n_versions"),
        F.expr("max(version_id) AS last_version_id"),
        F.expr("bool_and(expired) AS is_free"),
    )
    return file_stats.where("is_free").drop("is_free")


def find_files_freed_by_expiry(
    table_versions: DataFrame, version_files: DataFrame, older_than: datetime
) -> DataFrame:
    """Return the files that would be freed by expiring all non-current versions committed before `older_than`."""
    is_expired = ~F.col("is_current") & (F.col("committed_at") < as_utc(older_than))
    return find_freed_files(
        flag_current(table_versions).withColumn("expired", is_expired), version_files
    )


def find_orphan_files(
    lake_files: DataFrame,
    table_versions: DataFrame,
    version_files: DataFrame,
    older_than: datetime,
) -> DataFrame:
    """Return files in table folders that no retained version references.

    Only files modified before `older_than` are included, since newer ones may belong to an in-progress write.
    """
    referenced_keys = (
        _join_version_files(table_versions.select("version_id"), version_files)
        .select("file_key")
        .distinct()
    )
    candidates = _with_file_key(
        lake_files.where("area = 'table'").where(
            F.col("modified_at") < as_utc(older_than)
        )
    )
    return join_lookup(candidates, referenced_keys, ["file_key"], "anti").select(
        "file_path", "target_name", "size_bytes", "modified_at"
    )


def find_missing_files(
    lake_files: DataFrame, table_versions: DataFrame, version_files: DataFrame
) -> DataFrame:
    """Return files that are `missing` or have the `wrong_size`, with one row per file and retained version."""
    listing = _with_file_key(lake_files).select("file_key", "size_bytes")
    unmatched_files = materialize(
        join_lookup(
            _with_file_key(version_files), listing.distinct(), listing.columns, "anti"
        )
    )
    actual_sizes = listing.groupBy("file_key").agg(
        F.max("size_bytes").alias("found_bytes")
    )
    versions = flag_current(table_versions.select("version_id", "target_name"))
    return join_lookup(
        join_lookup(unmatched_files, actual_sizes, ["file_key"]),
        versions,
        ["version_id"],
        "inner",
    ).selectExpr(
        "version_id",
        "file_path",
        "target_name",
        "IF(found_bytes IS NULL, 'missing', 'wrong_size') AS problem",
        "size_bytes AS expected_bytes",
        "found_bytes",
        "is_current",
    )


def summarize_storage_by_class(
    lake_files: DataFrame,
    table_versions: DataFrame,
    version_files: DataFrame,
    target_file_bytes: int,
) -> DataFrame:
    """Return file counts and bytes per table and file class: `current`, `history`, `staging` or `unused`.

    Compaction merges undersized current files, version expiry frees history files, and cleanup removes the rest.
    """
    file_refs = _join_version_files(
        flag_current(table_versions).select("version_id", "is_current"), version_files
    )
    referenced_files = file_refs.groupBy("file_key").agg(
        F.bool_or("is_current").alias("is_current")
    )
    file_class_expr = """CASE WHEN is_current THEN 'current' WHEN NOT is_current THEN 'history'
                         WHEN area = 'staging' THEN 'staging' ELSE 'unused' END AS file_class"""
    listing = _with_file_key(lake_files).select(
        "file_key", "target_name", "area", "size_bytes"
    )
    return (
        join_lookup(listing, referenced_files, ["file_key"])
        .groupBy("target_name", F.expr(file_class_expr))
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr(f"count_if(size_bytes < {target_file_bytes:d}) AS undersized_files"),
        )
    )


def audit_staged_batches(lake_files: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Return one row per staged batch, with `is_complete` and `is_stale` flags.

    A batch is stale unless its table has an active run that started at or before the batch's last write.
    """
    batches = (
        lake_files.where("area = 'staging'")
        .groupBy("target_name", parent_folder("file_path").alias("batch_folder"))
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("max(modified_at) AS last_written"),
            F.bool_or(file_name("file_path") == "_SUCCESS").alias("is_complete"),
        )
    )
    active_runs = with_target_name(load_runs.where("outcome = 'running'"))
    earliest_starts = active_runs.groupBy("target_name").agg(
        F.min("started_at").alias("running_since")
    )
    joined = join_lookup(batches, earliest_starts, ["target_name"])
    return joined.withColumn(
        "is_stale", F.expr("(running_since <= last_written) IS NOT TRUE")
    ).drop("running_since")
