"""Expose a lake's version logs and file listings as DataFrames for the audits in `lakehaul.audits`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.functions.names import decode_portable_name
from lakehaul.functions.paths import file_key
from lakehaul.lake.table import LakeTable
from lakehaul.lake.writer import PART_FILE_PATTERN
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.storage import Storage

if TYPE_CHECKING:
    from lakehaul.lake.root import Lake

_VERSION_SCHEMA = """version_id bigint, target_name string, base_version_id bigint, run_id bigint, committed_at timestamp,
    operation string, size struct<n_rows: bigint>,
    segments array<struct<folder: string, stamp: string, size: struct<n_bytes: bigint>>>"""
_LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


class Inventory:
    """A snapshot of the retained versions of the given tables (all by default), taken at construction."""

    def __init__(self, lake: Lake, tables: Sequence[LakeTable] | None = None):
        self._lake = lake
        logs = [table.log for table in (lake.tables() if tables is None else tables)]
        paths = [log.path(number) for log in logs for number in log.retained()]
        if paths:
            versions_df = lake.spark.read.json(paths, _VERSION_SCHEMA, mode="FAILFAST")
            self._versions = versions_df.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -3) AS table_folder"
            )
        else:
            self._versions = create_local_dataframe(
                lake.spark, [], f"{_VERSION_SCHEMA}, table_folder string"
            )

    def table_versions(self) -> DataFrame:
        """Return one row per retained version."""
        return self._versions.withColumn("n_rows", F.col("size.n_rows")).drop(
            "size", "segments", "table_folder"
        )

    def version_files(self, listing_df: DataFrame) -> DataFrame:
        """Return one row per retained version and file it references in `listing_df`."""
        referenced_df = _with_folder_and_write_id(listing_df).join(
            self._segments(), ["folder", "stamp"]
        )
        return referenced_df.select("version_id", "file_path", "size_bytes")

    def folder_sizes(self, listing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each referenced folder's listed size and its committed size per version, in bytes.

        The `file_path` column holds the folder path.
        """
        tables_root = F.lit(f"{self._lake.storage.root}/tables")
        path = F.concat_ws(
            "/", tables_root, "table_folder", F.lit("data"), "folder"
        ).alias("file_path")
        folders_df = self._segments().select("folder", "stamp", path).distinct()
        listed_df = (
            _with_folder_and_write_id(listing_df)
            .groupBy("folder", "stamp")
            .agg(F.sum("size_bytes").alias("size_bytes"))
        )
        committed_df = self._segments().select(
            "version_id", path, F.col("size.n_bytes").alias("size_bytes")
        )
        return (
            listed_df.join(folders_df, ["folder", "stamp"]).select(
                "file_path", "size_bytes"
            ),
            committed_df,
        )

    def _segments(self) -> DataFrame:
        return self._versions.selectExpr(
            "version_id", "table_folder", "inline(segments)"
        )


def _with_folder_and_write_id(listing_df: DataFrame) -> DataFrame:
    file_name, folder = (
        F.split_part("file_path", F.lit("/"), F.lit(index)) for index in (-1, -2)
    )
    return listing_df.withColumns(
        {"folder": folder, "stamp": F.regexp_extract(file_name, PART_FILE_PATTERN, 1)}
    )


def list_lake_files(lake: Lake) -> DataFrame:
    """List the files in all table and staging folders, each with its `target_name` and `area`."""
    table_files_df = _list_data_files(
        lake.spark, lake.storage, f"{lake.storage.root}/tables", "", "table"
    )
    return table_files_df.unionByName(
        _list_data_files(
            lake.spark, lake.staging_storage, lake.staging_storage.root, "", "staging"
        )
    )


def list_table_files(table: LakeTable) -> DataFrame:
    """List the files in one table's folder, with the same schema as `list_lake_files`."""
    parent, _, folder = table.folder.rpartition("/")
    return _list_data_files(table.spark, table.lake.storage, parent, folder, "table")


def _list_data_files(
    spark: SparkSession, storage: Storage, parent: str, folder: str, area: str
) -> DataFrame:
    """List data files in parallel with Spark, without opening them. Version logs are excluded.

    Spark also skips empty files, `_SUCCESS` markers and files that killed writers left under `_temporary`.
    There are few of those, so they are looked up separately by name.
    """
    skipped_paths = storage.matches(f"{parent}/{folder or '*'}/*/*/_*")
    files_df = create_local_dataframe(spark, [], _LISTING_SCHEMA)
    if storage.exists(f"{parent}/{folder}"):
        scan_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(f"{parent}/{folder}")
        )
        files_df = files_df.union(scan_df.select("path", "length", "modificationTime"))
        skipped_paths += _find_empty_files(scan_df)
    files_df = files_df.union(
        create_local_dataframe(
            spark,
            [file for path in skipped_paths for file in storage.walk(path)],
            _LISTING_SCHEMA,
        )
    )
    target_name = decode_portable_name(
        F.substring_index(F.substr("file_path", F.lit(len(parent) + 2)), "/", 1)
    )
    return files_df.select(
        "file_path",
        target_name.alias("target_name"),
        F.lit(area).alias("area"),
        "size_bytes",
        "modified_at",
    )


def _find_empty_files(scan_df: DataFrame) -> list[str]:
    """Return the paths in a scan's file index that produce no rows. The index stays inside the JVM."""
    spark = scan_df.sparkSession
    jvm_paths = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toSeq()
    jvm_dataset = spark._jsparkSession.createDataset(
        jvm_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    indexed_df = DataFrame(jvm_dataset.toDF(), spark).withColumn(
        "key", file_key("value")
    )
    empty_files_df = indexed_df.join(
        scan_df.select(file_key(F.col("_metadata.file_path")).alias("key")),
        "key",
        "anti",
    )
    return [unquote(row.value) for row in empty_files_df.collect()]
