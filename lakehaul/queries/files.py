"""Reports on the lake's files. These queries read only the metadata logs and the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehaul.audits import files
from lakehaul.lake.maintenance import Retention, remove_lake_orphan_files
from lakehaul.lake.writer import TARGET_FILE_BYTES
from lakehaul.plans.compaction import pack_files
from lakehaul.queries.billing import NOW, read_tables
from lakehaul.queries.runs import RUNS_WITH_TARGET_SQL
from lakehaul.queries.versions import EXPIRE_VERSIONS_SQL

_LISTING_AND_LOGS = ("lake_files", "table_versions", "version_files")

USED_AND_LISTED_FILES_SQL = f"""
WITH used AS (SELECT *, ltrim(file_path[instr(file_path, ':') + 1:], '/') AS file_key
              FROM version_files JOIN ({EXPIRE_VERSIONS_SQL}) USING (version_id)),
listed AS (SELECT *, ltrim(file_path[instr(file_path, ':') + 1:], '/') AS file_key FROM lake_files)
"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each table's current files into compaction groups of at most 128 MiB."""
    current_files = files.get_current_files(
        *read_tables(spark, data_dir, "table_versions", "version_files")
    )
    return pack_files(current_files, TARGET_FILE_BYTES)


def freed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files that would become unreferenced if version expiration ran now."""
    logs = read_tables(spark, data_dir, "table_versions", "version_files")
    return files.find_files_freed_by_expiry(*logs, NOW - Retention().version_age)


FREED_FILES_SQL = f"""{USED_AND_LISTED_FILES_SQL}
SELECT file_key, max(size_bytes) AS size_bytes, count(DISTINCT version_id) AS n_versions,
       max(version_id) AS last_version_id
FROM used WHERE file_key NOT IN (SELECT file_key FROM used WHERE NOT expired)
GROUP BY file_key
"""


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run orphan cleanup for the whole lake, returning unreferenced table files older than three days."""
    return remove_lake_orphan_files(
        *read_tables(spark, data_dir, *_LISTING_AND_LOGS),
        NOW - Retention().orphan_age,
        dry_run=True,
    )


ORPHAN_FILES_SQL = f"""{USED_AND_LISTED_FILES_SQL}
SELECT file_path, target_name, size_bytes, modified_at FROM listed
WHERE area = 'table' AND modified_at < TIMESTAMPTZ '2024-03-12 12:00:00+00'
  AND file_key NOT IN (SELECT file_key FROM used)
"""


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data files of retained versions that are missing or have the wrong size."""
    return files.find_missing_files(*read_tables(spark, data_dir, *_LISTING_AND_LOGS))


MISSING_FILES_SQL = f"""{USED_AND_LISTED_FILES_SQL}
SELECT version_id, used.file_path, used.target_name,
       IF(count(listed.file_key) = 0, 'missing', 'wrong_size') AS problem,
       used.size_bytes AS expected_bytes, max(listed.size_bytes) AS found_bytes, recency_rank = 1 AS is_current
FROM used LEFT JOIN listed ON used.file_key = listed.file_key
GROUP BY version_id, used.file_path, used.target_name, used.size_bytes, recency_rank
HAVING count(*) FILTER (listed.size_bytes = used.size_bytes) = 0
"""


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's storage usage by file class: current, history, staging or unused."""
    return files.summarize_storage_by_class(
        *read_tables(spark, data_dir, *_LISTING_AND_LOGS), TARGET_FILE_BYTES
    )


LAKE_STORAGE_REPORT_SQL = f"""{USED_AND_LISTED_FILES_SQL}
SELECT target_name,
       CASE WHEN file_key IN (SELECT file_key FROM used WHERE recency_rank = 1) THEN 'current'
            WHEN file_key IN (SELECT file_key FROM used) THEN 'history'
            WHEN area = 'staging' THEN 'staging' ELSE 'unused' END AS file_class,
       count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 134217728) AS undersized_files
FROM listed GROUP BY 1, 2
"""


def stale_staging_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged batches, flagging as stale those from killed or unpublished runs rather than running loads."""
    return files.audit_staged_batches(
        *read_tables(spark, data_dir, "lake_files", "load_runs")
    )


STALE_STAGING_BATCHES_SQL = f"""
SELECT *, NOT EXISTS (SELECT 1 FROM ({RUNS_WITH_TARGET_SQL}) r
                      WHERE r.target_name = b.target_name AND outcome = 'running' AND started_at <= last_written)
          AS is_stale
FROM (SELECT target_name, regexp_replace(file_path, '/?[^/]*$', '') AS batch_folder, count(*) AS n_files,
             sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_written,
             bool_or(string_split(file_path, '/')[-1] = '_SUCCESS') AS is_complete
      FROM lake_files WHERE area = 'staging' GROUP BY 1, 2) b
"""
