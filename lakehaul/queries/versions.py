"""Reports on the lake's table version log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehaul.audits import versions
from lakehaul.audits.lineage import trace_lineage
from lakehaul.lake.maintenance import Retention
from lakehaul.queries.billing import NOW, read, read_tables
from lakehaul.queries.runs import RUNS_WITH_TARGET_SQL


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the table versions that would expire now under the default retention policy."""
    retention = Retention()
    version_log = read(spark, data_dir, "table_versions").select(
        "version_id", "target_name", "committed_at"
    )
    return versions.flag_expired(
        version_log, NOW - retention.version_age, retention.keep_versions
    )


EXPIRE_VERSIONS_SQL = """
SELECT version_id, target_name, committed_at,
       row_number() OVER (PARTITION BY target_name ORDER BY version_id DESC) AS recency_rank,
       recency_rank > 1 AND committed_at < TIMESTAMPTZ '2024-03-15 11:59:00+00' AS expired
FROM table_versions
"""


def versions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version to restore to roll back each load."""
    return versions.find_restore_points(
        *read_tables(spark, data_dir, "load_runs", "table_versions")
    )


VERSIONS_AS_OF_SQL = f"""
SELECT r.run_id, r.target_name, version_id, committed_at, n_rows
FROM ({RUNS_WITH_TARGET_SQL}) r
LEFT JOIN table_versions v ON v.target_name = r.target_name AND committed_at <= started_at
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY committed_at DESC, version_id DESC) = 1
"""


def publish_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each full overwrite published more rows than it read, or far fewer than the previous version."""
    return versions.audit_row_counts(
        *read_tables(spark, data_dir, "load_runs", "table_versions")
    )


PUBLISH_COUNT_AUDIT_SQL = """
SELECT version_id, target_name, n_rows, rows_read, n_rows - rows_read AS surplus_rows, previous_rows,
       n_rows::HUGEINT * 2 < previous_rows AS shrank
FROM (SELECT *, lag(n_rows) OVER (PARTITION BY target_name ORDER BY version_id) AS previous_rows FROM table_versions)
LEFT JOIN load_runs USING (run_id)
WHERE operation = 'replace'
"""


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version back to its full load and flag whether it is in the current version's lineage."""
    return trace_lineage(read(spark, data_dir, "table_versions"))


VERSION_LINEAGE_SQL = """
WITH RECURSIVE linked AS (
    SELECT v.*, p.version_id AS parent
    FROM table_versions v LEFT JOIN table_versions p
      ON p.version_id = v.base_version_id AND p.target_name = v.target_name AND p.version_id < v.version_id),
down AS (
    SELECT version_id, target_name, version_id AS root_version_id, 0::BIGINT AS depth,
           base_version_id IS NOT NULL AS is_broken
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.version_id, l.target_name, root_version_id, depth + 1, is_broken
    FROM down JOIN linked l ON l.parent = down.version_id),
up AS (
    SELECT max(version_id) AS version_id FROM linked GROUP BY target_name
    UNION ALL
    SELECT parent FROM up JOIN linked USING (version_id) WHERE parent IS NOT NULL)
SELECT *, version_id IN (SELECT version_id FROM up) AS feeds_current FROM down
"""
