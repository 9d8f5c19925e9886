"""Reports on the load run log and the source schemas recorded by each run."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.audits import runs, schemas
from lakehaul.functions.dates import relative_date
from lakehaul.functions.times import utc_date
from lakehaul.plans.duration import predict_durations, get_run_durations
from lakehaul.queries.billing import NOW, read, read_tables

TRAINING_ENDS = datetime(2024, 2, 15, tzinfo=UTC)

RUNS_WITH_TARGET_SQL = """
SELECT *, lower(database_name) || '_' || lower(schema_name) || '_' || lower(table_name) AS target_name FROM load_runs
"""


def relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four calendar anchors and selected offsets from them for each run date."""
    date_offsets = {
        "day_before": ("yesterday", 0),
        "month_start": ("month_start", 0),
        "year_start": ("year_start", 0),
        "back_3d": ("today", -3),
        "ahead_2d": ("today", 2),
        "month_start_back_1d": ("month_start", -1),
        "year_start_ahead_59d": ("year_start", 59),
    }
    run_dates = read(spark, data_dir, "load_runs").select(
        "run_id", utc_date("started_at").alias("run_date")
    )
    return run_dates.withColumns(
        {
            name: relative_date(*offset, F.col("run_date"))
            for name, offset in date_offsets.items()
        }
    )


RELATIVE_DATES_SQL = """
SELECT run_id, make_timestamp(epoch_us(started_at))::DATE AS run_date, run_date - 1 AS day_before,
       date_trunc('month', run_date)::DATE AS month_start, date_trunc('year', run_date)::DATE AS year_start,
       run_date - 3 AS back_3d, run_date + 2 AS ahead_2d,
       month_start - 1 AS month_start_back_1d, year_start + 59 AS year_start_ahead_59d
FROM load_runs
"""


def resolve_load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved filter condition that each run sent to its source."""
    return runs.resolve_run_conditions(read(spark, data_dir, "load_runs"))


def mistyped_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled date placeholders that were sent to a source unresolved, per target table."""
    return runs.find_mistyped_placeholders(read(spark, data_dir, "load_runs"))


MISTYPED_PLACEHOLDERS_SQL = f"""
SELECT target_name, typed, count(*) AS n_runs, count(*) FILTER (outcome = 'ok') AS n_ok, max(started_at) AS last_started
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(conds, '[{{][^{{}}]*[}}]'))) AS typed
      FROM ({RUNS_WITH_TARGET_SQL}))
WHERE NOT regexp_full_match(typed[2:-2], '(hoje|ontem|inicio_mes|inicio_ano)([+-][0-9]+d)?')
GROUP BY target_name, typed
"""


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source tables that map to the same target name, so their loads overwrite each other."""
    return runs.find_name_collisions(read(spark, data_dir, "load_runs"))


TARGET_NAME_COLLISIONS_SQL = f"""
SELECT lower(server_name) AS server_name, lower(database_name) AS database_name, lower(schema_name) AS schema_name,
       lower(table_name) AS table_name, target_name, count(*) OVER (PARTITION BY target_name) AS n_sources,
       count(*) AS n_runs, max(started_at) AS last_started
FROM ({RUNS_WITH_TARGET_SQL})
GROUP BY 1, 2, 3, 4, 5
QUALIFY n_sources > 1
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that ran concurrently against the same target table."""
    return runs.find_overlapping_runs(read(spark, data_dir, "load_runs"), NOW)


TIMED_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, coalesce(ended_at, IF(outcome = 'running', TIMESTAMPTZ '2024-03-15 12:00:00+00', NULL)) AS stopped_at
    FROM ({RUNS_WITH_TARGET_SQL}) WHERE stopped_at > started_at)
"""
OVERLAPPING_RUNS_SQL = f"""{TIMED_RUNS_SQL}
SELECT a.run_id, a.target_name, count(*) - 1 AS n_overlaps,
       (sum(b.cores) FILTER (b.started_at <= a.started_at))::BIGINT AS connections_at_start
FROM runs a JOIN runs b ON a.target_name = b.target_name AND a.started_at < b.stopped_at AND b.started_at < a.stopped_at
GROUP BY 1, 2
HAVING count(*) > 1
"""


def source_connection_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent load connections to each source server."""
    return runs.compute_peak_connections(read(spark, data_dir, "load_runs"), NOW)


SOURCE_CONNECTION_PEAKS_SQL = f"""{TIMED_RUNS_SQL},
starts AS (
    SELECT a.run_id, lower(a.server_name) AS server_name, a.started_at, sum(b.cores)::BIGINT AS connections
    FROM runs a JOIN runs b
      ON lower(a.server_name) = lower(b.server_name) AND b.started_at <= a.started_at AND a.started_at < b.stopped_at
    GROUP BY 1, 2, 3)
SELECT server_name, make_timestamp(epoch_us(started_at))::DATE AS run_date, count(*) AS n_runs,
       max(connections) AS peak_connections, first(started_at ORDER BY connections DESC, started_at) AS peak_at
FROM starts GROUP BY 1, 2
"""


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables that missed their daily load, and count failed or killed runs since the last successful load."""
    return runs.audit_freshness(read(spark, data_dir, "load_runs"), NOW)


TABLE_FRESHNESS_SQL = f"""
SELECT target_name, count(*) AS n_runs, last_loaded,
       count(*) FILTER (outcome IN ('failed', 'killed') AND coalesce(started_at > last_loaded, true)) AS broken_since,
       coalesce(last_loaded < TIMESTAMPTZ '2024-03-14 12:00:00+00', true) AS is_overdue
FROM (SELECT *, max(ended_at) FILTER (outcome = 'ok' AND publish) OVER (PARTITION BY target_name) AS last_loaded
      FROM ({RUNS_WITH_TARGET_SQL}))
GROUP BY target_name, last_loaded
"""


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for recent runs, using a model trained on earlier runs."""
    run_durations = get_run_durations(read(spark, data_dir, "load_runs"))
    is_training = F.col("started_at") < TRAINING_ENDS
    return predict_durations(
        run_durations.where(is_training), run_durations.where(~is_training)
    )


def lake_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its lake name and flag name collisions."""
    return schemas.audit_column_names(read(spark, data_dir, "source_columns"))


LAKE_COLUMN_NAMES_SQL = """
SELECT run_id, column_no, column_name, lower(column_name) AS lake_name,
       count(*) OVER (PARTITION BY run_id, lower(column_name)) > 1 AS collides
FROM source_columns
"""


def source_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its lake type and flag lossy conversions."""
    return schemas.audit_column_types(read(spark, data_dir, "source_columns"))


SOURCE_TYPE_AUDIT_SQL = r"""
SELECT run_id, column_no,
       CASE WHEN name IN ('int', 'bigint', 'smallint', 'date') THEN name
            WHEN name = 'bit' THEN 'boolean'
            WHEN name = 'money' THEN 'decimal(19,4)'
            WHEN regexp_full_match(cleaned, 'decimal\([0-9]+,[0-9]+\)') THEN cleaned
            WHEN name IN ('char', 'nchar', 'varchar', 'nvarchar', 'uniqueidentifier', 'xml') THEN 'string'
            WHEN name IN ('datetime', 'datetime2', 'time') THEN 'timestamp_ntz'
            WHEN name = 'datetimeoffset' THEN 'timestamp'
            WHEN name IN ('geometry', 'geography') THEN 'binary' END AS lake_type,
       IF(lake_type IS NULL, NULL,
          name = 'datetimeoffset' OR cleaned IN ('datetime2', 'datetime2(7)', 'time', 'time(7)')) AS loses_detail
FROM (SELECT *, replace(lower(source_type), ' ', '') AS cleaned, split_part(cleaned, '(', 1) AS name
      FROM source_columns)
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were added, were dropped or changed type between consecutive loads of a source."""
    return schemas.find_schema_drift(
        *read_tables(spark, data_dir, "load_runs", "source_columns")
    )


SCHEMA_DRIFT_SQL = """
WITH typed AS (
    SELECT run_id, lower(column_name) AS lake_name, arg_min(replace(lower(source_type), ' ', ''), column_no) AS kind
    FROM source_columns GROUP BY ALL),
pairs AS (
    SELECT run_id, lag(run_id) OVER (
        PARTITION BY lower(server_name), lower(database_name), lower(schema_name), lower(table_name)
        ORDER BY started_at, run_id) AS previous_run_id
    FROM load_runs WHERE run_id IN (SELECT run_id FROM typed) QUALIFY previous_run_id IS NOT NULL),
earlier AS (SELECT pairs.*, lake_name, kind AS old_type FROM pairs JOIN typed ON typed.run_id = previous_run_id),
later AS (SELECT pairs.*, lake_name, kind AS new_type FROM pairs JOIN typed ON typed.run_id = pairs.run_id)
SELECT run_id, lake_name, previous_run_id,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change_type,
       old_type, new_type
FROM earlier FULL JOIN later USING (run_id, previous_run_id, lake_name)
WHERE old_type IS DISTINCT FROM new_type
"""
