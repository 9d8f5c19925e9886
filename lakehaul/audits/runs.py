"""Audit the run log for name collisions, overlapping runs and stale tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.dates import (
    count_placeholders,
    extract_mistyped_placeholders,
    resolve_condition_column,
)
from lakehaul.functions.names import target_name, unicode_lower
from lakehaul.functions.times import as_utc, utc_date
from lakehaul.operators.frames import repartition_if_small
from lakehaul.operators.joins import join_lookup
from lakehaul.operators.ordered import scan_groups
from lakehaul.scratch import materialize

SOURCE_NAME_PARTS = ["server_name", "database_name", "schema_name", "table_name"]


def with_target_name(load_runs: DataFrame) -> DataFrame:
    """Add `target_name`, the lake table that each run loads."""
    return load_runs.withColumn(
        "target_name", target_name("database_name", "schema_name", "table_name")
    )


def with_lower_source_names(load_runs: DataFrame) -> DataFrame:
    """Lowercase the source name columns for case-insensitive comparison."""
    return load_runs.withColumns(
        {part: unicode_lower(part) for part in SOURCE_NAME_PARTS}
    )


def resolve_run_conditions(load_runs: DataFrame) -> DataFrame:
    """Return each run's source filter condition, with placeholders resolved for its UTC start date."""
    condition = F.col("conds")
    runs = load_runs.select("run_id", "conds", utc_date("started_at").alias("run_date"))
    return repartition_if_small(runs).select(
        "run_id",
        resolve_condition_column(condition, F.col("run_date")).alias("resolved_conds"),
        count_placeholders(condition).alias("n_placeholders"),
    )


def find_mistyped_placeholders(load_runs: DataFrame) -> DataFrame:
    """Return each target's invalid placeholders, such as `{hoje-3}`, which were sent to the source unresolved.

    The database may treat one as a literal and silently return the wrong rows, so `n_ok` counts the
    runs that succeeded despite the typo.
    """
    typos = F.explode(
        F.array_distinct(extract_mistyped_placeholders(F.col("conds")))
    ).alias("typed")
    occurrences = with_target_name(load_runs).select(
        "target_name", "outcome", "started_at", typos
    )
    return occurrences.groupBy("target_name", "typed").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(outcome = 'ok') AS n_ok"),
        F.expr("max(started_at) last_started"),
    )


def find_name_collisions(load_runs: DataFrame) -> DataFrame:
    """Return sources that map to the same target table and therefore overwrite each other's loads."""
    agg_exprs = [
        F.count("*").alias("n_runs"),
        F.max("started_at").alias("last_started"),
    ]
    source_stats = (
        with_lower_source_names(load_runs).groupBy(*SOURCE_NAME_PARTS).agg(*agg_exprs)
    )
    sources = materialize(with_target_name(source_stats))
    shared_targets = (
        sources.groupBy("target_name")
        .agg(F.count("*").alias("n_sources"))
        .where("n_sources > 1")
    )
    collisions = join_lookup(sources, shared_targets, ["target_name"], "inner")
    return collisions.select(
        *SOURCE_NAME_PARTS, "target_name", "n_sources", "n_runs", "last_started"
    )


def _get_run_intervals(load_runs: DataFrame, now: datetime) -> DataFrame:
    """Return runs with a positive duration, using `now` as the end time of active runs.

    Killed runs are excluded because their end time is unknown.
    """
    end_time = F.coalesce(
        "ended_at", F.when(F.col("outcome") == "running", F.lit(as_utc(now)))
    )
    return load_runs.withColumn("ended_at", end_time).where("ended_at > started_at")


def find_overlapping_runs(load_runs: DataFrame, now: datetime) -> DataFrame:
    """Return runs that overlap on the same target, with their overlap count and open connections at start.

    This avoids a self-join. A run's overlap count is the number of other runs that started before it ended, minus
    those that had ended by its start. Both are running totals over the target's start and end events.
    """
    runs = with_target_name(_get_run_intervals(load_runs, now))
    # Break timestamp ties in this order: end events, start events, then a probe that reads the totals for each start.
    events = runs.selectExpr(
        "target_name",
        "run_id",
        "cores",
        "stack(3, ended_at, 0, -1, started_at, 1, 1, started_at, 2, 0) AS (moment, turn, step)",
    )
    running_totals = {
        "starts": F.expr("IF(step = 1, 1, 0)"),
        "ends": F.expr("IF(step = -1, 1, 0)"),
        "connections": F.expr("step * BIGINT(cores)"),
    }
    return (
        scan_groups(
            events, ["target_name"], ["moment", "turn", "run_id"], totals=running_totals
        )
        .where("step != 1")
        .groupBy("run_id", "target_name")
        .agg(
            F.expr("sum(IF(step = -1, starts, -ends)) - 1 AS n_overlaps"),
            F.expr("max(IF(step = 0, connections, NULL)) AS connections_at_start"),
        )
        .where("n_overlaps > 0")
    )


def compute_peak_connections(load_runs: DataFrame, now: datetime) -> DataFrame:
    """Return peak concurrent connections per source server and UTC day, measured at load start times.

    Connection limits apply per load, so concurrent loads add up on the server. `peak_at` is the earliest start
    that reached the peak. Connections are a running total over the server's start and end events.
    """
    events = _get_run_intervals(load_runs, now).select(
        unicode_lower("server_name").alias("server_name"),
        F.expr(
            "stack(2, started_at, 1, BIGINT(cores), ended_at, 0, -BIGINT(cores)) AS (moment, started, opened)"
        ),
    )
    deltas = events.groupBy("server_name", "moment").agg(
        F.expr("sum(started) started"), F.expr("sum(opened) opened")
    )
    starts = scan_groups(
        deltas, ["server_name"], ["moment"], totals={"before": F.col("opened")}
    ).where("started > 0")
    daily_peaks = starts.groupBy(
        "server_name", utc_date("moment").alias("run_date")
    ).agg(
        F.expr("sum(started) AS n_runs"),
        F.expr("min(struct(-(before + opened) AS minus_open, moment)) AS peak"),
    )
    return daily_peaks.selectExpr(
        "*", "-peak.minus_open AS peak_connections", "peak.moment AS peak_at"
    ).drop("peak")


def audit_freshness(
    load_runs: DataFrame, now: datetime, interval: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return each target's last published load time, count of failed or killed runs since, and overdue flag."""
    runs = with_target_name(load_runs)
    target_stats = runs.groupBy("target_name").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("max(IF(outcome = 'ok' AND publish, ended_at, NULL)) AS last_loaded"),
    )
    failed_runs = runs.where("outcome IN ('failed', 'killed')").select(
        "target_name", "started_at"
    )
    recent_failures = join_lookup(failed_runs, target_stats, ["target_name"]).where(
        "(started_at > last_loaded) IS NOT FALSE"
    )
    return target_stats.join(
        recent_failures.groupBy("target_name").count(), "target_name", "left"
    ).select(
        *target_stats.columns,
        F.expr("coalesce(count, 0) AS broken_since"),
        F.coalesce(F.col("last_loaded") < as_utc(now) - interval, F.lit(True)).alias(
            "is_overdue"
        ),
    )
