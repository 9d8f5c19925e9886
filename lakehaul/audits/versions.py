"""Audit the version history of all tables in the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.audits.runs import with_target_name
from lakehaul.functions.times import as_utc
from lakehaul.operators.joins import join_lookup
from lakehaul.operators.ordered import scan_groups


def flag_current(table_versions: DataFrame) -> DataFrame:
    """Add `is_current`. Joining on the unique `version_id` avoids skew from tables with many versions."""
    current_versions = table_versions.groupBy("target_name").agg(
        F.max("version_id").alias("version_id")
    )
    flagged = table_versions.join(
        current_versions.selectExpr("version_id", "true AS is_current"),
        "version_id",
        "left",
    )
    return flagged.withColumn("is_current", F.isnotnull("is_current"))


def flag_expired(
    table_versions: DataFrame, older_than: datetime, retain_last: int = 1
) -> DataFrame:
    """Add `recency_rank` (1 for a table's latest version) and `expired`.

    A version expires if it was committed before `older_than` and is not among the latest `retain_last` versions.
    """
    if retain_last < 1:
        raise ValueError("a table must keep at least one version")
    with_sort_key = table_versions.withColumn("_age", F.bitwise_not("version_id"))
    ranked = scan_groups(
        with_sort_key, ["target_name"], ["_age"], totals={"_newer": F.lit(1)}
    )
    n_newer = F.col("_newer")
    is_expired = (n_newer >= retain_last) & (F.col("committed_at") < as_utc(older_than))
    return ranked.withColumns(
        {"recency_rank": n_newer + 1, "expired": is_expired}
    ).drop("_age", "_newer")


def find_restore_points(load_runs: DataFrame, table_versions: DataFrame) -> DataFrame:
    """Return the table version that was current when each run started, or nulls if none is retained.

    This as-of join sorts runs and commits into one timeline per table and forward-fills the latest commit.
    """
    commits = table_versions.selectExpr(
        "target_name",
        "committed_at AS moment",
        "false AS is_run",
        "version_id AS id",
        "n_rows",
    )
    run_starts = with_target_name(load_runs).selectExpr(
        "target_name", "started_at moment", "true is_run", "run_id id"
    )
    timeline = scan_groups(
        commits.unionByName(run_starts, allowMissingColumns=True),
        ["target_name"],
        ["moment", "is_run", "id"],
        previous={
            "version": F.expr(
                "IF(is_run, NULL, struct(id AS version_id, moment AS committed_at, n_rows))"
            )
        },
    )
    return timeline.where("is_run").selectExpr(
        "id AS run_id", "target_name", "version.*"
    )


def audit_row_counts(load_runs: DataFrame, table_versions: DataFrame) -> DataFrame:
    """Compare each `replace` version's row count with the rows its run read and the previous version's count.

    Positive `surplus_rows` suggests that batches from another run were included. `shrank` flags a drop of more
    than half, which suggests that a date-window load overwrote the whole table.
    """
    versions = table_versions.select(
        "version_id", "target_name", "operation", "run_id", "n_rows"
    )
    versions = join_lookup(
        versions, load_runs.select("run_id", "rows_read"), ["run_id"]
    )
    with_previous = scan_groups(
        versions,
        ["target_name"],
        ["version_id"],
        previous={"before": F.struct("n_rows")},
    )
    return with_previous.where("operation = 'replace'").selectExpr(
        "version_id",
        "target_name",
        "n_rows",
        "rows_read",
        "n_rows - rows_read AS surplus_rows",
        "before.n_rows AS previous_rows",
        "n_rows * 2BD < before.n_rows AS shrank",
    )
