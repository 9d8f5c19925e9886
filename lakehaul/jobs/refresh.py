"""Incrementally refresh a lake table without a full load.

Each job minimizes source reads, commits at most one version per step, and is safe to retry after
a failure. All jobs support both Parquet and Iceberg tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakehaul.errors import EmptySource
from lakehaul.functions.names import find_column, quoted
from lakehaul.functions.times import utc_date
from lakehaul.lake.edits import Table, delete_keys, overwrite_keys, overwrite_where
from lakehaul.lake.versions import Version
from lakehaul.operators.compare import (
    align_control_totals,
    compare_by_chunk,
    row_control_totals,
)
from lakehaul.operators.frames import (
    exact_sum,
    create_local_dataframe,
    select_columns,
    union_all,
)
from lakehaul.operators.joins import KeySet
from lakehaul.plans.ranges import KeyRange, get_key_range
from lakehaul.plans.windows import DateWindow
from lakehaul.scratch import materialize
from lakehaul.sources.partial import FrameSource, Source


def reload_range(
    table: Table, source: Source, column: str, key_range: KeyRange
) -> Version | None:
    """Overwrite the rows whose `column` is in `key_range` from the source, leaving other rows unchanged.

    Rows are not matched by key, so a row whose value crosses the range boundary is duplicated or
    lost. Use `upsert_modified` if that can happen. Only columns in the table's schema are read.
    """
    schema = table.read().schema
    in_range = key_range.as_type(find_column(schema, column).dataType).holds(column)
    return overwrite_where(
        table, in_range, source.fetch_ranges(column, [key_range], schema.names)
    )


def reload_window(
    table: Table,
    source: Source,
    dated_by: str,
    window: DateWindow,
    run_date: date | None = None,
) -> Version | None:
    """Run the daily incremental load by calling `reload_range` on a window relative to the run date."""
    return reload_range(
        table, source, dated_by, window.on(run_date or table.lake.now().date())
    )


def backfill_days(
    table: Table,
    source: Source,
    dated_by: str,
    amount: str,
    first_run_date: date,
    last_run_date: date,
    days_per_commit: int = 7,
) -> DataFrame:
    """Backfill missed daily runs, oldest first. Each run reloads the previous day.

    Days do not overlap, so several are batched into one read and commit. The report still has one row
    per run date, with the rows removed and added, and the table's resulting row count and sum of `amount`.
    """
    if last_run_date < first_run_date or days_per_commit < 1:
        raise ValueError(
            "a backfill needs at least one run date and one day per commit"
        )
    start_date = first_run_date - timedelta(days=1)
    batch_offsets = range(
        days_per_commit, (last_run_date - start_date).days, days_per_commit
    )
    days = KeyRange(start_date, last_run_date)
    before_df = materialize(
        _compute_daily_totals(table.read(), dated_by, amount, days, is_new=False)
    )
    for batch_range in days.cut_at(
        [start_date + timedelta(days=offset) for offset in batch_offsets]
    ):
        reload_range(table, source, dated_by, batch_range)
    reloaded_df = FrameSource(table.read()).fetch_ranges(dated_by, [days])
    return _build_daily_report(
        before_df,
        _compute_daily_totals(reloaded_df, dated_by, amount, days, is_new=True),
        days,
    )


def _compute_daily_totals(
    df: DataFrame, dated_by: str, amount: str, days: KeyRange, is_new: bool
) -> DataFrame:
    """Compute the row count and sum of `amount` per run index. Rows outside `days` get the index `n_runs`."""
    n_runs = (days.hi - days.lo).days
    is_timestamp_ltz = isinstance(
        find_column(df.schema, dated_by).dataType, TimestampType
    )
    row_date = (
        utc_date(quoted(dated_by))
        if is_timestamp_ltz
        else F.col(quoted(dated_by)).cast("date")
    )
    day_offset = F.datediff(row_date, F.lit(str(days.lo)))
    run_index = (
        F.when(day_offset.between(0, n_runs - 1), day_offset)
        .otherwise(n_runs)
        .alias("reloaded_by")
    )
    aggregates = [F.count("*").alias("n"), exact_sum(amount).alias("total")]
    return df.groupBy(run_index).agg(*aggregates, F.lit(is_new).alias("is_new"))


def _build_daily_report(
    before_df: DataFrame, new_df: DataFrame, days: KeyRange
) -> DataFrame:
    """Derive per-run metrics from the pre-backfill and reloaded totals, as if each run had committed separately."""
    n_runs = (days.hi - days.lo).days
    # Add a zero-count row so that every run date appears in the report, even for an empty table.
    dfs = [
        before_df,
        new_df,
        create_local_dataframe(
            before_df.sparkSession, [(0, 0, None, False)], before_df.schema
        ),
    ]
    is_present = "is_new = (reloaded_by <= run_no)"
    return (
        union_all(dfs)
        .selectExpr("*", f"explode(sequence(0, {n_runs - 1})) AS run_no")
        .groupBy(F.expr(f"date_add(DATE '{days.lo}', run_no + 1) AS run_date"))
        .agg(
            F.expr(
                "sum(IF(NOT is_new AND reloaded_by = run_no, n, 0)) AS rows_removed"
            ),
            F.expr("sum(IF(is_new AND reloaded_by = run_no, n, 0)) AS rows_added"),
            F.expr(f"sum(IF({is_present}, n, 0)) AS rows_after"),
            F.expr(f"sum(IF({is_present}, total, NULL)) AS total_after"),
        )
    )


def upsert_modified(
    table: Table, source: Source, keys: Sequence[str], modified_at: str
) -> Version | None:
    """Fetch source rows at or after the table's `modified_at` high watermark, and upsert them by key.

    New source columns are added to the schema and read as null in older rows, without rewriting
    their files. Source deletes are not detected; use `sync_deletes` for those.
    """
    base_version, target_df = table.snapshot()
    loaded_range = get_key_range(target_df, modified_at)
    updates_df = (
        source.fetch_ranges(modified_at, [KeyRange(lo=loaded_range.hi)])
        if loaded_range
        else source.fetch()
    )
    updates_df = select_columns(
        updates_df, dict.fromkeys([*target_df.columns, *updates_df.columns])
    )
    return overwrite_keys(
        table, KeySet.of(updates_df, keys), updates_df, "merge", base_version
    )


def sync_deletes(table: Table, source: Source, keys: Sequence[str]) -> Version | None:
    """Delete rows whose keys no longer exist in the source. Only key columns are read from the source.

    Raise `EmptySource` if the source has no rows, since that usually indicates an outage.
    """
    base_version, target_df = table.snapshot()
    source_keys_df = source.fetch(keys)
    if source_keys_df.isEmpty():
        raise EmptySource(f"the source of {table.name} has no rows")
    deleted_keys_df = (
        select_columns(target_df, keys)
        .distinct()
        .join(source_keys_df.distinct(), list(keys), "anti")
    )
    return delete_keys(table, KeySet(materialize(deleted_keys_df)), base_version)


def repair_drift(
    table: Table,
    source: Source,
    key: str,
    amount: str,
    modified_at: str,
    keys_per_chunk: int = 100,
) -> DataFrame:
    """Reload key chunks whose row count, sum of `amount` or latest `modified_at` differs from the source.

    Aggregation is pushed down to database sources, and full rows are read only for drifted chunks.
    Return those chunks with both sides' control totals. Nothing is committed if there is no drift.
    """
    base_version, df = table.snapshot()
    src_totals = source.fetch_figures(key, amount, modified_at, keys_per_chunk)
    totals = materialize(
        align_control_totals(
            src_totals, row_control_totals(df, key, amount, modified_at), keys_per_chunk
        )
    )
    drift_df = materialize(compare_by_chunk(totals).where("NOT agrees").drop("agrees"))
    drifted_chunks = KeySet(drift_df.select("chunk_id"))
    if drifted_chunks.n_keys:
        chunk_keys_df = drifted_chunks.matching(totals.select("chunk_id", "key"))
        keys = KeySet(materialize(chunk_keys_df.select(F.col("key").alias(key))))
        source_df = source.fetch_keys(
            keys, drift_df.select("lo", "hi", "source_rows"), df.columns
        )
        overwrite_keys(table, keys, source_df, "reload", base_version)
    return drift_df
