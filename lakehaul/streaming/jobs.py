"""Streaming jobs. Each commits one table version per micro-batch and skips batches that were already applied.

No job sets a watermark, because late-arriving changes must never be dropped. State grows with
the number of keys or changes seen, so use Spark's RocksDB state store when running on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakehaul.lake.edits import merge_changes
from lakehaul.lake.maintenance import compact
from lakehaul.lake.table import LakeTable, StreamBatch
from lakehaul.operators.changes import UPDATE, ChangeSet
from lakehaul.operators.feeds import (
    FeedLayout,
    distinct_changes,
    hourly_lag,
    latest_changes,
)
from lakehaul.operators.frames import coalesce_if_small
from lakehaul.scratch import materialize
from lakehaul.streaming.runner import Progress, start


def append_batches(
    stream_df: DataFrame, table: LakeTable, config: Progress, compact_at: int = 100
) -> StreamingQuery:
    """Append every row of a stream to a table, creating the table if it does not exist.

    Compaction runs once `compact_at` segments contain small files, which keeps version metadata small.
    """
    table.create(stream_df.schema)

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if _is_batch_pending(batch, table):
            version = table.append(batch_df, batch=batch)
            to_compact, _ = version.divide(
                lambda segment: segment.size.has_small_files(
                    version.settings.target_file_bytes
                )
            )
            if len(to_compact) >= compact_at:
                compact(table, rewrite_all=False)

    return start(stream_df, append_batch, config)


def merge_change_feed(
    feed_df: DataFrame, layout: FeedLayout, table: LakeTable, config: Progress
) -> StreamingQuery:
    """Merge a change feed into an existing table.

    The stream's state holds the latest change per key, including deletes, so an out-of-order change
    cannot overwrite a newer one or restore a deleted row.
    """
    return _merge_updates(latest_changes(feed_df, layout), layout, table, config)


def append_change_feed(
    feed_df: DataFrame,
    layout: FeedLayout,
    table: LakeTable,
    quarantine: LakeTable,
    config: Progress,
) -> StreamingQuery:
    """Deduplicate changes, then append valid ones to `table` and invalid ones to `quarantine` with a `reason`."""
    validated_df = distinct_changes(feed_df, layout.position).withColumn(
        "reason", layout.defect
    )
    table.create(feed_df.schema)
    quarantine.create(validated_df.schema)

    def route_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        materialized_df = materialize(batch_df)
        batch_df = coalesce_if_small(materialized_df, materialized_df.count())
        if _is_batch_pending(batch, quarantine):
            quarantine.append(batch_df.where("reason IS NOT NULL"), batch=batch)
        if _is_batch_pending(batch, table):
            table.append(batch_df.where("reason IS NULL").drop("reason"), batch=batch)

    return start(validated_df, route_batch, config)


def track_lag(
    feed_df: DataFrame,
    layout: FeedLayout,
    table: LakeTable,
    config: Progress,
    late_after_seconds: int = 3600,
) -> StreamingQuery:
    """Upsert a feed's `hourly_lag` metrics into a table. A late-arriving change updates the row for its hour."""
    lag_df = hourly_lag(feed_df, layout, late_after_seconds)
    table.create(lag_df.schema)
    return _merge_updates(
        lag_df.withColumn("op", F.lit(UPDATE)),
        FeedLayout(("hour_start",)),
        table,
        config,
    )


def _merge_updates(
    updates_df: DataFrame, layout: FeedLayout, table: LakeTable, config: Progress
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        # Evaluate replayed batches too, or their updates would be missing from the state store.
        changes = ChangeSet(batch_df, layout.keys, layout.op, check=False)
        if _is_batch_pending(batch, table):
            merge_changes(table, changes, batch)

    return start(updates_df, merge_batch, config, mode="update")


def _is_batch_pending(batch: StreamBatch, table: LakeTable) -> bool:
    """Return whether a batch is unapplied. On replay, re-register the table, as the catalog may have missed the commit."""
    if table.has_applied(batch):
        table.register()
        return False
    return True
