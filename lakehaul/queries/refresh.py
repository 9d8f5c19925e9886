"""Five strategies for refreshing the lake's stale invoices table. Each runs on a working copy."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakehaul.errors import EmptySource
from lakehaul.jobs import refresh
from lakehaul.lake.table import LakeTable
from lakehaul.plans.windows import DateWindow
from lakehaul.queries.billing import RUN_DATE, read, create_working_copy
from lakehaul.queries.quality import INVOICES_BY_CHUNK_SQL
from lakehaul.sources.partial import FrameSource

_log = logging.getLogger(__name__)


def _create_stale_copy_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[LakeTable, FrameSource]:
    return create_working_copy(spark, data_dir, "lake_invoices"), FrameSource(
        read(spark, data_dir, "invoices")
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three days before the run date and return the updated table."""
    table, source = _create_stale_copy_and_source(spark, data_dir)
    refresh.reload_window(
        table, source, "sold_on", DateWindow("{hoje-3d}", "{hoje}"), RUN_DATE
    )
    return table.read()


INCREMENTAL_LOAD_SQL = """
SELECT * FROM lake_invoices WHERE (sold_on BETWEEN '2024-03-12' AND '2024-03-14') IS NOT TRUE
UNION ALL
SELECT * EXCLUDE (channel) FROM invoices WHERE sold_on BETWEEN '2024-03-12' AND '2024-03-14'
"""


def backfill_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last seven daily loads and report how each changed the table."""
    table, source = _create_stale_copy_and_source(spark, data_dir)
    return refresh.backfill_days(
        table, source, "sold_on", "total", RUN_DATE - timedelta(days=6), RUN_DATE
    )


BACKFILL_DAILY_WINDOWS_SQL = " UNION ALL ".join(
    f"""
    SELECT DATE '{day}' + 1 AS run_date, (SELECT count(*) FROM lake_invoices WHERE sold_on = '{day}') AS rows_removed,
           count(*) FILTER (sold_on = '{day}') AS rows_added, count(*) AS rows_after, sum(total) AS total_after
    FROM (SELECT sold_on, total FROM lake_invoices WHERE (sold_on BETWEEN '2024-03-08' AND '{day}') IS NOT TRUE
          UNION ALL
          SELECT sold_on, total FROM invoices WHERE sold_on BETWEEN '2024-03-08' AND '{day}')"""
    for day in (f"2024-03-{day_of_month:02d}" for day_of_month in range(8, 15))
)


def upsert_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoices modified since the table's watermark. Schema evolution adds the `channel` column."""
    table, source = _create_stale_copy_and_source(spark, data_dir)
    refresh.upsert_modified(table, source, ["invoice_id"], "modified_at")
    return table.read()


UPSERT_SINCE_WATERMARK_SQL = """
WITH fetched AS (SELECT * FROM invoices
                 WHERE coalesce(modified_at >= (SELECT max(modified_at) FROM lake_invoices), true))
SELECT * FROM fetched
UNION ALL
SELECT *, NULL FROM lake_invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM fetched)
"""


def sync_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to the table, leaving it unchanged if the source is empty."""
    table, source = _create_stale_copy_and_source(spark, data_dir)
    try:
        refresh.sync_deletes(table, source, ["invoice_id"])
    except EmptySource as exc:
        _log.warning("%s, so the table stays as it was", exc)
    return table.read()


SYNC_SOURCE_DELETES_SQL = """
SELECT * FROM lake_invoices
WHERE invoice_id IN (SELECT invoice_id FROM invoices) OR NOT EXISTS (SELECT 1 FROM invoices)
"""


def repair_drifted_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each chunk of 100 invoices whose control totals differ from the source, and return the updated table."""
    table, source = _create_stale_copy_and_source(spark, data_dir)
    refresh.repair_drift(
        table, source, "invoice_id", "total", "modified_at", keys_per_chunk=100
    )
    return table.read()


REPAIR_DRIFTED_CHUNKS_SQL = f"""{INVOICES_BY_CHUNK_SQL}
SELECT * EXCLUDE (chunk_id) FROM lake WHERE chunk_id NOT IN (SELECT chunk_id FROM compared WHERE NOT agrees)
UNION ALL
SELECT * EXCLUDE (channel, chunk_id) FROM source WHERE chunk_id IN (SELECT chunk_id FROM compared WHERE NOT agrees)
"""
