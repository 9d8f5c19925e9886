"""Row-level changes to the billing tables. Each query modifies a working copy and returns the result."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.functions.times import utc_now
from lakehaul.jobs.erase import erase_keys, purge_history
from lakehaul.jobs.refresh import reload_window
from lakehaul.lake.edits import Table, delete_where, merge_changes, update_where
from lakehaul.lake.iceberg import IcebergLake
from lakehaul.lake.root import Lake
from lakehaul.operators.changes import ChangeSet
from lakehaul.operators.feeds import latest_changes, row_history
from lakehaul.operators.frames import union_all
from lakehaul.operators.joins import KeySet
from lakehaul.plans.windows import DateWindow
from lakehaul.queries.billing import (
    INVOICE_FEED,
    RUN_DATE,
    read,
    read_tables,
    create_working_copy,
)
from lakehaul.scratch import new_scratch_path
from lakehaul.sources.partial import FrameSource


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invoice lines that are returns or were sold over 120 days ago, and return the remaining rows."""
    table = create_working_copy(spark, data_dir, "invoice_lines")
    delete_where(
        table,
        DateWindow(end="{hoje-120d}").holds("sold_at", RUN_DATE) | F.col("is_return"),
    )
    return table.read()


DELETE_ROWS_SQL = "SELECT * FROM invoice_lines WHERE (sold_at < '2023-11-16' OR is_return) IS NOT TRUE"


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert negative, non-void lake invoices to credits, filling null notes with the previous status."""
    table = create_working_copy(spark, data_dir, "lake_invoices")
    assignments = {
        "status": F.lit("CREDIT"),
        "total": -F.col("total"),
        "note": F.coalesce("note", "status"),
    }
    update_where(table, F.expr("total < 0 AND status != 'VOID'"), assignments)
    return table.read()


UPDATE_ROWS_SQL = """
SELECT * REPLACE ('CREDIT' AS status, -l.total AS total, coalesce(l.note, l.status) AS note)
FROM lake_invoices l WHERE l.total < 0 AND l.status != 'VOID'
UNION ALL
SELECT * FROM lake_invoices WHERE (total < 0 AND status != 'VOID') IS NOT TRUE
"""


def merge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest valid change for each invoice and return the updated table."""
    table = create_working_copy(spark, data_dir, "invoices")
    latest = latest_changes(read(spark, data_dir, "invoice_changes"), INVOICE_FEED)
    merge_changes(table, ChangeSet(latest, INVOICE_FEED.keys))
    return table.read()


MERGE_ROWS_SQL = """
WITH latest AS (SELECT * FROM invoice_changes WHERE invoice_id IS NOT NULL AND op IN ('I', 'U', 'D')
                QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1)
SELECT * FROM invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM latest)
UNION ALL
SELECT * EXCLUDE (change_id, op, landed_at) FROM latest WHERE op != 'D'
"""


def change_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `apply_daily_changes` on an older snapshot of the invoices, in a new namespace of the default catalog.

    If that is an Iceberg catalog, Iceberg applies the changes. Otherwise, fall back to a Parquet lake.
    """
    catalog = spark.conf.get("spark.sql.defaultCatalog")
    namespace = f"spark_load_{uuid.uuid4().hex[:12]}"
    if spark.conf.get(f"spark.sql.catalog.{catalog}", "").startswith(
        "org.apache.iceberg."
    ):
        lake = IcebergLake(
            spark, new_scratch_path(spark, "lake"), catalog=catalog, namespace=namespace
        )
    else:
        lake = Lake.temporary(spark, namespace=namespace)
    invoices, change_feed = read_tables(spark, data_dir, "invoices", "invoice_changes")
    table = lake.table("invoices")
    table.replace(invoices.where("modified_at < DATE '2024-03-13'"))
    apply_daily_changes(table, invoices, change_feed)
    return spark.table(table.catalog_name)


def apply_daily_changes(
    table: Table, invoices: DataFrame, change_feed: DataFrame
) -> None:
    """Reload three days, merge the change feed, mark prior months' open invoices as late, and delete prior years."""
    reload_window(
        table,
        FrameSource(invoices),
        "sold_on",
        DateWindow("{hoje-3d}", "{hoje}"),
        RUN_DATE,
    )
    merge_changes(
        table,
        ChangeSet(
            latest_changes(change_feed, INVOICE_FEED), INVOICE_FEED.keys, check=False
        ),
    )
    is_overdue = (F.col("status") == "OPEN") & DateWindow(end="{inicio_mes}").holds(
        "sold_on", RUN_DATE
    )
    update_where(table, is_overdue, {"status": F.lit("LATE")})
    delete_where(table, DateWindow(end="{inicio_ano}").holds("sold_on", RUN_DATE))


CHANGE_CATALOG_TABLE_SQL = """
WITH reloaded AS (
    SELECT * FROM invoices WHERE modified_at < '2024-03-13' OR sold_on BETWEEN '2024-03-12' AND '2024-03-14'),
latest AS (SELECT * FROM invoice_changes WHERE invoice_id IS NOT NULL AND op IN ('I', 'U', 'D')
           QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1),
merged AS (SELECT * FROM reloaded WHERE invoice_id NOT IN (SELECT invoice_id FROM latest)
           UNION ALL
           SELECT * EXCLUDE (change_id, op, landed_at) FROM latest WHERE op != 'D')
SELECT * REPLACE (IF(status = 'OPEN' AND sold_on < '2024-03-01', 'LATE', status) AS status)
FROM merged WHERE (sold_on < '2024-01-01') IS NOT TRUE
"""


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the SCD Type 2 history of each invoice from the change feed."""
    invoices, change_feed = read_tables(spark, data_dir, "invoices", "invoice_changes")
    history = Lake.temporary(spark).table("invoice_history")
    history.replace(
        row_history(invoices, change_feed, INVOICE_FEED, ["status", "total", "paid"])
    )
    return history.read()


CHANGE_HISTORY_SQL = """
WITH happenings AS (
    SELECT invoice_id, status, total, paid, NULL::BIGINT AS change_id, 'I' AS op FROM invoices
    UNION
    SELECT invoice_id, status, total, paid, change_id, op FROM invoice_changes
    WHERE invoice_id IS NOT NULL AND op IN ('I', 'U', 'D')),
closed AS (SELECT *, lead(change_id) OVER w AS to_change_id, lead(op) OVER w AS next_op FROM happenings
           WINDOW w AS (PARTITION BY invoice_id ORDER BY change_id NULLS FIRST))
SELECT invoice_id, row_number() OVER (PARTITION BY invoice_id ORDER BY change_id NULLS FIRST) AS state_no,
       status, total, paid, change_id AS from_change_id, to_change_id,
       CASE WHEN next_op = 'D' THEN 'delete' WHEN next_op IS NOT NULL THEN 'change' END AS ended_by
FROM closed WHERE op != 'D'
"""


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account erasure requests to invoice lines and invoices, then purge history as of one hour later."""
    lake = Lake.temporary(spark)
    tables = [
        create_working_copy(spark, data_dir, name, lake)
        for name in ("invoice_lines", "lake_invoices")
    ]
    account_keys = KeySet.of(
        read(spark, data_dir, "contacts").where("erase_flag"), ["account_id"]
    )
    erasures = [erase_keys(table, account_keys) for table in tables]

    lake.clock = lambda: utc_now() + timedelta(hours=1)
    for table, erasure in zip(tables, erasures):
        purge_history(table, erasure.version)
    return union_all(
        table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.lit(erasure.rows_erased).cast("bigint").alias("rows_erased"),
            F.lit(erasure.keys_erased).cast("bigint").alias("accounts_erased"),
            F.count("*").alias("rows_left"),
            F.count_distinct("account_id").alias("accounts_left"),
        )
        for table, erasure in zip(tables, erasures)
    )


ERASE_ACCOUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) FILTER (goes) AS rows_erased,
           count(DISTINCT account_id) FILTER (goes) AS accounts_erased, count(*) FILTER (NOT goes) AS rows_left,
           count(DISTINCT account_id) FILTER (NOT goes) AS accounts_left
    FROM (SELECT account_id, EXISTS (SELECT 1 FROM contacts c WHERE erase_flag AND c.account_id = t.account_id) AS goes
          FROM {table} t)""" for table in ("invoice_lines", "lake_invoices"))
