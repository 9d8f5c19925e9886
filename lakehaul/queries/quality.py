"""Data quality and reconciliation checks for extracts, change sets and lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.jobs.quarantine import publish_valid_rows
from lakehaul.lake.root import Lake
from lakehaul.operators import compare
from lakehaul.operators.dirty_reads import latest_per_key
from lakehaul.operators.feeds import rejected_changes
from lakehaul.queries.billing import INVOICE_FEED, read, read_tables


def dedupe_dirty_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each invoice line and the number of times that line appears in the extract."""
    return latest_per_key(
        read(spark, data_dir, "invoice_lines"), ["line_id"], "modified_at"
    )


DEDUPE_DIRTY_READ_SQL = """
SELECT *, count(*) OVER (PARTITION BY line_id) AS n_reads FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC, invoice_id DESC, account_id DESC NULLS LAST,
    product_id DESC NULLS LAST, branch DESC NULLS LAST, sold_at DESC NULLS LAST, quantity DESC NULLS LAST,
    amount DESC NULLS LAST, is_return DESC NULLS LAST, remark DESC NULLS LAST) = 1
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid invoice lines, quarantine the rest, and return each line with its destination."""
    lines, invoices = read_tables(spark, data_dir, "invoice_lines", "invoices")
    lake = Lake.temporary(spark)
    target = lake.table("invoice_lines")
    quarantine = lake.table("invoice_lines_quarantine")
    publish_valid_rows(
        lines,
        target,
        quarantine,
        ["line_id"],
        invoices.select("invoice_id"),
        "no_invoice",
    )
    published = target.read().withColumn("destination", F.lit("target"))
    quarantined = quarantine.read().withColumn("destination", F.lit("quarantine"))
    return published.unionByName(quarantined, allowMissingColumns=True)


LOAD_WITH_QUARANTINE_SQL = """
WITH conflicts AS (SELECT line_id FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY line_id HAVING count(*) > 1)
SELECT * EXCLUDE (reason), IF(reason IS NULL, 'target', 'quarantine') AS destination, reason
FROM (SELECT *, CASE WHEN invoice_id NOT IN (SELECT invoice_id FROM invoices) THEN 'no_invoice'
                     WHEN line_id IN (SELECT line_id FROM conflicts) THEN 'conflicting_key'
                     WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'extra_copy' END AS reason
      FROM invoice_lines)
"""


def change_set_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice changes that a strict merge of each daily change set would reject."""
    return rejected_changes(read(spark, data_dir, "invoice_changes"), INVOICE_FEED)


CHANGE_SET_REJECTS_SQL = """
SELECT change_id, set_date, invoice_id, op,
       CASE WHEN invoice_id IS NULL THEN 'null_key'
            WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN count(*) FILTER (op IN ('I', 'U', 'D')) OVER (PARTITION BY set_date, invoice_id) > 1
            THEN 'duplicate_key' END AS reason,
       n_copies
FROM (SELECT change_id, make_timestamp(epoch_us(landed_at))::DATE AS set_date, invoice_id, op, count(*) AS n_copies
      FROM invoice_changes GROUP BY ALL)
QUALIFY reason IS NOT NULL
"""


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be removed or added by overwriting the lake's invoices from the source."""
    return compare.diff_rows(*read_tables(spark, data_dir, "lake_invoices", "invoices"))


VERSION_CHANGES_SQL = """
WITH later AS (SELECT * EXCLUDE (channel) FROM invoices)
SELECT *, count(*) AS n_copies FROM (
    SELECT *, 'removed' AS change_type FROM (FROM lake_invoices EXCEPT ALL FROM later)
    UNION ALL
    SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM lake_invoices))
GROUP BY ALL
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra, duplicate or mismatched invoices in the lake and list the columns that differ."""
    return compare.compare_by_key(
        *read_tables(spark, data_dir, "invoices", "lake_invoices"), ["invoice_id"]
    )


RECONCILE_ROWS_SQL = """
WITH keyed AS (
    SELECT coalesce(s.invoice_id, l.invoice_id) AS invoice_id, count(s.invoice_id) > 0 AS in_source,
           count(l.invoice_id) AS lake_rows,
           concat_ws(',', IF(bool_or(s.account_id IS DISTINCT FROM l.account_id), 'account_id', NULL),
                          IF(bool_or(s.invoice_no IS DISTINCT FROM l.invoice_no), 'invoice_no', NULL),
                          IF(bool_or(s.modified_at IS DISTINCT FROM l.modified_at), 'modified_at', NULL),
                          IF(bool_or(s.note IS DISTINCT FROM l.note), 'note', NULL),
                          IF(bool_or(s.paid IS DISTINCT FROM l.paid), 'paid', NULL),
                          IF(bool_or(s.sold_on IS DISTINCT FROM l.sold_on), 'sold_on', NULL),
                          IF(bool_or(s.status IS DISTINCT FROM l.status), 'status', NULL),
                          IF(bool_or(s.total IS DISTINCT FROM l.total), 'total', NULL)) AS differing
    FROM invoices s FULL JOIN lake_invoices l ON s.invoice_id = l.invoice_id GROUP BY 1)
SELECT invoice_id,
       CASE WHEN lake_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra' WHEN lake_rows > 1 THEN 'repeated'
            WHEN differing != '' THEN 'different' END AS finding,
       lake_rows, IF(finding IN ('missing', 'extra'), NULL, differing) AS differing_columns
FROM keyed WHERE finding IS NOT NULL
"""


def reconcile_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and lake on row count, sum of `total` and latest `modified_at`, per chunk of 100 invoices."""
    source, lake = read_tables(spark, data_dir, "invoices", "lake_invoices")
    control_totals = compare.control_totals_by_key(
        source, lake, "invoice_id", "total", "modified_at", keys_per_chunk=100
    )
    return compare.compare_by_chunk(control_totals).drop("hi")


INVOICES_BY_CHUNK_SQL = """
WITH source AS (SELECT *, (row_number() OVER (ORDER BY invoice_id) - 1) // 100 AS chunk_id FROM invoices),
chunks AS (SELECT chunk_id, min(invoice_id) AS lo, count(*) AS source_rows, sum(total) AS source_total,
                  max(modified_at) AS source_modified FROM source GROUP BY chunk_id),
lake AS (SELECT l.*, coalesce(chunk_id, 0) AS chunk_id FROM lake_invoices l ASOF LEFT JOIN chunks ON invoice_id >= lo),
compared AS (
    SELECT chunk_id, lo, source_rows, coalesce(n, 0) AS lake_rows, source_total, lake_total, source_modified,
           lake_modified, source_rows = lake_rows AND source_total IS NOT DISTINCT FROM lake_total
                          AND source_modified IS NOT DISTINCT FROM lake_modified AS agrees
    FROM chunks LEFT JOIN (SELECT chunk_id, count(*) AS n, sum(total) AS lake_total, max(modified_at) AS lake_modified
                           FROM lake GROUP BY chunk_id) USING (chunk_id))
"""
RECONCILE_CHUNKS_SQL = f"{INVOICES_BY_CHUNK_SQL} SELECT * FROM compared"
