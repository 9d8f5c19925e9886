"""Queries for planning how to partition a load of the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.functions.dates import relative_date
from lakehaul.plans import chunks, profile, ranges, windows
from lakehaul.plans.windows import DateWindow
from lakehaul.queries.billing import RUN_DATE, read

INTEGER_KEYS = ["line_id", "invoice_id", "account_id", "product_id"]
USUAL_WINDOWS = {
    "year_to_date": DateWindow("{inicio_ano}", "{hoje}"),
    "month_to_date": DateWindow("{inicio_mes}", "{hoje}"),
    "yesterday": DateWindow("{ontem}", "{hoje}"),
    "around_today": DateWindow("{hoje-3d}", "{hoje+2d}"),
    "far_ahead": DateWindow("{hoje+90d}", "{hoje+120d}"),
    "all": None,
}


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "invoice_lines")


def month_to_date_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines selected by a month-to-date load on the run date."""
    return _read_invoice_lines(spark, data_dir).where(
        USUAL_WINDOWS["month_to_date"].holds("sold_at", RUN_DATE)
    )


MONTH_TO_DATE_LINES_SQL = "SELECT * FROM invoice_lines WHERE sold_at >= '2024-03-01' AND sold_at < '2024-03-15'"


def window_starts_of_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of the monthly and yearly load windows containing each invoice."""
    window_starts = {
        anchor: relative_date(anchor, run_date=F.col("sold_on"))
        for anchor in ("month_start", "year_start")
    }
    return (
        read(spark, data_dir, "invoices")
        .select("invoice_id", "sold_on")
        .withColumns(window_starts)
    )


WINDOW_STARTS_OF_INVOICES_SQL = """
SELECT invoice_id, sold_on, date_trunc('month', sold_on)::DATE AS month_start,
       date_trunc('year', sold_on)::DATE AS year_start
FROM invoices
"""


def doubtful_invoices_in_key_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative or overpaid invoices in the month-to-date key range. The range applies to both sides of the OR."""
    invoices = read(spark, data_dir, "invoices")
    month_to_date = invoices.where(
        USUAL_WINDOWS["month_to_date"].holds("sold_on", RUN_DATE)
    )
    key_range = ranges.get_key_range(month_to_date, "invoice_id")
    return (
        invoices.where(key_range.holds("invoice_id")) if key_range else month_to_date
    ).where("total < 0 OR paid > total")


DOUBTFUL_INVOICES_IN_KEY_SPAN_SQL = """
WITH span AS (SELECT min(invoice_id) AS lo, max(invoice_id) AS hi FROM invoices
              WHERE sold_on >= '2024-03-01' AND sold_on < '2024-03-15')
SELECT i.* FROM invoices i JOIN span ON invoice_id BETWEEN lo AND hi WHERE total < 0 OR paid > total
"""


def window_key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the `invoice_id` and `sold_at` bounds for each standard load window."""
    return windows.window_bounds(
        _read_invoice_lines(spark, data_dir),
        "invoice_id",
        "sold_at",
        USUAL_WINDOWS,
        RUN_DATE,
    )


WINDOW_KEY_BOUNDS_SQL = """
SELECT window_name, count(line_id) AS n_rows, min(invoice_id) AS min_key, max(invoice_id) AS max_key,
       date_trunc('second', min(sold_at)) AS min_sold_at, date_trunc('second', max(sold_at)) AS max_sold_at
FROM (VALUES ('year_to_date', '2024-01-01', '2024-03-15'), ('month_to_date', '2024-03-01', '2024-03-15'),
             ('yesterday', '2024-03-14', '2024-03-15'), ('around_today', '2024-03-12', '2024-03-17'),
             ('far_ahead', '2024-06-13', '2024-07-13'), ('all', NULL, NULL)) w(window_name, lo, hi)
LEFT JOIN invoice_lines ON lo IS NULL OR (sold_at >= lo::TIMESTAMP AND sold_at < hi::TIMESTAMP)
GROUP BY window_name
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct account IDs, including null, of lines sold since the start of the year."""
    since_year_start = DateWindow("{inicio_ano}").holds("sold_at", RUN_DATE)
    return chunks.distinct_keys(
        _read_invoice_lines(spark, data_dir).where(since_year_start), "account_id"
    )


DISTINCT_KEYS_SQL = (
    "SELECT DISTINCT account_id FROM invoice_lines WHERE sold_at >= '2024-01-01'"
)


def key_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a chunked load of the invoice lines with 100 invoices per chunk."""
    return chunks.chunks_by_keys(
        chunks.count_rows_by_key(_read_invoice_lines(spark, data_dir), "invoice_id"),
        keys_per_chunk=100,
    )


KEY_CHUNKS_SQL = """
SELECT chunk_id, min(invoice_id) AS lo, max(invoice_id) AS hi, count(DISTINCT invoice_id) AS n_keys, count(*) AS n_rows
FROM (SELECT invoice_id, (dense_rank() OVER (ORDER BY invoice_id) - 1) // 100 AS chunk_id FROM invoice_lines)
GROUP BY chunk_id
"""


def row_balanced_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan chunks of about 1,000 rows each on the skewed `account_id` key."""
    return chunks.chunks_by_rows(
        chunks.count_rows_by_key(_read_invoice_lines(spark, data_dir), "account_id"),
        rows_per_chunk=1000,
    )


ROW_BALANCED_CHUNKS_SQL = """
SELECT chunk_id, min(account_id) AS lo, max(account_id) AS hi, count(DISTINCT account_id) AS n_keys, count(*) AS n_rows
FROM (SELECT account_id,
             IF(account_id IS NULL, -1, (rank() OVER (ORDER BY account_id NULLS LAST) - 1) // 1000) AS chunk_id
      FROM invoice_lines)
GROUP BY chunk_id
"""


def range_split_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row distribution across eight equal-width ranges for each integer key."""
    return ranges.equal_width_row_distribution(
        _read_invoice_lines(spark, data_dir), INTEGER_KEYS, n_ranges=8
    )


RANGE_SPLIT_SKEW_SQL = f"""
WITH keys AS (SELECT unnest({INTEGER_KEYS}) AS key_column, unnest([{", ".join(INTEGER_KEYS)}])::HUGEINT AS v
              FROM invoice_lines),
placed AS (SELECT key_column, coalesce((v - min(v) OVER w) * 8 // (max(v) OVER w - min(v) OVER w + 1), 0) AS range_no,
                  1 AS one
           FROM keys WINDOW w AS (PARTITION BY key_column)),
grid AS (SELECT key_column, unnest(range(8))::INT AS range_no FROM (SELECT unnest({INTEGER_KEYS}) AS key_column))
SELECT key_column, grid.range_no, count(one) AS n_rows,
       count(one) / nullif((SELECT count(*) FROM invoice_lines), 0) AS row_share
FROM grid LEFT JOIN placed USING (key_column, range_no)
GROUP BY ALL
"""


def adaptive_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect `account_id` ranges until each contains at most 1/64 of the rows or a single account."""
    return ranges.bisect_ranges(
        chunks.count_rows_by_key(_read_invoice_lines(spark, data_dir), "account_id"),
        n_parts=64,
    )


ADAPTIVE_RANGE_SPLIT_SQL = """
WITH RECURSIVE keys AS (SELECT account_id AS k, count(*) AS n FROM invoice_lines WHERE k IS NOT NULL GROUP BY k),
bound AS (SELECT (sum(n) + 63) // 64 AS most FROM keys),
spans AS (
    SELECT min(k) AS lo, max(k) AS hi, 0 AS depth, sum(n)::BIGINT AS n_rows FROM keys HAVING count(*) > 0
    UNION ALL
    SELECT min(k), max(k), depth + 1, sum(n)::BIGINT
    FROM spans JOIN keys ON k BETWEEN lo AND hi
    WHERE n_rows > (SELECT most FROM bound) AND lo < hi
    GROUP BY lo, depth, 2 * k::HUGEINT <= lo::HUGEINT + hi)
SELECT * FROM spans WHERE n_rows <= (SELECT most FROM bound) OR lo = hi
"""


def split_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each candidate split key: null count, cardinality, top value frequency and uniqueness."""
    return profile.profile_keys(
        _read_invoice_lines(spark, data_dir),
        [*INTEGER_KEYS, "branch", "sold_at"],
        keys_per_chunk=100,
    )


SPLIT_KEY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, count(*) - count({key}) AS n_nulls, count(DISTINCT {key}) AS n_distinct,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM invoice_lines GROUP BY {key})) AS top_rows,
           (n_distinct + 99) // 100 AS n_chunks, n_distinct = count(*) AS is_unique
    FROM invoice_lines""" for key in [*INTEGER_KEYS, "branch", "sold_at"])


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and chunks, per month of sale and overall."""
    estimates = profile.estimate_key_counts(
        _read_invoice_lines(spark, data_dir),
        INTEGER_KEYS,
        "sold_at",
        keys_per_chunk=100,
    )
    return estimates.withColumnRenamed("period", "sold_period")


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the `sold_at` split points that balance rows across eight connections."""
    return profile.estimate_split_points(
        _read_invoice_lines(spark, data_dir), "sold_at", n_ranges=8
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which invoice, account and product IDs appear in at least 1% of the invoice lines."""
    return profile.estimate_hot_keys(
        _read_invoice_lines(spark, data_dir),
        ["invoice_id", "account_id", "product_id"],
        share=0.01,
    )


def late_row_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total amount of late-arriving lines a nightly load would miss, per lookback period."""
    lookback_days = [1, 2, 3, 7, 14, 30, 60]
    return windows.lookback_coverage(
        _read_invoice_lines(spark, data_dir),
        "sold_at",
        "modified_at",
        "amount",
        lookback_days,
    )


LATE_ROW_COVERAGE_SQL = """
SELECT lookback_days, count(line_id) FILTER (caught) AS rows_caught, count(line_id) FILTER (NOT caught) AS rows_missed,
       coalesce(sum(amount) FILTER (NOT caught), 0) AS amount_missed
FROM (SELECT *, coalesce(sold_at::DATE >= modified_at::DATE + 1 - lookback_days, false) AS caught
      FROM (SELECT unnest([1, 2, 3, 7, 14, 30, 60]) AS lookback_days) LEFT JOIN invoice_lines ON true)
GROUP BY lookback_days
"""
