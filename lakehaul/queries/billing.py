"""The billing dataset: source tables, a change feed, and the target lake's logs and file listing."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakehaul.lake.root import Lake
from lakehaul.lake.table import LakeTable
from lakehaul.operators.feeds import FeedLayout

# The dataset's snapshot timestamp. All reports and windows are relative to it.
NOW = datetime(2024, 3, 15, 12, tzinfo=UTC)
RUN_DATE = NOW.date()
INVOICE_FEED = FeedLayout(keys=("invoice_id",))

_INVOICE_SCHEMA = """invoice_id bigint, invoice_no string, account_id bigint, status string, sold_on date,
    total decimal(19,4), paid decimal(19,4), note string, modified_at timestamp_ntz"""
SCHEMAS = {
    "invoice_lines": """line_id bigint, invoice_id bigint, account_id bigint, product_id bigint, branch string,
        sold_at timestamp_ntz, quantity decimal(10,5), amount decimal(19,4), is_return boolean, remark string,
        modified_at timestamp_ntz""",
    "invoices": f"{_INVOICE_SCHEMA}, channel string",
    "lake_invoices": _INVOICE_SCHEMA,
    "invoice_changes": f"change_id bigint, op string, landed_at timestamp, {_INVOICE_SCHEMA}, channel string",
    "products": """product_id bigint, product_name string, make_flag boolean, color string, safety_stock smallint,
        days_to_make int, list_price decimal(19,4), weight decimal(8,2), unit_code string, sell_start timestamp_ntz,
        sell_end date, cutoff_time timestamp_ntz, synced_at timestamp, row_guid string, shelf_point binary,
        summary string, modified_at timestamp_ntz""",
    "contacts": "contact_id bigint, account_id bigint, erase_flag boolean, card string",
    "call_log": "call_id bigint, contact_id bigint, call_date date, call_time timestamp_ntz, column_set string",
    "load_runs": """run_id bigint, server_name string, database_name string, schema_name string, table_name string,
        split_key string, conds string, chunk_keys int, cores int, chunked boolean, publish boolean,
        maintain boolean, started_at timestamp, ended_at timestamp, outcome string, rows_read bigint""",
    "source_columns": "run_id bigint, column_no int, column_name string, source_type string, is_nullable boolean",
    "table_versions": """version_id bigint, target_name string, base_version_id bigint, run_id bigint,
        committed_at timestamp, operation string, n_rows bigint""",
    "version_files": "version_id bigint, file_path string, size_bytes bigint",
    "lake_files": "file_path string, target_name string, area string, size_bytes bigint, modified_at timestamp",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read(spark, data_dir, name) for name in names]


def create_working_copy(
    spark: SparkSession, data_dir: str, name: str, lake: Lake | None = None
) -> LakeTable:
    """Copy a table into a writable lake table, using a new temporary lake by default."""
    table = (lake or Lake.temporary(spark)).table(name)
    table.replace(read(spark, data_dir, name))
    return table
