"""Individual steps for publishing an extract to a lake table. Each query reads back and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehaul.jobs.load import publish_staging
from lakehaul.lake.root import Lake
from lakehaul.queries.billing import read, create_working_copy


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the products table, which covers every column type, as zstd Parquet and read it back."""
    staging = Lake.temporary(spark).staging("products")
    staging.add(read(spark, data_dir, "products"))
    return staging.read()


STAGE_BATCH_SQL = "SELECT * FROM products"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lake's invoices with the source rows, which have one additional column."""
    table = create_working_copy(spark, data_dir, "lake_invoices")
    table.replace(read(spark, data_dir, "invoices"))
    return table.read()


REPLACE_TABLE_SQL = "SELECT * FROM invoices"


def sized_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the call log with at most 24 writers, sizing the output files from the staged data."""
    lake = Lake.temporary(spark)
    with lake.staging("call_log") as staging:
        staging.add(read(spark, data_dir, "call_log"))
        publish_staging(lake, "call_log", staging, allow_empty=True)
    return lake.table("call_log").read()


SIZED_WRITE_SQL = "SELECT * FROM call_log"
