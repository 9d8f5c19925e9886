"""Tests for the calls made to an Iceberg catalog. Spark does not bundle Iceberg, so the calls are mocked."""

from __future__ import annotations

from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, ParseException

from lakehaul import IcebergLake
from lakehaul.errors import NameCollision

NAME = "`glue`.`spark_load`.`erp_dbo_items`"


@pytest.fixture
def iceberg(spark, tmp_path) -> IcebergLake:
    lake = IcebergLake(
        spark,
        str(tmp_path),
        catalog="glue",
        clock=lambda: datetime(2024, 3, 15, 12, tzinfo=UTC),
    )
    lake.spark = Mock()
    lake.spark.sql.return_value.collect.return_value = [
        ("lakehaul.source", "Erp.dbo.Items")
    ]
    return lake


def test_load_creates_or_replaces_table_with_properties(iceberg):
    mock_df = Mock()
    writer = mock_df.writeTo.return_value.using.return_value
    writer.tableProperty.return_value = writer
    iceberg.table("Erp_dbo_Items").replace(mock_df, source_name="Erp.dbo.Items")

    mock_df.writeTo.assert_called_once_with(NAME)
    writer.createOrReplace.assert_called_once()
    properties = dict(call.args for call in writer.tableProperty.call_args_list)
    assert properties["write.parquet.compression-codec"] == "zstd"
    assert properties["write.target-file-size-bytes"] == "134217728"
    assert properties["write.merge.mode"] == "merge-on-read"


def test_rejects_different_source(iceberg):
    with pytest.raises(NameCollision):
        iceberg.table("erp_dbo_items").check_source("Other.dbo.Items")


def test_maintenance_compacts_and_returns_cleanup_statements(iceberg):
    assert iceberg.maintain("erp_dbo_items") == [
        f"CALL `glue`.system.expire_snapshots(table => '{NAME}',"
        " older_than => TIMESTAMP '2024-03-15 11:59:00+00:00', retain_last => 1)",
        f"CALL `glue`.system.remove_orphan_files(table => '{NAME}',"
        " older_than => TIMESTAMP '2024-03-12 12:00:00+00:00')",
    ]
    iceberg.spark.sql.assert_called_once_with(
        f"CALL `glue`.system.rewrite_data_files(table => '{NAME}',"
        " options => map('partial-progress.enabled', 'true', 'rewrite-all', 'true'))"
    )


def test_spark_can_parse_procedure_calls(spark, iceberg):
    for statement in [
        *iceberg.maintain("erp_dbo_it'ems"),
        iceberg.spark.sql.call_args.args[0],
    ]:
        with pytest.raises(AnalysisException) as exc_info:
            spark.sql(statement)
        assert not isinstance(exc_info.value, ParseException)


def test_time_travel(iceberg):
    iceberg.table("erp_dbo_items").read(version=42)
    iceberg.spark.sql.assert_called_once_with(f"SELECT * FROM {NAME} VERSION AS OF 42")
