"""Compare control totals computed in the database with those Spark computes from the same rows."""

from __future__ import annotations

import pytest

from lakehaul import JdbcSource, JdbcTable
from lakehaul.operators.compare import (
    align_control_totals,
    compare_by_chunk,
    control_totals_by_key,
    row_control_totals,
)
from tests.support import to_multiset


@pytest.fixture
def sales(spark):
    """Return sales with a key gap, duplicate, hot and null keys, and amounts that exceed double precision."""
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id DIV 2 + IF(id > 2500, 9000000000, 0) END AS sale",
        "CAST(IF(id BETWEEN 400 AND 700, NULL, 900000000000000.0001 - id) AS DECIMAL(19,4)) AS amount",
        "CAST(id / 7 AS DECIMAL(10,5)) AS weight",
        "timestamp_micros(1700000000000001 + id * 7919 % 1000 * 60000000) AS edited",
    )


def open_jdbc_source(spark, source, df) -> JdbcSource:
    source.create_table("Erp.dbo.Sales", df, indexes=["sale"])
    return JdbcSource(
        JdbcTable.open(spark, source.database, "Erp.dbo.Sales", ["edited"]),
        "sale",
        connections=3,
    )


@pytest.mark.parametrize(
    ("amount", "in_database"), [("amount", True), ("weight", False)]
)
def test_control_totals_match_with_and_without_pushdown(
    spark, far_from_utc, source, sales, amount, in_database
):
    columns = ("sale", amount, "edited")
    stale_df = sales.where("sale % 200 != 5 OR sale IS NULL")
    source_totals = open_jdbc_source(spark, source, sales).fetch_figures(
        *columns, keys_per_chunk=40
    )
    assert (source_totals.count() < 50) == in_database
    assert source_totals.rdd.getNumPartitions() <= 3

    actual = to_multiset(
        compare_by_chunk(
            align_control_totals(
                source_totals, row_control_totals(stale_df, *columns), 40
            )
        )
    )
    assert actual == to_multiset(
        compare_by_chunk(control_totals_by_key(sales, stale_df, *columns, 40))
    )
    assert {is_match for *_, is_match in actual} == {True, False}


def test_empty_table_has_no_control_totals(spark, source, sales):
    assert (
        open_jdbc_source(spark, source, sales.where("false"))
        .fetch_figures("sale", "amount", "edited", 40)
        .collect()
        == []
    )
