"""Scans must return every source row exactly once, regardless of key or partitioning strategy."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakehaul import JdbcSource, JdbcTable
from lakehaul.errors import NameCollision, UnsuitableKey
from lakehaul.operators.frames import union_all
from lakehaul.operators.joins import KeySet
from lakehaul.plans.ranges import KeyRange, equal_width_split_points
from lakehaul.queries.billing import read
from lakehaul.sources.scans import (
    chunked_scan,
    balance_splits,
    range_scan,
    chunked_scan_all,
)
from lakehaul.sources.splits import Split, plan_ranges
from lakehaul.testing import EmbeddedDatabase
from tests.support import to_multiset, max_partition_fraction, explain_plan


@pytest.fixture(scope="module")
def lines(spark, awkward_data):
    return read(spark, awkward_data, "invoice_lines").selectExpr(
        "*", "DATE(sold_at) AS sold_on"
    )


@pytest.fixture(scope="module")
def table(spark, lines) -> Iterator[JdbcTable]:
    with EmbeddedDatabase(spark) as source:
        source.create_table(
            "Erp.Billing.Lines",
            lines.toDF(*map(str.upper, lines.columns)),
            indexes=["BRANCH"],
        )
        yield JdbcTable.open(spark, source.database, "Erp.Billing.Lines")


@pytest.mark.parametrize("key", ["account_id", "amount", "sold_at", "sold_on"])
@pytest.mark.parametrize("balanced", [False, True])
def test_ranges_cover_every_row_once(far_from_utc, table, lines, key, balanced):
    scan_df = range_scan(table, key, connections=3, balanced=balanced)
    assert scan_df.rdd.getNumPartitions() == 3
    assert to_multiset(scan_df) == to_multiset(lines)


@pytest.mark.parametrize(
    ("key", "keys_per_chunk"),
    [
        ("account_id", 30),
        ("amount", 1),
        ("sold_at", 100),
        ("sold_on", 7),
        ("branch", 1),
    ],
)
def test_chunks_cover_every_row_once(far_from_utc, table, lines, key, keys_per_chunk):
    batches = list(
        chunked_scan(
            table,
            key,
            keys_per_chunk,
            connections=3,
            spread_key="line_id",
            chunks_per_batch=5,
        )
    )
    assert len(batches) > 1
    assert all(batch.rdd.getNumPartitions() <= 3 for batch in batches)
    assert to_multiset(union_all(batches)) == to_multiset(lines)


@pytest.mark.parametrize("n_rows", [400, 40_000])
def test_splitting_skewed_range_preserves_equal_width_boundaries(spark, source, n_rows):
    source.create_table(
        "Erp.dbo.Gapped",
        spark.range(n_rows).selectExpr("IF(id = 0, 3000000000, id) AS ID"),
    )
    splits = plan_ranges(JdbcTable.open(spark, source.database, "Erp.dbo.Gapped"), "id")
    lower_bound_predicates = {split.condition.partition(" AND ")[0] for split in splits}
    assert {
        f'"ID" >= {point}' for point in equal_width_split_points(1, 3_000_000_000, 8)
    } <= lower_bound_predicates
    assert sum(split.n_rows for split in splits) == n_rows
    assert max(split.n_rows for split in splits) < n_rows / 8


@pytest.mark.parametrize(
    "key", ["id / 1000D", "CAST(id / 1000 AS DECIMAL(9, 3))", "timestamp_micros(id)"]
)
def test_splits_key_range_narrower_than_one_unit(spark, source, key):
    source.create_table("Erp.dbo.Narrow", spark.range(800).selectExpr(f"{key} AS K"))
    splits = plan_ranges(JdbcTable.open(spark, source.database, "Erp.dbo.Narrow"), "k")
    assert sum(split.n_rows for split in splits) == 800
    assert max(split.n_rows for split in splits) <= 100


@pytest.mark.parametrize("key", ["line_id", "branch"])
def test_empty_scan_preserves_schema(table, lines, key):
    [batch] = chunked_scan(table.where("1 = 0"), key)
    assert batch.dtypes == lines.dtypes
    assert batch.isEmpty()


def test_or_predicate_does_not_bypass_key_range(table, lines):
    filtered_table = table.within("invoice_id", KeyRange(7, 90, closed=True)).where(
        "is_return OR quantity > 5"
    )
    assert to_multiset(filtered_table.read()) == to_multiset(
        lines.where("invoice_id BETWEEN 7 AND 90 AND (is_return OR quantity > 5)")
    )
    assert "Filter" not in explain_plan(filtered_table.read())


def test_key_bounds_respect_filter(table, lines):
    condition = "account_id BETWEEN 20 AND 300"
    expected = lines.where(condition).selectExpr("min(account_id)", "max(account_id)")
    assert to_multiset(table.where(condition).key_bounds("account_id")) == to_multiset(
        expected
    )


def test_read_prunes_unselected_columns(table):
    assert "ReadSchema: struct<LINE_ID:bigint>" in explain_plan(table.read(["line_id"]))


def test_fetch_ranges_returns_matching_rows(table, lines):
    ranges = [
        KeyRange(hi=date(1900, 1, 2)),
        KeyRange(date(2024, 3, 10), date(2024, 3, 12)),
    ]
    actual = JdbcSource(table, "line_id").fetch_ranges("sold_at", ranges, ["line_id"])
    expected = lines.where(
        "sold_on <= '1900-01-01' OR sold_on IN ('2024-03-10', '2024-03-11')"
    ).select("line_id")
    assert to_multiset(actual) == to_multiset(expected)


def test_balances_connections_despite_key_gaps_and_hot_key(spark, source):
    gapped_key_expr = "IF(id = 0, 9000000000000000, id) AS GAPPED"
    source.create_table(
        "Erp.dbo.Skewed",
        spark.range(60_000).selectExpr(gapped_key_expr, "IF(id % 2 = 0, 7, id) AS HOT"),
    )
    table = JdbcTable.open(spark, source.database, "Erp.dbo.Skewed")
    assert max_partition_fraction(range_scan(table, "gapped", balanced=False)) > 0.99
    assert max_partition_fraction(range_scan(table, "gapped")) < 0.2
    assert max_partition_fraction(range_scan(table, "hot", spread_key="gapped")) < 0.2
    assert (
        max_partition_fraction(
            next(chunked_scan(table, "hot", 2000, spread_key="gapped"))
        )
        < 0.2
    )

    jdbc_source = JdbcSource(table, "hot", spread_key="gapped")
    assert (
        max_partition_fraction(
            jdbc_source.fetch_ranges("hot", [KeyRange(0, 9), KeyRange(20, 30)])
        )
        < 0.2
    )
    keys = KeySet(spark.range(7, 8).toDF("hot"))
    ranges_df = spark.sql("SELECT 7 AS lo, 7 AS hi, 30000 AS n_rows")
    assert (
        max_partition_fraction(jdbc_source.fetch_keys(keys, ranges_df, ["hot"])) < 0.2
    )


@pytest.mark.parametrize(
    ("primary_key", "is_shared"),
    [("NUMBER", True), ("SHOP, TILL, SALE", True), ("CODE", False)],
)
def test_splits_hot_and_null_keys_on_primary_key_by_default(
    spark, source, caplog, primary_key, is_shared
):
    key_exprs = (
        "10 * id - 500 AS NUMBER",
        "hex(id % 2) AS SHOP",
        "id % 5 AS TILL",
        "id DIV 10 AS SALE",
        "hex(id) AS CODE",
    )
    df = spark.range(9_000).selectExpr(
        *key_exprs, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS HOT"
    )
    source.create_table("Erp.DBO.SALES", df)
    not_null_statements = [
        f"ALTER TABLE DBO.SALES ALTER COLUMN {column} NOT NULL"
        for column in primary_key.split(", ")
    ]
    source.execute(
        *not_null_statements, f"ALTER TABLE DBO.SALES ADD PRIMARY KEY ({primary_key})"
    )
    table = JdbcTable.open(spark, source.database, "Erp.DBO.SALES")
    for scan_df in (range_scan(table, "hot"), chunked_scan_all(table, "hot", 200)):
        assert to_multiset(scan_df) == to_multiset(df)
        assert (max_partition_fraction(scan_df) < 0.2) == is_shared
    assert ("a spread_key would share them" in caplog.text) != is_shared


def test_balances_connections_for_low_cardinality_or_skewed_keys(spark, source):
    key_exprs = (
        "id % 40 AS FEW",
        "STRING(id % 40) AS FEW_TEXTS",
        "IF(id < 20000, id % 40, id) AS HEAVY_START",
    )
    df = spark.range(24_000).selectExpr(*key_exprs)
    source.create_table("Erp.dbo.Coarse", df, indexes=["HEAVY_START"])
    table = JdbcTable.open(spark, source.database, "Erp.dbo.Coarse")
    for key in df.columns:
        [batch] = chunked_scan(table, key, keys_per_chunk=100)
        assert max_partition_fraction(batch) < 0.2, key
        assert to_multiset(batch) == to_multiset(df), key


@pytest.mark.parametrize("key", ["branch", "is_return", "no_such_column"])
def test_range_scan_rejects_unsupported_or_missing_key(table, key):
    with pytest.raises(UnsuitableKey):
        range_scan(table, key)


def test_rejects_columns_that_differ_only_in_case(spark, source):
    source.execute('CREATE TABLE "dbo"."Twins" ("Id" INT, "ID" INT)')
    with pytest.raises(NameCollision):
        JdbcTable.open(spark, source.database, "Erp.dbo.Twins")


@given(st.lists(st.integers(0, 1000), min_size=1), st.integers(1, 9))
def test_balancing_preserves_all_splits(sizes, n_partitions):
    splits = [Split(f"part = {index}", size) for index, size in enumerate(sizes)]
    partitions = balance_splits(splits, n_partitions)
    assert sorted(split for partition in partitions for split in partition) == sorted(
        splits
    )
