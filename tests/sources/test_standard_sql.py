"""Test the standard SQL dialect by running its statements in DuckDB instead of over JDBC."""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lakehaul import Database, JdbcSource, JdbcTable
from lakehaul.operators.compare import (
    align_control_totals,
    compare_by_chunk,
    control_totals_by_key,
    row_control_totals,
)
from lakehaul.queries.billing import read
from tests.support import to_multiset


@pytest.fixture
def database(awkward_data, monkeypatch) -> Iterator[Database]:
    """Expose the change feed as a source table with a case- and accent-insensitive string key."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.execute(
            "CREATE TABLE changes AS SELECT * REPLACE (invoice_no COLLATE NOCASE.NOACCENT AS invoice_no)"
            f" FROM '{awkward_data}/invoice_changes.parquet'"
        )

        def open_in_duckdb(_database, spark, statement, predicates=None):
            partition_queries = [
                f"SELECT * FROM ({statement}\n) src WHERE {predicate}"
                for predicate in predicates or ["true"]
            ]
            result = pa.concat_tables(
                pa.table(connection.sql(query)) for query in partition_queries
            )
            df = spark.createDataFrame(
                result, from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
            )
            return df.coalesce(len(partition_queries))

        monkeypatch.setattr(Database, "_open", open_in_duckdb)
        yield Database("jdbc:postgresql://unused")


def test_database_chunk_totals_match_spark(spark, far_from_utc, awkward_data, database):
    df = read(spark, awkward_data, "invoice_changes")
    columns = ("invoice_id", "total", "landed_at")
    source = JdbcSource(
        JdbcTable.open(spark, database, "memory.main.changes"),
        "invoice_id",
        connections=3,
    )
    actual = align_control_totals(
        source.fetch_figures(*columns, 5), row_control_totals(df, *columns), 5
    )
    assert to_multiset(compare_by_chunk(actual)) == to_multiset(
        compare_by_chunk(control_totals_by_key(df, df, *columns, 5))
    )
