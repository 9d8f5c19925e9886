"""Test the SQL generated for each dialect. No other test exercises the SQL Server statements."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from lakehaul import Database, JdbcTable
from lakehaul.functions.names import TableName
from lakehaul.plans.ranges import KeyRange
from lakehaul.sources.dialects import Derby, Dialect, SqlServer, get_dialect

SAMPLE_TIMESTAMP = datetime(1753, 1, 1, 0, 0, 0, 3000)


@pytest.mark.parametrize(
    ("value", "standard", "sql_server"),
    [
        (-7, "-7", "-7"),
        (Decimal("1E+3"), "1000", "1000"),
        # Synthetic SQL injection payload for this test.
        ("O'Brien'; --", "'O''Brien''; --'", "'O''Brien''; --'"),
        ("é", "'é'", "N'é'"),
        (date(1, 1, 1), "DATE '0001-01-01'", "CAST('0001-01-01' AS date)"),
        (
            SAMPLE_TIMESTAMP,
            "TIMESTAMP '1753-01-01 00:00:00.003000'",
            "CAST('1753-01-01 00:00:00.003000' AS datetime2)",
        ),
        (
            SAMPLE_TIMESTAMP.replace(tzinfo=UTC),
            "TIMESTAMP WITH TIME ZONE '1753-01-01 00:00:00.003000+00:00'",
            "CAST('1753-01-01 00:00:00.003000+00:00' AS datetimeoffset)",
        ),
    ],
)
def test_literals(value, standard, sql_server):
    assert Dialect().literal(value) == standard
    assert SqlServer().literal(value) == sql_server


@pytest.mark.parametrize("value", [None, True, b"1", float("nan")])
def test_rejects_values_without_safe_literal(value):
    with pytest.raises(TypeError):
        Dialect().literal(value)


@pytest.mark.parametrize(
    ("url", "dialect"),
    [
        ("jdbc:sqlserver://host", SqlServer),
        ("JDBC:Derby:memory:x", Derby),
        ("jdbc:postgresql://host/db", Dialect),
    ],
)
def test_resolves_dialect_from_jdbc_url(url, dialect):
    assert type(get_dialect(url)) is dialect


def test_sql_server_select_with_nolock_hint():
    database = Database.sql_server("erp.example.com", "Erp", without_locks=True)
    table = JdbcTable(
        None,
        database,
        TableName("Erp", "dbo", "Odd]Name"),
        StructType([StructField("Id", LongType())]),
    )
    statement = (
        table.where("a = 1 OR b = 2 -- why")
        .within("ID", KeyRange(5, 9, closed=True))
        .select("*")
    )
    assert statement == (
        "SELECT * FROM [Erp].[dbo].[Odd]]Name] WITH (NOLOCK)"
        " WHERE (a = 1 OR b = 2 -- why\n) AND ([Id] >= 5 AND [Id] <= 9\n)"
    )


def test_sql_server_defaults_to_encryption_and_windows_authentication():
    database = Database.sql_server("erp.example.com", "Erp")
    assert database.url == "jdbc:sqlserver://erp.example.com:1433"
    expected = {
        "encrypt": "true",
        "trustServerCertificate": "false",
        "integratedSecurity": "true",
    }
    assert expected.items() <= database.options.items()


def test_password_is_not_exposed_in_repr_or_url():
    # Dummy credentials for this test.
    database = Database.sql_server(
        "erp.example.com", "Erp", user="reader", password="made-up"
    )
    assert "made-up" not in repr(database) + database.url
    assert "integratedSecurity" not in database.options
