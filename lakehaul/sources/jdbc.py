"""JDBC access to source databases and their tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from lakehaul.errors import NameCollision
from lakehaul.functions.names import (
    TableName,
    find_column,
    normalize_column_names,
    quoted,
)
from lakehaul.functions.times import timestamp_ntz_to_utc
from lakehaul.operators.frames import lowercase_columns, union_all
from lakehaul.plans.ranges import KeyRange
from lakehaul.sources.dialects import Dialect, get_dialect

FETCH_SIZE = 100_000


@dataclass(frozen=True)
class Database:
    """Connection settings for a source database.

    `options` are passed to Spark's JDBC reader, e.g. `user`, `password` and `fetchsize`. With
    `without_locks`, reads neither wait for writers nor block them, but may return duplicate rows,
    miss rows, or see uncommitted changes (dirty reads).
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    without_locks: bool = False
    server: str = ""
    dialect: Dialect | None = None

    def __post_init__(self):
        object.__setattr__(self, "dialect", self.dialect or get_dialect(self.url))

    @classmethod
    def sql_server(
        cls,
        server: str,
        database: str,
        *,
        port: int = 1433,
        user: str | None = None,
        password: str = "",
        trust_certificate: bool = False,
        without_locks: bool = False,
    ) -> Database:
        """Configure an encrypted SQL Server connection. Uses Windows authentication if no `user` is given."""
        options = {
            "driver": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
            "databaseName": database,
            "encrypt": "true",
            "trustServerCertificate": str(trust_certificate).lower(),
        }
        options |= (
            {"user": user, "password": password}
            if user
            else {"integratedSecurity": "true"}
        )
        return cls(
            f"jdbc:sqlserver://{server}:{port:d}", options, without_locks, server
        )

    def describe(self, spark: SparkSession, statement: str) -> StructType:
        """Return a query's result schema without fetching any rows."""
        return self._open(spark, statement).schema

    def primary_key(self, spark: SparkSession, table: TableName) -> list[str]:
        """Return the primary key columns, or an empty list for a view or a table without a primary key."""
        with closing(self._connect(spark, table)) as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                connection.getCatalog(), table.schema, table.table
            )
            return [
                result_set.getString("COLUMN_NAME")
                for _ in iter(result_set.next, False)
            ]

    def query(
        self,
        spark: SparkSession,
        statement: str,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result.

        Each of the `predicates` filters on the result columns and defines one partition. Without
        predicates, a single connection reads all rows. `statement` must be trusted input.
        """
        select_list, decode_exprs = self._transport(self.describe(spark, statement))
        return self._open(
            spark, f"SELECT {select_list} FROM ({statement}\n) q", predicates
        ).selectExpr(*decode_exprs)

    def query_all(self, spark: SparkSession, statements: Sequence[str]) -> DataFrame:
        """Union the results of queries with the same schema, in order, with one partition per query."""
        select_list, decode_exprs = self._transport(self.describe(spark, statements[0]))
        dfs = [
            self._open(spark, f"SELECT {select_list} FROM ({statement}\n) q")
            for statement in statements
        ]
        return union_all(dfs).selectExpr(*decode_exprs)

    def _transport(self, schema: StructType) -> tuple[str, list[str]]:
        """Build the source SELECT list for `schema` and the Spark expressions that decode its result."""
        source_exprs, decode_exprs = [], []
        for index, column in enumerate(schema):
            source_exprs.append(self.dialect.quote(column.name))
            decode_expr = f"CAST({quoted(column.name)} AS {_lake_type(column)})"
            if encode_expr := self.dialect.export(column):
                source_exprs.append(
                    f"{encode_expr} AS {self.dialect.quote(f'exported__{index}')}"
                )
                decode_expr = self.dialect.restore(column, f"exported__{index}")
            decode_exprs.append(f"{decode_expr} AS {quoted(column.name)}")
        return ", ".join(source_exprs), decode_exprs

    def _connect(self, spark: SparkSession, table: TableName) -> JavaObject:
        """Open a `java.sql.Connection` through Spark's connection factory, so it authenticates like the JDBC reader."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_map = spark._jvm.PythonUtils.toScalaMap(
            {name: str(value) for name, value in self.options.items()}
        )
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.dialect.table(table), scala_map
        )
        return (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _open(
        self,
        spark: SparkSession,
        statement: str,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        options = {"preferTimestampNTZ": "true", "fetchsize": str(FETCH_SIZE)}
        if self.without_locks and self.dialect.unlocked_session:
            options["sessionInitStatement"] = self.dialect.unlocked_session
        options |= {name: str(value) for name, value in self.options.items()}
        return spark.read.jdbc(
            self.url, f"({statement}\n) src", predicates=predicates, properties=options
        )


def _lake_type(column: StructField) -> str:
    """Return the column's lake type, preserving signed `smallint`, which Spark widens for most databases."""
    is_smallint = column.metadata.get(
        "jdbcClientType", ""
    ).lower() == "smallint" and column.metadata.get("isSigned")
    return "smallint" if is_smallint else column.dataType.simpleString()


@dataclass(frozen=True)
class JdbcTable:
    """A source table with optional filter conditions. Column lookups are case-insensitive.

    The conditions are pushed down in every query, whether it reads bounds, keys or rows.
    """

    spark: SparkSession
    database: Database
    name: TableName
    schema: StructType
    conditions: tuple[str, ...] = ()
    utc_columns: tuple[str, ...] = ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: Database,
        name: str | Sequence[str],
        utc_columns: Sequence[str] = (),
    ) -> JdbcTable:
        """Open a table, fetching its current schema from the database.

        `utc_columns` lists timezone-naive timestamp columns that hold UTC and should be loaded as `TimestampType`.
        """
        table = cls(
            spark,
            database,
            TableName.of(name),
            StructType(),
            utc_columns=tuple(map(str.lower, utc_columns)),
        )
        try:
            schema = database.describe(spark, table.select("*"))
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            raise NameCollision(
                f"{table.name} has columns that differ only in case"
            ) from error
        normalize_column_names(schema.names)
        return replace(table, schema=schema)

    @cached_property
    def integer_key_columns(self) -> list[str]:
        """The integer columns of the table's primary key."""
        pk_columns = self.database.primary_key(self.spark, self.name)
        return [
            col.name
            for col in self.schema
            if col.name in pk_columns and isinstance(col.dataType, IntegralType)
        ]

    def column(self, name: str) -> StructField:
        """Look up a column in the source schema, with its original casing and type."""
        return find_column(self.schema, name)

    def quoted(self, name: str) -> str:
        """Return the column name quoted for the source dialect."""
        return self.database.dialect.quote(self.column(name).name)

    def where(self, condition: str | None) -> JdbcTable:
        """Filter by a trusted SQL condition in the source dialect. A None or blank condition is a no-op."""
        if condition is None or not condition.strip():
            return self
        return replace(self, conditions=(*self.conditions, condition))

    def within(self, column: str, key_range: KeyRange) -> JdbcTable:
        """Filter to rows where `column` is in `key_range`."""
        return self.where(self.range_condition(column, key_range))

    def range_condition(self, column: str, key_range: KeyRange) -> str:
        """Build a predicate in the source dialect that restricts `column` to `key_range`."""
        source_field = self.column(column)
        return self.database.dialect.within(
            source_field.name, key_range.as_type(source_field.dataType)
        )

    def null_condition(self, column: str) -> str:
        return f"{self.quoted(column)} IS NULL"

    def select(self, expressions: str) -> str:
        """Build a SELECT over the filtered table. Each condition is parenthesized in case it contains an OR."""
        dialect = self.database.dialect
        hint = dialect.unlocked_hint if self.database.without_locks else ""
        where = " AND ".join(f"({condition}\n)" for condition in self.conditions)
        return f"SELECT {expressions} FROM {dialect.table(self.name)}{hint}" + (
            f" WHERE {where}" if where else ""
        )

    def key_bounds(self, key: str) -> DataFrame:
        """Return one row with the minimum (`lo`) and maximum (`hi`) of `key`, computed in the database."""
        return self.query(self.bounds_statement(key))

    def bounds_statement(self, key: str) -> str:
        quote = self.database.dialect.quote
        column = self.quoted(key)
        min_expr = f"MIN({column}) AS {quote('lo')}"
        max_expr = f"MAX({column}) AS {quote('hi')}"
        if self.conditions:
            return self.select(f"{min_expr}, {max_expr}")
        # Some databases only optimize MIN and MAX into index lookups when they are queried separately.
        return f"SELECT * FROM ({self.select(min_expr)}) low_end, ({self.select(max_expr)}) high_end"

    def query(
        self, statement: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        return self.database.query(self.spark, statement, predicates)

    def query_all(self, statements: Sequence[str]) -> DataFrame:
        return self.database.query_all(self.spark, statements)

    def read(
        self,
        columns: Sequence[str] | None = None,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table with lowercase column names and one partition per predicate, fetching only `columns`."""
        df = lowercase_columns(self.query(self.select("*"), predicates))
        df = df.withColumns(
            {
                name: timestamp_ntz_to_utc(F.col(quoted(name)))
                for name in self.utc_columns
            }
        )
        return (
            df
            if columns is None
            else df.select(*[quoted(name.lower()) for name in columns])
        )
