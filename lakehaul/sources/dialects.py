"""SQL dialects: identifier quoting, literal formatting and lossless transfer of dates and times.

Spark's JDBC reader passes dates and times through `java.sql` classes, which apply the JVM's time
zone and skip the ten days of the Gregorian cutover in October 1582. To avoid this, a dialect has
the database encode these values as strings or integers, which Spark decodes to the original values.
"""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql.types import DateType, StructField, TimestampNTZType

from lakehaul.functions.names import TableName
from lakehaul.functions.times import MICROS_PER_DAY
from lakehaul.plans.ranges import KeyRange


def is_time_of_day(field: StructField) -> bool:
    """Return whether a JDBC column is a SQL `time`, which is loaded as a wall-clock time on 1970-01-01."""
    return bool(field.metadata.get("logical_time_type"))


class Dialect:
    """Standard SQL dialect, compatible with PostgreSQL. Subclass it for databases with different syntax."""

    count = "COUNT"
    widest_money = "DECIMAL(38, 4)"
    unlocked_session: str | None = None
    unlocked_hint = ""

    def quote(self, name: str) -> str:
        """Quote and escape an identifier."""
        return '"' + name.replace('"', '""') + '"'

    def table(self, name: TableName) -> str:
        """Return the quoted, schema-qualified table name. The connection determines the database."""
        return f"{self.quote(name.schema)}.{self.quote(name.table)}"

    def literal(self, value: Any) -> str:
        """Format a value as a safely escaped SQL literal."""
        if isinstance(value, str):
            return self._text(value)
        if isinstance(value, datetime):
            utc_value = value.astimezone(UTC) if value.tzinfo else value
            return self._timestamp(
                utc_value.isoformat(" ", "microseconds"), zoned=value.tzinfo is not None
            )
        if isinstance(value, date):
            return self._date(value.isoformat())
        if (
            isinstance(value, bool)
            or not isinstance(value, int | float | Decimal)
            or not math.isfinite(value)
        ):
            raise TypeError(f"{value!r} cannot be the end of a key range")
        return format(
            value,
            (
                "f"
                if isinstance(value, Decimal)
                else ".16E" if isinstance(value, float) else "d"
            ),
        )

    def within(self, column: str, key_range: KeyRange) -> str:
        """Build a predicate that restricts `column` to `key_range`."""
        identifier = self.quote(column)
        predicates = []
        if key_range.lo is not None:
            predicates.append(f"{identifier} >= {self.literal(key_range.lo)}")
        if key_range.hi is not None:
            predicates.append(
                f"{identifier} {'<=' if key_range.closed else '<'} {self.literal(key_range.hi)}"
            )
        return " AND ".join(predicates) or f"{identifier} IS NOT NULL"

    def remainder(self, dividend: str, divisor: int) -> str:
        """Build an integer modulo expression. The result has the sign of `dividend`."""
        return f"MOD({dividend}, {divisor:d})"

    def numbered(self, statement: str, order_by: str, alias: str) -> str:
        """Add a 1-based row number to a query, following the database's sort order for `order_by`."""
        return f"SELECT q.*, ROW_NUMBER() OVER (ORDER BY {self.quote(order_by)}) AS {self.quote(alias)} FROM ({statement}) q"

    def export(self, field: StructField) -> str | None:
        """Return the source SQL expression that encodes a column for transfer, or None if no encoding is needed."""
        if not isinstance(field.dataType, DateType | TimestampNTZType):
            return None
        return self._as_text(self.quote(field.name))

    def restore(self, field: StructField, encoded_col: str) -> str:
        """Return the Spark SQL expression that decodes `encoded_col` to the original value of `field`."""
        string_expr = (
            f"'1970-01-01 ' || {encoded_col}" if is_time_of_day(field) else encoded_col
        )
        return f"CAST({string_expr} AS {field.dataType.simpleString()})"

    def _text(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def _date(self, text: str) -> str:
        return f"DATE '{text}'"

    def _timestamp(self, text: str, zoned: bool) -> str:
        return f"TIMESTAMP WITH TIME ZONE '{text}'" if zoned else f"TIMESTAMP '{text}'"

    def _as_text(self, column: str) -> str:
        return f"CAST({column} AS VARCHAR(32))"


class SqlServer(Dialect):
    """Transact-SQL dialect. Uses `COUNT_BIG` because `COUNT` overflows beyond about two billion rows."""

    count = "COUNT_BIG"
    unlocked_session = "SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED"
    unlocked_hint = " WITH (NOLOCK)"

    def quote(self, name: str) -> str:
        return "[" + name.replace("]", "]]") + "]"

    def table(self, name: TableName) -> str:
        return ".".join(map(self.quote, name))

    def remainder(self, dividend: str, divisor: int) -> str:
        return f"({dividend}) % {divisor:d}"

    def _text(self, text: str) -> str:
        # Only add the N prefix when needed: a Unicode literal prevents index seeks on varchar columns.
        return ("" if text.isascii() else "N") + super()._text(text)

    def _date(self, text: str) -> str:
        return f"CAST('{text}' AS date)"

    def _timestamp(self, text: str, zoned: bool) -> str:
        return f"CAST('{text}' AS {'datetimeoffset' if zoned else 'datetime2'})"

    def _as_text(self, column: str) -> str:
        return f"CONVERT(varchar(32), {column}, 121)"


class Derby(Dialect):
    """Dialect for Apache Derby, which is bundled with Spark.

    Timestamps are encoded as integers because Derby formats them in the JVM's time zone.
    """

    widest_money = "DECIMAL(31, 4)"
    unlocked_session = "SET CURRENT ISOLATION = UR"

    def numbered(self, statement: str, order_by: str, alias: str) -> str:
        return f"SELECT q.*, ROW_NUMBER() OVER () AS {self.quote(alias)} FROM ({statement} ORDER BY {self.quote(order_by)}) q"

    def export(self, field: StructField) -> str | None:
        if not self._is_timestamp(field):
            return super().export(field)
        column = self.quote(field.name)
        packed_date = (
            f"(BIGINT(YEAR({column})) * 16 + MONTH({column})) * 32 + DAY({column})"
        )
        packed_minutes = (
            f"(({packed_date}) * 24 + HOUR({column})) * 60 + MINUTE({column})"
        )
        return f"({packed_minutes}) * 60000000 + BIGINT(SECOND({column}) * 1000000 + 0.5E0)"

    def restore(self, field: StructField, encoded_col: str) -> str:
        if not self._is_timestamp(field):
            return super().restore(field, encoded_col)
        packed_date = f"({encoded_col} DIV {MICROS_PER_DAY})"
        midnight = f"CAST(make_date({packed_date} DIV 512, {packed_date} DIV 32 % 16, {packed_date} % 32) AS TIMESTAMP_NTZ)"
        return f"{midnight} + {encoded_col} % {MICROS_PER_DAY} * INTERVAL 1 MICROSECOND"

    def _date(self, text: str) -> str:
        return f"DATE('{text}')"

    def _timestamp(self, text: str, zoned: bool) -> str:
        return f"TIMESTAMP('{text.removesuffix('+00:00')}')"

    @staticmethod
    def _is_timestamp(field: StructField) -> bool:
        return isinstance(field.dataType, TimestampNTZType) and not is_time_of_day(
            field
        )


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL."""
    dialects = {"sqlserver": SqlServer, "derby": Derby}
    return dialects.get(url.lower().removeprefix("jdbc:").partition(":")[0], Dialect)()
