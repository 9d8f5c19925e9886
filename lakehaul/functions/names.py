"""Map source identifiers to lake identifiers, as Python strings or column expressions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakehaul.errors import NameCollision, UnsuitableKey


class TableName(NamedTuple):
    """The three-part name of a source table."""

    database: str
    schema: str
    table: str

    @classmethod
    def of(cls, name: str | Sequence[str]) -> TableName:
        """Read `database.schema.table`, or take the three parts as given if one holds a dot."""
        parts = name.split(".") if isinstance(name, str) else list(name)
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"expected database.schema.table, got {name!r}")
        return cls(*parts)

    @property
    def target(self) -> str:
        """The flattened name of the target table in the lake."""
        return "_".join(part.lower() for part in self)

    def __str__(self) -> str:
        return ".".join(self)


def quoted(name: str) -> str:
    """Quote a Spark identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape text as a Spark SQL string literal, for statements that cannot be parameterized."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def encode_portable_name(name: str) -> str:
    """Encode a lowercase name using only characters that every catalog and file system accepts.

    Each UTF-8 byte of any other character is escaped as `x<hex>__`, so distinct names never collide.
    """
    if not name:
        raise ValueError("a table needs a name")
    escape_pattern = r"[^a-z0-9_]|\A_|x(?=[0-9a-f]{2}__)"
    return re.sub(
        escape_pattern,
        lambda match: "".join(f"x{byte:02x}__" for byte in match[0].encode()),
        name,
    )


def decode_portable_name(encoded_name: Column) -> Column:
    """Decode a column of names produced by `encode_portable_name`."""
    return F.try_url_decode(F.regexp_replace(encoded_name, "x([0-9a-f]{2})__", "%$1"))


def normalize_column_names(source_names: Sequence[str]) -> list[str]:
    """Lowercase column names, preserving spaces, dots and accents. Raise `NameCollision` if any collide."""
    normalized = [name.lower() for name in source_names]
    name_counts = Counter(normalized)
    collisions = [name for name in source_names if name_counts[name.lower()] > 1]
    if collisions:
        raise NameCollision(f"these columns differ only in case: {collisions}")
    return normalized


def find_column(schema: StructType, name: str) -> StructField:
    """Look up a column case-insensitively, so that both source and lake names resolve."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise UnsuitableKey(f"there is no column {name!r} among {schema.names}")


def unicode_lower(text: Column | str) -> Column:
    """Lowercase using locale-independent Unicode rules. Plain `lower` depends on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def target_name(
    database: Column | str, schema: Column | str, table: Column | str
) -> Column:
    """Column equivalent of `TableName.target`."""
    return F.concat_ws(
        "_", unicode_lower(database), unicode_lower(schema), unicode_lower(table)
    )
