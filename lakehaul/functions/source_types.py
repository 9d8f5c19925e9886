"""Map SQL Server column types to lake types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakehaul.functions.names import unicode_lower

# Source types grouped by the lake type they map to. Decimals keep their precision and scale.
LAKE_TYPES = {
    "int": ["int"],
    "bigint": ["bigint"],
    "smallint": ["smallint"],
    "date": ["date"],
    "boolean": ["bit"],
    "decimal(19,4)": ["money"],
    "string": ["char", "nchar", "varchar", "nvarchar", "uniqueidentifier", "xml"],
    "timestamp_ntz": ["datetime", "datetime2", "time"],
    "timestamp": ["datetimeoffset"],
    "binary": ["geometry", "geography"],
}
_NAME_AND_ARGUMENTS = r"(?s)\A([^()]+)(?:\(.*\))?\z"
_DECIMAL = r"\Adecimal\([0-9]+,[0-9]+\)\z"
_SEVEN_DIGIT_TIME = r"\A(?:datetime2|time)(?:\(7\))?\z"


def normalize_type(source_type: Column | str) -> Column:
    """Lowercase a type declaration and remove spaces, so that equivalent declarations compare equal."""
    return F.replace(unicode_lower(source_type), F.lit(" "), F.lit(""))


def to_lake_type(normalized_type: Column) -> Column:
    """Return the lake type for a normalized source type, or null if it is unmapped and needs manual review."""
    type_map = F.create_map(
        *[
            F.lit(name)
            for target, sources in LAKE_TYPES.items()
            for source in sources
            for name in (source, target)
        ]
    )
    base_type = F.regexp_extract(normalized_type, _NAME_AND_ARGUMENTS, 1)
    return F.when(normalized_type.rlike(_DECIMAL), normalized_type).otherwise(
        F.try_element_at(type_map, base_type)
    )


def is_lossy_type(normalized_type: Column) -> Column:
    """Check whether loading this type loses a time zone offset or the seventh fractional-second digit."""
    return normalized_type.startswith("datetimeoffset") | normalized_type.rlike(
        _SEVEN_DIGIT_TIME
    )
