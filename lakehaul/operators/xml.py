"""Parse XML columns, which are ingested as raw text, into relational columns and rows.

A sparse column set is an XML fragment with no root and one element per non-null sparse column.
Each operator parses a value only once and avoids a shuffle on large tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from lakehaul.functions.names import quoted
from lakehaul.functions.xml import elements_at, first_text, parse_elements
from lakehaul.operators.frames import repartition_if_small

_SET_ROOT = "set"


def shred_xml(
    df: DataFrame,
    column: str,
    texts: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace an XML column with columns extracted from it.

    `texts` maps output columns to paths such as `/contact/name` and extracts the text of the first
    match; `counts` gives the number of matches. `<column>_state` is `missing`, `malformed` or `ok`.
    The extracted columns are null unless the state is `ok`.
    """
    document = F.col(quoted(column))
    elements = F.col("_elements")
    max_depth = max((path.count("/") for path in texts.values()), default=0)
    state = (
        F.when(document.isNull(), "missing")
        .when(elements.isNull(), "malformed")
        .otherwise("ok")
    )
    new_columns = {f"{column}_state": state}
    new_columns |= {name: first_text(elements, path) for name, path in texts.items()}
    new_columns |= {
        name: F.array_size(elements_at(elements, path))
        for name, path in (counts or {}).items()
    }
    return (
        _parse_xml_elements(df, document, max_depth)
        .withColumns(new_columns)
        .drop(column, "_elements")
    )


def flatten_xml(df: DataFrame, column: str) -> DataFrame:
    """Explode well-formed documents into one row per element, with its position, path and text (leaves only)."""
    parsed_df = _parse_xml_elements(df, F.col(quoted(column)), text_depth=0)
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode(_elements) AS (_index, _element)"
    ).selectExpr(
        "*",
        "_index + 1 AS element_no",
        "_element.path AS element_path",
        "_element.text AS element_text",
    )
    return exploded_df.drop(column, "_elements", "_index", "_element")


def expand_column_set(
    df: DataFrame, column: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Replace a column set with its typed sparse columns and a `malformed` flag.

    `fields` maps each output column to an element name and a data type. Missing elements and
    values that cannot be cast produce null.
    """
    elements = F.col("_elements")
    new_columns = {"malformed": F.col(quoted(column)).isNotNull() & elements.isNull()}
    for name, (element, type_name) in fields.items():
        new_columns[name] = _strict_cast(
            first_text(elements, f"/{_SET_ROOT}/{element}"), DataType.fromDDL(type_name)
        )
    return (
        _parse_column_set_elements(df, column)
        .withColumns(new_columns)
        .drop(column, "_elements")
    )


def unpivot_column_set(df: DataFrame, column: str) -> DataFrame:
    """Unpivot well-formed column sets into one row per non-null sparse column, with its position, name and text."""
    explode_expr = "posexplode(filter(_elements, element -> element.depth = 2)) AS (_index, _element)"
    unpivoted_df = _parse_column_set_elements(df, column).selectExpr("*", explode_expr)
    unpivoted_df = unpivoted_df.selectExpr(
        "*",
        "_index + 1 AS element_no",
        "substring_index(_element.path, '/', -1) AS column_name",
        "_element.text AS column_value",
    )
    return unpivoted_df.drop(column, "_elements", "_index", "_element")


def _parse_xml_elements(df: DataFrame, document: Column, text_depth: int) -> DataFrame:
    return repartition_if_small(df).withColumn(
        "_elements", parse_elements(document, text_depth)
    )


def _parse_column_set_elements(df: DataFrame, column: str) -> DataFrame:
    document = F.concat(
        F.lit(f"<{_SET_ROOT}>"), quoted(column), F.lit(f"</{_SET_ROOT}>")
    )
    return _parse_xml_elements(df, document, text_depth=2)


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Like Spark's `try_cast`, but return null for integers with surrounding whitespace or a plus sign."""
    if isinstance(data_type, IntegralType):
        text = F.regexp_extract(text, r"\A-?[0-9]+\z", 0)
    return text.try_cast(data_type)
