"""Shared helpers for document tables, which have `doc_id`, `text` and optionally other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Rows with equal id and text share a key."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return `row_key` and the full row nested in a `doc` struct, to avoid column name collisions in joins."""
    return docs.select(row_key(), F.struct("*").alias("doc"))
