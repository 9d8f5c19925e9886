"""Queries that parse the XML columns of contacts and calls into relational columns and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehaul.operators.xml import (
    expand_column_set,
    flatten_xml,
    shred_xml,
    unpivot_column_set,
)
from lakehaul.queries.billing import read


def _read_contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "contacts").select("contact_id", "card")


def _read_column_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "call_log").select("call_id", "column_set")


def xml_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, first phone number, postcode, phone count and parse status of each contact card."""
    text_xpaths = {
        "contact_name": "/contact/name",
        "phone": "/contact/phone",
        "postcode": "/contact/address/postcode",
    }
    return shred_xml(
        _read_contact_cards(spark, data_dir),
        "card",
        text_xpaths,
        counts={"n_phones": "/contact/phone"},
    )


def xml_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable contact card into one row per XML element, with its path and text."""
    return flatten_xml(_read_contact_cards(spark, data_dir), "card")


def sparse_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four common sparse columns from each call's column set as typed columns."""
    fields = {
        "first_name": ("PositiveFirstName", "string"),
        "last_name": ("PositiveLastName", "string"),
        "callback_code": ("CallbackCode", "string"),
        "rating": ("Rating", "int"),
    }
    return expand_column_set(_read_column_sets(spark, data_dir), "column_set", fields)


def sparse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each call's populated sparse columns into name-value rows."""
    return unpivot_column_set(_read_column_sets(spark, data_dir), "column_set")
