"""Register a table version as a view in the Spark catalog so that it can be queried by name."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession

from lakehaul.functions.names import quoted, string_literal
from lakehaul.lake.versions import Version
from lakehaul.lake.writer import build_part_file_glob


def create_version_view(
    spark: SparkSession, view_name: str, version: Version, data_dir: str
) -> None:
    """Create or atomically update a view over a version's data files, so readers never see a mix of versions."""
    segments_by_n_columns = defaultdict(list)
    for segment in version.segments:
        segments_by_n_columns[segment.n_columns].append(segment)
    selects = []
    for n_columns, segments in segments_by_n_columns.items():
        paths = quoted(
            data_dir + "/{" + ",".join(segment.folder for segment in segments) + "}"
        )
        glob = string_literal(
            build_part_file_glob(segment.stamp for segment in segments)
        )
        selects.append(
            f"{_build_select_sql(version, n_columns)} FROM parquet.{paths} WITH ('pathGlobFilter' = {glob})"
        )
    query = (
        " UNION ALL ".join(selects) or f"{_build_select_sql(version, 0)} WHERE false"
    )

    properties = {
        **version.settings.table_properties,
        "lakehaul.version": str(version.number),
    }
    properties_sql = ", ".join(
        f"{string_literal(key)} = {string_literal(value)}"
        for key, value in properties.items()
    )
    if spark.catalog.tableExists(view_name):
        # CREATE OR REPLACE drops the view first, so a concurrent reader could get a table-not-found error.
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
        spark.sql(f"ALTER VIEW {view_name} SET TBLPROPERTIES ({properties_sql})")
    else:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} TBLPROPERTIES ({properties_sql}) AS {query}"
        )


def _build_select_sql(version: Version, n_stored_columns: int) -> str:
    """Build a SELECT clause for the full schema, filling columns after the first `n_stored_columns` with nulls."""
    select_exprs = [
        f"CAST({quoted(field.name) if index < n_stored_columns else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for index, field in enumerate(version.schema)
    ]
    return f"SELECT {', '.join(select_exprs)}"
