"""Publish loads to an Apache Iceberg catalog configured in the Spark session.

Iceberg provides versioning, time travel and row-level SQL, so each change is delegated to it as a single
statement. Extraction, staging and the journal work the same way as for any other lake.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from lakehaul.errors import NameCollision
from lakehaul.functions.names import quoted, string_literal
from lakehaul.functions.times import as_utc
from lakehaul.lake.root import LoadTarget

# Applied on top of the write settings: no shuffle on write, hashed object keys, cheap row-level changes.
ICEBERG_PROPERTIES = {
    "write.distribution-mode": "none",
    "write.object-storage.enabled": "true",
    "write.delete.mode": "merge-on-read",
    "write.update.mode": "merge-on-read",
    "write.merge.mode": "merge-on-read",
}
_SOURCE_PROPERTY = "lakehaul.source"
_ROW_HASH = "_row_hash"


class IcebergLake(LoadTarget):
    """A lake whose tables are in `<catalog>.<namespace>`. Only staging data and the journal are stored under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        catalog: str,
        namespace: str = "spark_load",
        **options,
    ):
        super().__init__(spark, root, **options)
        self.catalog = catalog
        self.namespace = namespace

    def table(self, name: str) -> IcebergTable:
        return IcebergTable(self, name.lower())

    def maintain(self, name: str, rewrite_all: bool = True) -> list[str]:
        """Compact a table, and return the SQL statements to expire its snapshots and remove orphan files.

        Both statements delete files from earlier runs, so executing them is left to the table's owner.
        """
        table = self.table(name)
        table.compact(rewrite_all)
        return table.cleanup_statements()


@dataclass(frozen=True)
class IcebergTable:
    """A reference to a table in an `IcebergLake`. The table may not exist yet."""

    lake: IcebergLake
    name: str

    @property
    def catalog_name(self) -> str:
        return ".".join(
            map(quoted, (self.lake.catalog, self.lake.namespace, self.name))
        )

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the current snapshot, or time travel to snapshot ID `version` or timestamp `as_of`."""
        if version is not None and as_of is not None:
            raise ValueError("give a snapshot id or a time, not both")
        as_of_clause = f" VERSION AS OF {version:d}" if version is not None else ""
        as_of_clause += (
            f" TIMESTAMP AS OF {_timestamp_literal(as_of)}" if as_of is not None else ""
        )
        return self.lake.spark.sql(f"SELECT * FROM {self.catalog_name}{as_of_clause}")

    def check_source(self, source_name: str | None) -> None:
        """Raise `NameCollision` if the table was loaded from a different source."""
        if source_name and self.lake.spark.catalog.tableExists(self.catalog_name):
            properties = dict(
                self.lake.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name}").collect()
            )
            existing_source = properties.get(_SOURCE_PROPERTY, source_name)
            if existing_source.lower() != source_name.lower():
                raise NameCollision(
                    f"{self.name} holds {existing_source}; loading {source_name} would overwrite it"
                )

    def replace(
        self, df: DataFrame, *, source_name: str | None = None, **_kwargs
    ) -> None:
        """Create the table or replace its data and schema. File sizing is handled by Iceberg."""
        self.check_source(source_name)
        properties = self.lake.settings.table_properties | ICEBERG_PROPERTIES
        if source_name:
            properties[_SOURCE_PROPERTY] = source_name
        self.lake.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.lake.catalog)}.{quoted(self.lake.namespace)}"
        )
        writer = df.writeTo(self.catalog_name).using("iceberg")
        for name, value in properties.items():
            writer = writer.tableProperty(name, value)
        writer.createOrReplace()

    def snapshot(self) -> tuple[None, DataFrame]:
        """Return the current data with no base version, since Iceberg checks each statement for conflicts itself."""
        return None, self.read()

    def delete(self, condition: Column) -> None:
        self.lake.spark.sql(
            f"DELETE FROM {self.catalog_name} AS t WHERE {self._as_sql(condition)}"
        )

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        set_clause = ", ".join(
            f"{quoted(name)} = {self._as_sql(value)}"
            for name, value in assignments.items()
        )
        self.lake.spark.sql(
            f"UPDATE {self.catalog_name} AS t SET {set_clause} WHERE {self._as_sql(condition)}"
        )

    def replace_keys(self, keys: DataFrame, source_df: DataFrame) -> None:
        """Delete rows matching the distinct `keys` and insert `source_df`. New columns are added first."""
        existing_columns = self.read().columns
        if new_fields := [
            field for field in source_df.schema if field.name not in existing_columns
        ]:
            columns_ddl = ", ".join(
                f"{quoted(field.name)} {field.dataType.simpleString()}"
                for field in new_fields
            )
            self.lake.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD COLUMN {columns_ddl}"
            )
        self._exchange(
            keys,
            source_df,
            " AND ".join(f"t.{name} = s.{name}" for name in map(quoted, keys.columns)),
        )

    def replace_where(self, condition: Column, source_df: DataFrame) -> None:
        """Delete rows matching `condition` and insert `source_df`.

        Uses MERGE because Iceberg rejects an overwrite whose filter matches only part of a file, as a date window
        does in an unpartitioned table. Joining on a row hash avoids skew.
        """
        row_hash = (
            f"xxhash64({', '.join(f't.{quoted(name)}' for name in source_df.columns)})"
        )
        predicate = self._as_sql(condition)
        deletes_sql = f"SELECT DISTINCT {row_hash} AS {_ROW_HASH} FROM {self.catalog_name} AS t WHERE {predicate}"
        hashed_df = source_df.alias("t").selectExpr("*", f"{row_hash} AS {_ROW_HASH}")
        self._exchange(
            self.lake.spark.sql(deletes_sql),
            hashed_df,
            f"{predicate} AND {row_hash} = s.{_ROW_HASH}",
        )

    def compact(self, rewrite_all: bool = True) -> DataFrame:
        """Run `rewrite_data_files` and return its output. Completed file groups are kept if the job is interrupted."""
        options = f"map('partial-progress.enabled', 'true', 'rewrite-all', '{str(rewrite_all).lower()}')"
        return self.lake.spark.sql(self._call("rewrite_data_files", options=options))

    def cleanup_statements(self) -> list[str]:
        """Build the SQL to expire snapshots and remove orphan files according to the lake's retention policy."""
        now = self.lake.now()
        retention = self.lake.retention
        snapshot_cutoff = _timestamp_literal(now - retention.version_age)
        orphan_cutoff = _timestamp_literal(now - retention.orphan_age)
        return [
            self._call(
                "expire_snapshots",
                older_than=snapshot_cutoff,
                retain_last=str(retention.keep_versions),
            ),
            self._call("remove_orphan_files", older_than=orphan_cutoff),
        ]

    def _exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, merge_condition: str
    ) -> None:
        """Run one MERGE that deletes target rows (`t`) matching `deletes_df` (`s`) and inserts `inserts_df`."""
        columns = [quoted(name) for name in inserts_df.columns if name != _ROW_HASH]
        view_name = f"changes_{uuid.uuid4().hex}"
        flagged_dfs = inserts_df.selectExpr(
            "*", "false AS _goes"
        ), deletes_df.selectExpr("*", "true AS _goes")
        flagged_dfs[0].unionByName(
            flagged_dfs[1], allowMissingColumns=True
        ).createTempView(view_name)
        try:
            self.lake.spark.sql(
                f"MERGE INTO {self.catalog_name} AS t USING {view_name} AS s ON s._goes AND {merge_condition}"
                " WHEN MATCHED THEN DELETE WHEN NOT MATCHED AND NOT s._goes"
                f" THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(f's.{name}' for name in columns)})"
            )
        finally:
            inserts_df.sparkSession.catalog.dropTempView(view_name)

    def _as_sql(self, expr: Column) -> str:
        """Resolve a column expression against the table (aliased as `t`) and return Spark's SQL for it."""
        plan = (
            self.read()
            .alias("t")
            .select(expr.alias("value"))
            ._jdf.queryExecution()
            .analyzed()
        )
        return plan.expressions().head().child().sql()

    def _call(self, procedure: str, **arguments: str) -> str:
        arguments = {"table": string_literal(self.catalog_name), **arguments}
        arguments_sql = ", ".join(
            f"{name} => {value}" for name, value in arguments.items()
        )
        return f"CALL {quoted(self.lake.catalog)}.system.{procedure}({arguments_sql})"


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{as_utc(timestamp).isoformat(' ')}'"
