"""TOML configuration for a lake, its source databases and the tables to load.

See `examples/lake.toml` for every section. Passwords are never stored in the file; it only names
the environment variables that contain them.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from lakehaul.errors import InvalidConfig
from lakehaul.functions.names import TableName
from lakehaul.jobs.load import LoadSpec
from lakehaul.lake.iceberg import IcebergLake
from lakehaul.lake.maintenance import Retention
from lakehaul.lake.root import Lake, LoadTarget
from lakehaul.lake.writer import WriteSettings
from lakehaul.sources.jdbc import Database


@dataclass(frozen=True)
class Config:
    """Raw config sections. Objects are built lazily, so running a report does not require a password."""

    lake: Mapping[str, Any]
    write: Mapping[str, Any] = field(default_factory=dict)
    retention: Mapping[str, Any] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)
    databases: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    tables: Sequence[Mapping[str, Any]] = ()

    @classmethod
    def read(cls, path: str | Path) -> Config:
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise InvalidConfig(f"cannot read {path}: {error}") from error
        return _build_from_options(str(path), cls, sections)

    def open_lake(self, spark: SparkSession) -> LoadTarget:
        """Return an Iceberg lake if the `lake` section sets `catalog`, otherwise a Parquet lake."""
        policies = {
            "settings": _build_from_options(
                "[write]", _build_write_settings, self.write
            ),
            "retention": _build_from_options(
                "[retention]", _build_retention, self.retention
            ),
        }
        lake_cls = IcebergLake if "catalog" in self.lake else Lake
        return _build_from_options(
            "[lake]", lake_cls, {**self.lake, **policies, "spark": spark}
        )

    def database(self, name: str) -> Database:
        if name not in self.databases:
            raise InvalidConfig(f"there is no section [databases.{name}]")
        return _build_from_options(
            f"[databases.{name}]", _build_database, self.databases[name]
        )

    def spec(self, options: Mapping[str, Any]) -> LoadSpec:
        """Build a `LoadSpec`. The `database` option names a config section and defaults to the table's database."""
        name = _parse_table_name(options)
        database = self.database(options.get("database", name.database))
        return _build_from_options(
            f"table {name}", LoadSpec, {**options, "database": database}
        )

    def specs(self, targets: Sequence[str] = ()) -> list[LoadSpec]:
        """Return the load specs for the given target tables, or for all configured tables by default."""
        configured = [_parse_table_name(options).target for options in self.tables]
        requested = {target.lower() for target in targets or configured}
        if unknown := sorted(requested.difference(configured)):
            raise InvalidConfig(f"no listed table is loaded into {', '.join(unknown)}")
        return [
            self.spec(options)
            for options, target in zip(self.tables, configured)
            if target in requested
        ]


def _parse_table_name(options: Mapping[str, Any]) -> TableName:
    return _build_from_options(
        "[[tables]]", TableName.of, {"name": options.get("table", "")}
    )


def _build_from_options[T](
    error_context: str, factory: Callable[..., T], options: Mapping[str, Any]
) -> T:
    try:
        return factory(**options)
    except (TypeError, ValueError) as error:
        raise InvalidConfig(f"{error_context}: {error}") from error


def _build_write_settings(
    max_writers: int = WriteSettings.max_writers, **others
) -> WriteSettings:
    """Build write settings. TOML has no null, so `max_writers = 0` means unlimited."""
    return WriteSettings(max_writers=max_writers or None, **others)


def _build_retention(
    version_minutes: float = 1,
    keep_versions: int = 1,
    orphan_days: float = 3,
    silent_run_hours: float = 24,
) -> Retention:
    version_age = timedelta(minutes=version_minutes)
    orphan_age = timedelta(days=orphan_days)
    return Retention(
        version_age, keep_versions, orphan_age, timedelta(hours=silent_run_hours)
    )


def _build_database(password_env: str | None = None, **options) -> Database:
    """Build a `Database` from a JDBC `url`, or from `server` and `database` for SQL Server."""
    if "password" in options:
        raise ValueError(
            "keep the password in an environment variable, and name that as password_env"
        )
    credentials = {"user": options.pop("user")} if "user" in options else {}
    if password_env:
        if password_env not in os.environ:
            raise ValueError(f"the environment variable {password_env} is not set")
        credentials["password"] = os.environ[password_env]
    if "url" not in options:
        return Database.sql_server(**options, **credentials)
    return Database(
        **{**options, "options": {**options.get("options", {}), **credentials}}
    )
