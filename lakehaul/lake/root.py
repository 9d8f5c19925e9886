"""The entry point to a lake: a folder of tables, a staging area and a load journal."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lakehaul.functions.names import encode_portable_name, quoted, string_literal
from lakehaul.functions.times import as_utc, utc_now
from lakehaul.lake.journal import Journal
from lakehaul.lake.maintenance import MaintenanceReport, Retention, maintain
from lakehaul.lake.staging import Staging
from lakehaul.lake.table import LakeTable
from lakehaul.lake.versions import Version, VersionLog
from lakehaul.lake.writer import WriteSettings
from lakehaul.scratch import new_scratch_path
from lakehaul.storage import Storage


class TargetTable(Protocol):
    """The table interface required by a load. See `LakeTable` for method documentation."""

    def check_source(self, source_name: str | None) -> None: ...

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame: ...

    def replace(
        self,
        df: DataFrame,
        *,
        row_bytes: float | None,
        source_name: str | None,
        run_id: int | None,
    ) -> Version | None: ...


class LoadTarget(ABC):
    """Base class for load destinations. `root` and `staging_root` may be any URIs accessible to all executors.

    Each instance represents one program run and deletes only the files that it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        staging_root: str | None = None,
        settings: WriteSettings = WriteSettings(),
        retention: Retention = Retention(),
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.settings = settings
        self.retention = retention
        self.clock = clock
        self.storage = Storage(spark, root)
        self.staging_storage = Storage(
            spark, staging_root or f"{self.storage.root}/staging"
        )
        self.journal = Journal(spark, self.storage, self.now)

    def now(self) -> datetime:
        return as_utc(self.clock())

    def staging(self, name: str) -> Staging:
        """Create a staging folder for one run that loads the table `name`."""
        storage = self.staging_storage
        folder = storage.new_folder(
            f"{storage.root}/{encode_portable_name(name.lower())}"
        )
        return Staging(self.spark, storage, folder, self.settings)

    @abstractmethod
    def table(self, name: str) -> TargetTable:
        """Return a handle to the named table, which may not exist yet."""

    @abstractmethod
    def maintain(self, name: str, rewrite_all: bool = True):
        """Run table maintenance under the lake's retention policy and return a report."""


class Lake(LoadTarget):
    """Parquet tables stored under `root`, with no dependency other than Spark.

    Each can be queried as `<namespace>.<table>`. Without a namespace, nothing is registered in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        namespace: str | None = "spark_load",
        **options,
    ):
        super().__init__(spark, root, **options)
        self.namespace = namespace

    @classmethod
    def temporary(
        cls, spark: SparkSession, *, namespace: str | None = None, **options
    ) -> Lake:
        """Create an empty lake in the application's shared scratch folder, for testing a job."""
        return cls(
            spark, new_scratch_path(spark, "lake"), namespace=namespace, **options
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str, **options) -> Lake:
        """Open an existing lake and register every published table in the catalog. No rows are read or written."""
        lake = cls(spark, root, **options)
        lake.create_namespace()
        for table in lake.tables():
            table.register()
        return lake

    def create_namespace(self) -> None:
        if self.namespace:
            location = string_literal(f"{self.storage.root}/_catalog")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION {location}"
            )

    def table(self, name: str) -> LakeTable:
        return LakeTable(self, name)

    def tables(self) -> list[LakeTable]:
        """Return the tables that have at least one version, sorted by name."""
        log_paths = self.storage.matches(f"{self.storage.root}/tables/*/_log")
        latest_versions = [
            VersionLog(self.storage, log_path).newest() for log_path in log_paths
        ]
        return [
            self.table(name)
            for name in sorted(
                version.target_name for version in latest_versions if version
            )
        ]

    def maintain(self, name: str, rewrite_all: bool = True) -> MaintenanceReport:
        """Compact a table, expire its old versions and remove its orphan files."""
        return maintain(self.table(name), rewrite_all)
