"""Load relational tables into a data lake with PySpark, then refresh and maintain them."""

from lakehaul.lake.iceberg import IcebergLake
from lakehaul.lake.maintenance import Retention
from lakehaul.lake.root import Lake
from lakehaul.lake.writer import WriteSettings
from lakehaul.plans.windows import DateWindow
from lakehaul.sources.jdbc import Database, JdbcTable
from lakehaul.sources.partial import FrameSource, JdbcSource

__all__ = [
    "Database",
    "DateWindow",
    "FrameSource",
    "IcebergLake",
    "JdbcSource",
    "JdbcTable",
    "Lake",
    "Retention",
    "WriteSettings",
]
