"""Shared test helpers."""

from __future__ import annotations

import io
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.lake.table import LakeTable
from lakehaul.lake.versions import Version
from lakehaul.scratch import materialize

NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_STDOUT_LOCK = threading.Lock()


@dataclass
class FakeClock:
    """A manually advanced clock for tests."""

    now: datetime

    def __call__(self) -> datetime:
        return self.now

    def advance(self, **duration: float) -> None:
        self.now += timedelta(**duration)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts. Unlike `collect`, Arrow does not convert timestamps to the system time zone."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset so comparisons ignore order but account for duplicates."""
    if isinstance(rows, DataFrame):
        rows = (tuple(record.values()) for record in collect_dicts(rows))
    return Counter(rows)


def explain_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        size
        for _, size in materialize(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_parquet_files(folder: str) -> list[Path]:
    return sorted(local_path(folder).rglob("part-*.parquet"))


def list_version_files(table: LakeTable, version: Version | None = None) -> set[Path]:
    """Return the Parquet files in a version's segment folders. Defaults to the current version."""
    segments = (version or table.version()).segments
    return {
        path
        for segment in segments
        for path in list_parquet_files(f"{table.data_folder}/{segment.folder}")
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert column names and rows match DuckDB's result for `sql` over the Parquet files in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        connection.register("actual", df.toArrow())

        def sample_unmatched_rows(left: str, right: str) -> list[tuple]:
            diff_sql = f"FROM {left} EXCEPT ALL FROM {right}"
            return connection.sql(
                f"SELECT COLUMNS(*)::VARCHAR FROM ({diff_sql}) LIMIT 5"
            ).fetchall()

        expected_columns = connection.table("expected").columns
        assert (
            df.columns == expected_columns
        ), f"expected the columns {expected_columns}, got {df.columns}"
        extra_rows = sample_unmatched_rows("actual", "expected")
        missing_rows = sample_unmatched_rows("expected", "actual")
        assert (
            not extra_rows and not missing_rows
        ), f"surplus rows: {extra_rows}\nlacking rows: {missing_rows}"


def check_queries(
    spark: SparkSession, queries: Mapping[str, tuple[Callable, str]], data_dir: str
) -> dict[str, Future]:
    """Check queries against reference SQL and return a future for each. Run concurrently, as small jobs leave cores idle."""

    def check_query(query: Callable[[SparkSession, str], DataFrame], sql: str) -> None:
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        plan = explain_plan(result_df)
        assert not any(operator in plan for operator in NON_SCALABLE_OPERATORS), plan

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_query, query, sql)
            for name, (query, sql) in queries.items()
        }
