"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from lakehaul.functions.names import normalize_column_names, quoted

_ROWS_PER_TASK = 100_000
_MIN_REPARTITION_BYTES = 128 * 2**10
_MIN_SPLIT_BYTES = 4 * 2**20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark a size estimate and avoids a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_values(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame known to be small as tuples. Unlike `collect`, return timezone-aware UTC timestamps."""
    return list(_convert_timestamps_to_utc(df.collect(), df.schema))


def iterate_values(df: DataFrame) -> Iterator[tuple]:
    """Like `collect_values`, but fetch one partition at a time."""
    return _convert_timestamps_to_utc(df.toLocalIterator(), df.schema)


def _convert_timestamps_to_utc(
    rows: Iterable[Sequence], schema: StructType
) -> Iterator[tuple]:
    timestamp_mask = [isinstance(field.dataType, TimestampType) for field in schema]
    for row in rows:
        yield tuple(
            value.astimezone(UTC) if is_timestamp and value else value
            for is_timestamp, value in zip(timestamp_mask, row)
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by literal name, quoting each name to allow special characters."""
    return df.select(*map(quoted, columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Normalize column names to the lake's lowercase convention, rejecting names that differ only in case."""
    return df.toDF(*normalize_column_names(df.columns))


def exact_sum(amount_col: str) -> Column:
    """Sum a monetary column at maximum decimal precision to avoid overflow on large tables."""
    return F.expr(f"sum(CAST({quoted(amount_col)} AS DECIMAL(38,4)))")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a file scan."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split.

    Useful before expensive per-row work, such as parsing highly compressed text. Larger inputs
    are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        <= estimate_size_bytes(df)
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism)


def coalesce_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a materialized DataFrame based on its row count, without a shuffle, to avoid writing small files."""
    return df.coalesce(n_rows // _ROWS_PER_TASK + 1)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, distributing large counts across tasks."""
    chunks_df = df.where(f"{count_col} > 0").withColumn(
        "_done", F.expr(f"explode(sequence(0L, {count_col} - 1, {_ROWS_PER_TASK}L))")
    )
    repeated_df = chunks_df.repartition(*map(quoted, chunks_df.columns)).withColumn(
        "_copy",
        F.expr(f"explode(sequence(1L, least({count_col} - _done, {_ROWS_PER_TASK}L)))"),
    )
    return repeated_df.drop(count_col, "_done", "_copy")
