"""Push control totals down to the source database, so that only per-chunk aggregates are transferred."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from lakehaul.functions.times import timestamp_ntz_to_utc
from lakehaul.operators.frames import collect_values
from lakehaul.sources.jdbc import JdbcTable
from lakehaul.sources.splits import plan_ranges, has_spark_sort_order


def can_push_down_totals(
    table: JdbcTable, key: str, amount: str, modified_at: str
) -> bool:
    """Return whether the database and Spark are guaranteed to compute the same totals for the same rows.

    A database may round numbers and sort strings differently from Spark.
    """
    amount_type = table.column(amount).dataType
    is_exact = isinstance(amount_type, IntegralType) or (
        isinstance(amount_type, DecimalType) and amount_type.scale <= 4
    )
    return (
        is_exact
        and has_spark_sort_order(table, key)
        and has_spark_sort_order(table, modified_at)
    )


def read_chunk_control_totals(
    table: JdbcTable,
    key: str,
    amount: str,
    modified_at: str,
    keys_per_chunk: int,
    connections: int,
) -> DataFrame:
    """Read a table's `operators.compare.row_control_totals`, aggregated over chunks of `keys_per_chunk` sorted keys.

    Each query covers one key range, so a chunk that spans two ranges is returned as two partial aggregates.
    Distinct keys are counted per range first, giving each query the offset that aligns its chunk boundaries.
    """
    if keys_per_chunk < 1:
        raise ValueError("a chunk needs at least one key")
    *range_splits, null_split = plan_ranges(table, key, connections)
    splits_to_read = [
        split for split in (null_split, *range_splits) if split.n_rows
    ] or [null_split]
    partitions = [table.where(split.condition) for split in splits_to_read]
    statements = [
        _build_chunk_totals_sql(
            partition, key, amount, modified_at, keys_per_chunk, key_offset
        )
        for partition, key_offset in zip(
            partitions,
            accumulate(_count_distinct_keys(partitions, key, connections), initial=0),
        )
    ]
    totals_df = table.query_all(statements).coalesce(connections)

    def to_lake_type(agg_col: str, source_col: str) -> Column:
        return (
            timestamp_ntz_to_utc(F.col(agg_col))
            if source_col.lower() in table.utc_columns
            else F.col(agg_col)
        )

    return totals_df.select(
        to_lake_type("first_key", key).alias("key"),
        to_lake_type("last_key", key).alias("last_key"),
        F.col("n_keys").cast("long").alias("n_keys"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("total").cast("decimal(38,4)").alias("total"),
        to_lake_type("modified", modified_at).alias("modified"),
    )


def _count_distinct_keys(
    partitions: list[JdbcTable], key: str, connections: int
) -> list[int]:
    """Count the distinct keys in each partition, treating null as one key."""
    count_fn = partitions[0].database.dialect.count
    distinct_expr = f"DISTINCT {partitions[0].quoted(key)}"
    statements = [
        f"SELECT {index} AS part, {count_fn}(*) AS n_keys FROM ({partition.select(distinct_expr)}) d"
        for index, partition in enumerate(partitions)
    ]
    return [
        n_keys
        for _, n_keys in sorted(
            collect_values(partitions[0].query_all(statements).coalesce(connections))
        )
    ]


def _build_chunk_totals_sql(
    table: JdbcTable,
    key: str,
    amount: str,
    modified_at: str,
    chunk_size: int,
    key_offset: int,
) -> str:
    dialect = table.database.dialect
    key_col = dialect.quote("k")
    row_number_col = dialect.quote("place")
    per_key_sql = table.select(
        f"{table.quoted(key)} AS {key_col}, {dialect.count}(*) AS n_rows, MAX({table.quoted(modified_at)}) AS modified,"
        f" SUM(CAST({table.quoted(amount)} AS {dialect.widest_money})) AS total"
    )
    ranked_sql = dialect.numbered(
        f"{per_key_sql} GROUP BY {table.quoted(key)}", "k", "place"
    )
    rank = f"{row_number_col} - 1 + {key_offset % chunk_size:d}"
    chunked_sql = f"SELECT r.*, {rank} - {dialect.remainder(rank, chunk_size)} AS chunk_start FROM ({ranked_sql}) r"
    return (
        f"SELECT MIN({key_col}) AS first_key, MAX({key_col}) AS last_key, {dialect.count}(*) AS n_keys, SUM(n_rows) AS n_rows,"
        f" SUM(total) AS total, MAX(modified) AS modified FROM ({chunked_sql}) c GROUP BY chunk_start"
    )
