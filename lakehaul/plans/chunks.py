"""Split a table's keys into chunks so that a large extract runs as many short queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.operators.ordered import rank_keys, scan_groups

NULL_KEY_CHUNK = -1


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a split key, including null."""
    return df.select(quoted(key)).distinct()


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows per split key value, as `key` and `n_rows`. This is the input to all chunk plans."""
    return df.groupBy(F.col(quoted(key)).alias("key")).agg(F.count("*").alias("n_rows"))


def chunks_by_keys(key_counts: DataFrame, keys_per_chunk: int = 100) -> DataFrame:
    """Plan chunks of `keys_per_chunk` consecutive keys; only the last may be smaller. Null keys form chunk -1."""
    if keys_per_chunk < 1:
        raise ValueError("a chunk needs at least one key")
    ranked_df, _ = rank_keys(key_counts, "key", "_rank")
    chunk_id = F.expr(f"coalesce(_rank DIV {keys_per_chunk:d}, {NULL_KEY_CHUNK})")
    return _summarize_chunks(ranked_df.withColumn("chunk_id", chunk_id))


def chunks_by_rows(key_counts: DataFrame, rows_per_chunk: int = 1000) -> DataFrame:
    """Plan chunks of consecutive keys with about `rows_per_chunk` rows each. Use this for skewed keys.

    A key is never split, so chunk IDs have gaps after a hot key. Null keys form chunk -1.
    """
    if rows_per_chunk < 1:
        raise ValueError("a chunk needs at least one row")
    non_null_count = F.expr("IF(key IS NULL, 0, n_rows)")
    cumulative_df = scan_groups(
        key_counts, [], ["key"], totals={"_rows_before": non_null_count}
    )
    chunk_id = F.expr(
        f"IF(key IS NULL, {NULL_KEY_CHUNK}, _rows_before DIV {rows_per_chunk:d})"
    )
    return _summarize_chunks(cumulative_df.withColumn("chunk_id", chunk_id))


def _summarize_chunks(chunked_keys_df: DataFrame) -> DataFrame:
    return chunked_keys_df.groupBy("chunk_id").agg(
        F.min("key").alias("lo"),
        F.max("key").alias("hi"),
        F.count("key").alias("n_keys"),
        F.sum("n_rows").alias("n_rows"),
    )
