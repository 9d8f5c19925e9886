"""Skew-aware joins that salt hot keys to keep partitions balanced.

Broadcast eligibility is always determined by the session's `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakehaul.functions.names import quoted
from lakehaul.operators.frames import estimate_size_bytes, select_columns
from lakehaul.scratch import materialize

HOT_KEY_ROWS = 2_000
_SAMPLE_FRACTION = 0.01
# A key outside the 1,000 most frequent accounts for under 0.1% of the rows and does not need salting.
_MAX_SALTED_KEYS = 1_000
# Broadcast hash table overhead per column of each key, excluding the value itself.
_KEY_OVERHEAD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key; `how` is inner, left, semi or anti.

    Uses a plain join if Spark will broadcast the lookup. Otherwise, one scan of the join keys detects
    hot keys, whose rows are salted across tasks, with the lookup row replicated for each salt.
    The result does not depend on which hot keys are detected. Computing the salt reads
    every column of `df`, so drop unused columns first.
    """
    on = list(on)
    lookup_columns = (
        [name for name in lookup_df.columns if name not in on]
        if how in ("inner", "left")
        else []
    )
    can_broadcast = estimate_size_bytes(lookup_df) <= get_broadcast_threshold(
        df.sparkSession
    )
    salt_counts = {} if can_broadcast else _compute_hot_key_salt_counts(df, on)
    if not salt_counts:
        return select_columns(df.join(lookup_df, on, how), df.columns + lookup_columns)

    key_hash = _join_key_hash_expr(df, on)
    is_hot_key = (
        f"{key_hash} IN ({', '.join(f'{hot_hash}L' for hot_hash in salt_counts)})"
    )
    n_salts = f"map({', '.join(f'{hot_hash}L, {count}' for hot_hash, count in salt_counts.items())})[{key_hash}]"
    # Use a hash instead of a random number so the salt is deterministic across task retries.
    hashable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = f"pmod(hash(spark_partition_id(), {', '.join(hashable_columns)}), {n_salts})"
    salted_df = df.withColumn("_salt", F.expr(f"IF({is_hot_key}, {salt}, 0)"))
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, IF({is_hot_key}, {n_salts} - 1, 0)))")
    )
    return select_columns(
        salted_df.join(replicated_df, [*on, "_salt"], how), df.columns + lookup_columns
    )


def _join_key_hash_expr(df: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes the join key, cast to its types in `df` so both sides hash identically."""
    cast_exprs = [
        f"TRY_CAST({quoted(name)} AS {dtype})"
        for name, dtype in select_columns(df, on).dtypes
    ]
    return f"xxhash64({', '.join(cast_exprs)})"


def _compute_hot_key_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its sampled row count."""
    sample_df = select_columns(df, on).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = (
        sample_df.groupBy(F.expr(_join_key_hash_expr(df, on)))
        .count()
        .where(f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}")
    )
    hot_key_counts = dict(
        counts_df.orderBy(F.desc("count")).limit(_MAX_SALTED_KEYS).collect()
    )
    n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_hot_rows = sum(hot_key_counts.values())
    return {
        key_hash: math.ceil(n_salts * count / total_hot_rows)
        for key_hash, count in hot_key_counts.items()
    }


class KeySet:
    """A reusable set of distinct keys for filtering a large table with semi and anti joins.

    The size is computed on construction. Small sets are broadcast to avoid shuffling the
    table; large sets use a salted join. Keys containing a null never match.
    """

    def __init__(self, keys: DataFrame):
        """Wrap keys that are already deduplicated and cheap to rescan. Otherwise use `of`."""
        self.columns = keys.columns
        self.rows = keys
        length_exprs = [
            f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
            for name in self.columns
        ]
        key_bytes = " + ".join(
            f"{length} + {_KEY_OVERHEAD_BYTES}" for length in length_exprs
        )
        range_key = (
            quoted(self.columns[0])
            if isinstance(keys.schema[0].dataType, IntegralType)
            else "NULL"
        )
        stats_df = keys.selectExpr(
            "count(*)",
            f"coalesce(sum({key_bytes}), 0)",
            f"min({range_key})",
            f"max({range_key})",
        )
        self.n_keys, self._n_bytes, self._lo, self._hi = stats_df.first()

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> KeySet:
        """Build a materialized key set from the distinct values of `columns` in `df`."""
        return cls(materialize(select_columns(df, columns).distinct()))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set. For integer keys, a min/max filter enables row group pruning."""
        if self._lo is not None:
            df = df.where(
                f"{quoted(self.columns[0])} BETWEEN {self._lo} AND {self._hi}"
            )
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if not self.n_keys:
            return df if how == "anti" else df.where("false")
        if self._n_bytes > get_broadcast_threshold(df.sparkSession):
            return join_lookup(df, self.rows, self.columns, how)
        return select_columns(
            df.join(F.broadcast(self.rows), self.columns, how), df.columns
        )
