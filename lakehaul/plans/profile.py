"""Profile candidate split keys using exact aggregates or fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.functions.times import micros_to_timestamp_ntz, timestamp_ntz_to_micros

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL quantile sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
_FREQUENT_ITEM_COUNTERS = 4_096
# A single task merges all partial sketches, so cap the number of scan tasks on very large tables.
_MAX_SKETCHING_TASKS = 16_384


def _aggregate_per_candidate(
    df: DataFrame, candidates: Sequence[str], agg_exprs: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row of metrics per candidate from a single aggregation, even if the input is empty."""
    structs = [
        F.struct(F.lit(name).alias("key_column"), *map(F.expr, exprs))
        for name, exprs in zip(candidates, agg_exprs)
    ]
    return df.agg(F.array(*structs).alias("records")).selectExpr("inline(records)")


def profile_keys(
    df: DataFrame, candidates: Sequence[str], keys_per_chunk: int = 100
) -> DataFrame:
    """Compute each candidate's exact null, distinct and chunk counts, top frequency and uniqueness in one scan."""
    keys = [quoted(name) for name in candidates]
    value_counts_df = df.groupingSets([[key] for key in keys], *keys).agg(
        F.count("*").alias("_rows"),
        *[
            (F.grouping(key) == 0).alias(f"_of_{index}")
            for index, key in enumerate(keys)
        ],
    )
    agg_exprs = [
        [
            f"coalesce(sum(IF(_of_{index} AND {key} IS NULL, _rows, 0)), 0) AS n_nulls",
            f"count({key}) AS n_distinct",
            f"coalesce(max(IF({key} IS NULL, 0, _rows)), 0) AS top_rows",
        ]
        for index, key in enumerate(keys)
    ]
    return _aggregate_per_candidate(value_counts_df, candidates, agg_exprs).selectExpr(
        "*",
        f"(n_distinct + {keys_per_chunk - 1:d}) DIV {keys_per_chunk:d} AS n_chunks",
        "n_nulls = 0 AND top_rows <= 1 AS is_unique",
    )


def estimate_key_counts(
    df: DataFrame,
    candidates: Sequence[str],
    date_column: str,
    keys_per_chunk: int = 100,
) -> DataFrame:
    """Estimate the cardinality of integer or string candidates per `period`.

    A period is a month of `date_column` as YYYY-MM, `none` for null dates, or `all`. The monthly
    sketches are merged for `all`, so the table is scanned once and no keys are shuffled.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("key_column"),
            F.hll_sketch_agg(quoted(name), _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for name in candidates
    ]
    month = F.expr(f"trunc(CAST({quoted(date_column)} AS DATE), 'month') AS month")
    monthly_df = (
        df.coalesce(_MAX_SKETCHING_TASKS)
        .groupBy(month)
        .agg(F.array(*sketches).alias("sketches"))
    )
    period_expr = "explode(array(coalesce(substring_index(CAST(month AS STRING), '-', 2), 'none'), 'all')) AS period"
    return (
        monthly_df.selectExpr("month", "inline(sketches)")
        .selectExpr("key_column", "sketch", period_expr)
        .groupBy("key_column", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"))
        .selectExpr(
            "*",
            f"(approx_keys + {keys_per_chunk - 1:d}) DIV {keys_per_chunk:d} AS approx_chunks",
        )
    )


def estimate_hot_keys(
    df: DataFrame, candidates: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values that account for at least `share` of the rows in one scan. Candidates must have the same type.

    There are no false negatives. The frequency error is below `share / 4`, so values with a
    frequency below `share / 2` are never returned.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    top_k = math.ceil(2 / share)
    n_counters = max(_FREQUENT_ITEM_COUNTERS, math.ceil(16 / share))
    agg_exprs = [
        [
            f"approx_top_k({quoted(name)}, {top_k}, {n_counters}) AS heaviest",
            "count(*) AS table_rows",
        ]
        for name in candidates
    ]
    return (
        _aggregate_per_candidate(
            df.coalesce(_MAX_SKETCHING_TASKS), candidates, agg_exprs
        )
        .selectExpr(
            "key_column", "table_rows", "inline(heaviest) AS (key_value, approx_rows)"
        )
        .where(f"key_value IS NOT NULL AND approx_rows >= table_rows * {0.75 * share}")
        .drop("table_rows")
    )


def estimate_split_points(df: DataFrame, key: str, n_ranges: int = 8) -> DataFrame:
    """Estimate quantiles that split a TIMESTAMP_NTZ key into `n_ranges` with similar row counts, in one scan.

    The sketch stores integer microseconds, so every split point exists in the data. `percentile_approx`
    uses doubles and would lose precision on extreme sentinel dates.
    """
    if n_ranges < 2:
        raise ValueError("cutting needs at least two ranges")
    micros = timestamp_ntz_to_micros(F.col(quoted(key)))
    sketch = F.col("sketch")
    sketch_df = df.coalesce(_MAX_SKETCHING_TASKS).agg(
        F.kll_sketch_agg_bigint(micros, _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    probabilities = F.lit([index / n_ranges for index in range(1, n_ranges)])
    quantiles = F.when(
        F.kll_sketch_get_n_bigint(sketch) > 0,
        F.kll_sketch_get_quantile_bigint(sketch, probabilities),
    )
    split_points_df = sketch_df.select(F.posexplode(quantiles).alias("index", "micros"))
    return split_points_df.select(
        F.expr("index + 1 AS cut_no"),
        micros_to_timestamp_ntz(F.col("micros")).alias("cut_at"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, total row count and null count, in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(quoted(name))).alias("n_nulls"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    return df.agg(F.array(*column_stats).alias("figures")).selectExpr("inline(figures)")
