"""Reconcile a lake table with its source, or compare two versions of a table.

Both sides are unioned and aggregated, so partial aggregation runs before the shuffle and heavily
skewed keys cost no more than other keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.operators.frames import select_columns
from lakehaul.operators.joins import join_lookup
from lakehaul.operators.ordered import scan_groups


def _union_source_and_lake(
    source_df: DataFrame, lake_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        select_columns(source_df, columns)
        .withColumn("_in_source", F.lit(True))
        .unionByName(
            select_columns(lake_df, columns).withColumn("_in_source", F.lit(False))
        )
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the multiset difference of two DataFrames over their shared columns.

    Return one row for each distinct row whose count differs, with `change_type` (`added` or `removed`)
    and `n_copies`.
    """
    shared_cols = [name for name in old_df.columns if name in new_df.columns]
    count_delta = F.expr("sum(IF(_in_source, 1, -1)) AS _surplus")
    deltas_df = (
        _union_source_and_lake(new_df, old_df, shared_cols)
        .groupBy(*map(quoted, shared_cols))
        .agg(count_delta)
    )
    return deltas_df.where("_surplus != 0").selectExpr(
        *map(quoted, shared_cols),
        "IF(_surplus > 0, 'added', 'removed') AS change_type",
        "abs(_surplus) AS n_copies",
    )


def compare_by_key(
    source_df: DataFrame, lake_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is `missing`, `extra`, `repeated` or `different` in the lake.

    Source keys must be unique. `differing_columns` lists the shared columns in which any lake row
    differs from the source row.
    """
    value_cols = sorted(
        name
        for name in lake_df.columns
        if name in source_df.columns and name not in keys
    )
    expected_df = source_df.select(
        *map(quoted, keys),
        F.struct(F.lit(1), *map(quoted, value_cols)).alias("_original"),
    )
    mismatch_exprs = [
        f"NOT {quoted(name)} <=> _original.{quoted(name)} AS _{index}"
        for index, name in enumerate(value_cols)
    ]
    joined_df = join_lookup(
        select_columns(lake_df, [*keys, *value_cols]), expected_df, keys
    )
    flags_df = joined_df.selectExpr(
        *map(quoted, keys), "false AS _in_source", *mismatch_exprs
    ).unionByName(
        source_df.selectExpr(*map(quoted, keys), "true AS _in_source"),
        allowMissingColumns=True,
    )
    mismatched_names = [
        F.when(F.bool_or(f"_{index}"), name) for index, name in enumerate(value_cols)
    ]
    per_key_df = flags_df.groupBy(*map(quoted, keys)).agg(
        F.expr("bool_or(_in_source) AS _in_source"),
        F.expr("count_if(NOT _in_source) AS lake_rows"),
        F.concat_ws(",", *mismatched_names).alias("_differing"),
    )
    return per_key_df.selectExpr(
        *map(quoted, keys),
        """CASE WHEN lake_rows = 0 THEN 'missing' WHEN NOT _in_source THEN 'extra'
                WHEN lake_rows > 1 THEN 'repeated' WHEN _differing != '' THEN 'different' END AS finding""",
        "lake_rows",
        "IF(_in_source AND lake_rows > 0, _differing, NULL) AS differing_columns",
    ).where("finding IS NOT NULL")


def row_control_totals(
    df: DataFrame, key_col: str, amount_col: str, modified_at_col: str
) -> DataFrame:
    """Map each row to control totals for a key range: `key`, `last_key`, `n_keys`, `n_rows`, `total` and `modified`."""
    return df.selectExpr(
        f"{quoted(key_col)} AS key",
        f"{quoted(key_col)} AS last_key",
        "1L AS n_keys",
        "1L AS n_rows",
        f"CAST({quoted(amount_col)} AS DECIMAL(38,4)) AS total",
        f"{quoted(modified_at_col)} AS modified",
    )


def control_totals_by_key(
    source_df: DataFrame,
    lake_df: DataFrame,
    key_col: str,
    amount_col: str,
    modified_at_col: str,
    keys_per_chunk: int = 100,
) -> DataFrame:
    """Compute each side's row count, total amount and latest modification time per key, and assign a `chunk_id`.

    Chunks are contiguous ranges of the sorted source keys. A key found only in the lake is assigned to
    the chunk of the preceding source key, or to the first chunk if there is none.
    """
    return align_control_totals(
        *(
            row_control_totals(df, key_col, amount_col, modified_at_col)
            for df in (source_df, lake_df)
        ),
        keys_per_chunk,
    )


def align_control_totals(
    source_df: DataFrame, lake_df: DataFrame, keys_per_chunk: int
) -> DataFrame:
    """Build the `control_totals_by_key` result from the `row_control_totals` of both sides.

    The source may pre-aggregate consecutive keys within a chunk. Their totals are reported under the first key.
    """
    if keys_per_chunk < 1:
        raise ValueError("a chunk needs at least one key")
    agg_exprs = [
        "max(IF(_in_source, n_keys, 0)) AS _source_keys",
        "max(last_key) AS last_key",
    ]
    for side, predicate in (("source", "_in_source"), ("lake", "NOT _in_source")):
        agg_exprs += [
            f"sum(IF({predicate}, n_rows, 0)) AS {side}_rows",
            f"sum(total) FILTER (WHERE {predicate}) AS {side}_total",
            f"max(modified) FILTER (WHERE {predicate}) AS {side}_modified",
        ]
    per_key_df = (
        _union_source_and_lake(source_df, lake_df, source_df.columns)
        .groupBy("key")
        .agg(*map(F.expr, agg_exprs))
    )
    ranked_df = scan_groups(
        per_key_df, [], ["key"], totals={"_keys_before": F.col("_source_keys")}
    )
    chunk_id = F.expr(
        f"greatest(_keys_before + _source_keys - 1, 0) DIV {keys_per_chunk:d}"
    )
    return ranked_df.withColumn("chunk_id", chunk_id).drop(
        "_source_keys", "_keys_before"
    )


def compare_by_chunk(key_totals_df: DataFrame) -> DataFrame:
    """Aggregate the output of `control_totals_by_key` by chunk and flag whether source and lake match.

    `lo` and `hi` are the chunk's minimum and maximum source keys. An empty source produces no chunks.
    """
    agg_exprs = [
        "min(key) FILTER (WHERE source_rows > 0) AS lo",
        "max(last_key) FILTER (WHERE source_rows > 0) AS hi",
        *[
            f"sum({name}) AS {name}"
            for name in ("source_rows", "lake_rows", "source_total", "lake_total")
        ],
        *[f"max({name}) AS {name}" for name in ("source_modified", "lake_modified")],
    ]
    chunks_df = (
        key_totals_df.groupBy("chunk_id")
        .agg(*map(F.expr, agg_exprs))
        .where("source_rows > 0")
    )
    totals_match = "source_rows = lake_rows AND source_total <=> lake_total AND source_modified <=> lake_modified"
    return chunks_df.withColumn("agrees", F.expr(totals_match))
