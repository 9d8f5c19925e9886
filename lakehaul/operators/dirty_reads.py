"""Clean up dirty reads in extracts taken without locks: duplicate rows and rows from rolled-back transactions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.operators.frames import repeat_rows, select_columns
from lakehaul.operators.joins import KeySet, join_lookup
from lakehaul.scratch import materialize


def latest_per_key(
    extract_df: DataFrame, keys: Sequence[str], modified_at_col: str
) -> DataFrame:
    """Deduplicate to the most recently modified row per key, with the key's input row count in `n_reads`.

    Ties are broken by the greatest values in the remaining columns, from left to right, so the result
    does not depend on input order. Partial aggregation runs before the shuffle.
    """
    order_cols = [
        modified_at_col,
        *[
            name
            for name in extract_df.columns
            if name != modified_at_col and name not in keys
        ],
    ]
    latest_df = extract_df.groupBy(*map(quoted, keys)).agg(
        F.max(F.struct(*map(quoted, order_cols))).alias("_row"),
        F.count("*").alias("n_reads"),
    )
    return select_columns(
        latest_df.select("*", "_row.*"), [*extract_df.columns, "n_reads"]
    )


def split_valid_and_rejected(
    extract_df: DataFrame,
    keys: Sequence[str],
    parents_df: DataFrame,
    orphan_reason: str = "no_parent",
) -> tuple[DataFrame, DataFrame]:
    """Split an extract into valid rows with unique keys and rejected rows with a `reason`.

    `parents_df` holds the valid foreign key values, matched to the extract by column name. A rejected
    row gets the first reason that applies: `null_key`; `orphan_reason` if it has no parent;
    `conflicting_key` if a different row has the same key; `extra_copy` for each exact duplicate after
    the first. Every input row appears in one of the two outputs.

    Invalid rows are rare, so suspect keys are identified from the key columns alone, and only their
    rows are compared on all columns.
    """
    has_key = F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys))
    keyed_df = extract_df.where(has_key)
    parent_keys_df = parents_df.distinct().withColumn("_has_parent", F.lit(True))

    key_counts_df = _count_row_occurrences(
        keyed_df, dict.fromkeys([*keys, *parents_df.columns])
    )
    grouped = join_lookup(key_counts_df, parent_keys_df, parents_df.columns).groupBy(
        *map(quoted, keys)
    )
    suspect_df = grouped.agg(
        F.expr("sum(_copies) > 1 OR count(_has_parent) = 0 AS _in_doubt")
    ).where("_in_doubt")
    suspect_keys = KeySet(materialize(select_columns(suspect_df, keys)))

    row_counts_df = materialize(
        _count_row_occurrences(suspect_keys.matching(keyed_df), extract_df.columns)
    )
    conflicts_df = (
        row_counts_df.groupBy(*map(quoted, keys))
        .agg(F.expr("count(*) > 1 AS _conflict"))
        .where("_conflict")
    )
    reject_reason = F.when(F.isnull("_has_parent"), orphan_reason).when(
        F.col("_conflict"), "conflicting_key"
    )
    flagged_df = join_lookup(
        join_lookup(row_counts_df, parent_keys_df, parents_df.columns),
        conflicts_df,
        keys,
    )
    classified_df = materialize(flagged_df.withColumn("_fault", reject_reason))

    valid_df = suspect_keys.others(keyed_df).unionByName(
        select_columns(classified_df.where("_fault IS NULL"), extract_df.columns)
    )
    rejected_df = classified_df.selectExpr(
        *map(quoted, extract_df.columns),
        "coalesce(_fault, 'extra_copy') AS reason",
        "_copies - IF(_fault IS NULL, 1, 0) AS _copies",
    )
    null_key_df = extract_df.where(~has_key).withColumn("reason", F.lit("null_key"))
    return valid_df, repeat_rows(rejected_df, "_copies").unionByName(null_key_df)


def _count_row_occurrences(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.groupBy(*map(quoted, columns)).agg(F.count("*").alias("_copies"))
