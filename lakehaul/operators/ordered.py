"""Skew-resistant ranks, running totals and lag/lead values.

A plain window function processes each group in a single task, which becomes a straggler when one table
or key has a third of the rows. These operators first range-partition the rows evenly. Windows run within
each partition, and a carryover table with a few rows per partition propagates values across boundaries.

Range boundaries are sampled, so the partitions are materialized before use. This keeps them
consistent across later passes and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.scratch import materialize


def rank_keys(
    rows: DataFrame, key: str, rank_column: str, is_range_partitioned: bool = False
) -> tuple[DataFrame, int]:
    """Return the rows ranked from 0 by their unique `key`, and the number ranked. Null keys get a null rank.

    Requires one shuffle, or none if `is_range_partitioned` (partitions already cover ascending key ranges).
    """
    key = quoted(key)
    sorted_df = (
        rows if is_range_partitioned else rows.repartitionByRange(key)
    ).sortWithinPartitions(key)
    row_id_expr = f"IF({key} IS NULL, NULL, monotonically_increasing_id()) AS _id"
    partitioned_df = materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS _slice", row_id_expr)
    )

    stats_df = (
        partitioned_df.where("_id IS NOT NULL")
        .groupBy("_slice")
        .agg(F.count("*"), F.min("_id"))
    )
    stats = {
        partition_id: (size, first_id)
        for partition_id, size, first_id in stats_df.collect()
    }
    sizes, first_ids = zip(
        *[
            stats.get(partition_id, (0, 0))
            for partition_id in range(max(stats, default=0) + 1)
        ]
    )
    offsets = ", ".join(
        f"{first_rank - first_id}L"
        for first_rank, first_id in zip(accumulate(sizes, initial=0), first_ids)
    )
    ranked_df = partitioned_df.withColumn(
        rank_column, F.expr(f"_id + get(array({offsets}), _slice)")
    )
    return ranked_df.drop("_slice", "_id"), sum(sizes)


def scan_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lag/lead values within each group.

    Rows are grouped by the `by` columns; if empty, all rows form one group. The `order` columns sort
    ascending and must uniquely identify rows within a group. Each mapping is keyed by output column:

    - `totals`: the sum of an expression over the preceding rows, 0 for the first row;
    - `previous`: the last non-null value in the preceding rows;
    - `following`: the value from the next row; the expression must never be null.
    """
    totals = totals or {}
    previous = previous or {}
    following = following or {}
    by = [quoted(column) for column in by]
    order = [quoted(column) for column in order]
    partition_columns = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*by) if by else F.lit(0),
    }
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order).withColumns(partition_columns)
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()

    local_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    result_df = (
        partitioned_df.repartitionById(n_partitions, "_slice")
        if n_partitions > 1
        else partitioned_df
    ).withColumns(_build_window_columns(local_window, totals, previous, following))
    if n_partitions > 1:
        # Only a partition's first and last groups can cross a boundary, so this has at most two rows per partition.
        carryover_df = F.broadcast(
            _compute_slice_carryover(
                partitioned_df, F.struct(*order), totals, previous, following
            )
        )
        merged_columns = {
            name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in totals
        }
        merged_columns |= {
            name: F.coalesce(name, f"_carried.{name}")
            for name in (*previous, *following)
        }
        result_df = result_df.join(
            carryover_df, ["_slice", "_group"], "left"
        ).withColumns(merged_columns)
    return result_df.drop("_slice", "_group", "_carried")


def scan_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `scan_groups`, for groups known to fit in one task. Requires one shuffle and no materialization."""
    window = Window.partitionBy(*map(quoted, by)).orderBy(*map(quoted, order))
    return rows.withColumns(
        _build_window_columns(window, totals or {}, previous or {}, following or {})
    )


def _build_window_columns(
    window: WindowSpec, totals: Mapping, previous: Mapping, following: Mapping
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in totals.items()
        },
        **{
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
        **{name: F.lead(value).over(window) for name, value in following.items()},
    }


def _compute_slice_carryover(
    df: DataFrame,
    sort_key: Column,
    totals: Mapping,
    previous: Mapping,
    following: Mapping,
) -> DataFrame:
    """Compute carryover for groups that span partitions by windowing over their per-partition aggregates."""
    bounds_df = df.groupBy("_slice").agg(
        F.array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    boundary_rows_df = df.join(F.broadcast(bounds_df), "_slice").where(
        "_group <=> _ends[0] OR _group <=> _ends[1]"
    )
    partials_df = boundary_rows_df.groupBy("_slice", "_group").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ],
        *[F.min_by(value, sort_key).alias(name) for name, value in following.items()],
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = _build_window_columns(
        group_window,
        *({name: name for name in names} for names in (totals, previous, following)),
    )
    adjacent_partition = F.coalesce(
        F.lag("_slice").over(group_window), F.lead("_slice").over(group_window)
    )
    partials_df = partials_df.withColumns(
        {**carryover, "_neighbour": adjacent_partition}
    ).where("_neighbour IS NOT NULL")
    return partials_df.select(
        "_slice", "_group", F.struct(*carryover).alias("_carried")
    )
