"""Bin-pack the files of multiple tables into compaction groups, one per output file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehaul.operators.joins import join_lookup
from lakehaul.operators.ordered import scan_groups
from lakehaul.scratch import materialize

_SIZE_CLASSES = 16


def pack_files(files_df: DataFrame, max_group_bytes: int) -> DataFrame:
    """Assign each `(target_name, file_path, size_bytes)` a `group_no`, starting at 0 for each target.

    A multi-file group holds at most `max_group_bytes`, and no two groups of a target can be merged
    within that limit. Uses harmonic bin packing (Lee and Lee, 1985), which needs only running totals
    and so stays distributed regardless of a table's file count. Files that fit k to a group
    are packed k at a time, and the smallest files are binned by cumulative size.
    """
    if max_group_bytes < _SIZE_CLASSES:
        raise ValueError(f"a group must hold at least {_SIZE_CLASSES} bytes")
    small_file_bytes = max_group_bytes // _SIZE_CLASSES
    files_per_group = F.expr(
        f"IF(size_bytes <= {small_file_bytes}, 0, greatest({max_group_bytes} DIV size_bytes, 1))"
    )
    cumulative_df = scan_groups(
        files_df.withColumn("_per_group", files_per_group),
        ["target_name", "_per_group"],
        ["file_path"],
        totals={"_before": F.expr("IF(_per_group = 0, size_bytes, 1)")},
    )
    bin_id = F.expr(
        f"struct(_per_group, _before DIV IF(_per_group = 0, {max_group_bytes - small_file_bytes}, _per_group) AS number)"
    )
    binned_df = materialize(
        cumulative_df.withColumn("_bin", bin_id).drop("_per_group", "_before")
    )

    bins_df = binned_df.groupBy("target_name", "_bin").agg(
        F.sum("size_bytes").alias("_bytes")
    )
    groups_df = _merge_small_bins(bins_df, max_group_bytes)
    return join_lookup(binned_df, groups_df, ["target_name", "_bin"], "inner").drop(
        "_bin"
    )


def _merge_small_bins(bins_df: DataFrame, max_group_bytes: int) -> DataFrame:
    """Assign each target's bins to groups in ascending size order, merging adjacent bins while they fit.

    Only the last bin of a size class can be half empty, so only the smallest `_SIZE_CLASSES + 1`
    bins are merge candidates. Each remaining bin gets its own group.
    """
    n_candidates = _SIZE_CLASSES + 1
    ranked_df = materialize(
        scan_groups(
            bins_df, ["target_name"], ["_bytes", "_bin"], totals={"_rank": F.lit(1)}
        )
    )
    candidates_df = (
        ranked_df.where(F.col("_rank") < n_candidates)
        .groupBy("target_name")
        .agg(F.collect_list("_bytes").alias("_sizes"))
    )
    assignments_df = candidates_df.select(
        "target_name",
        _next_fit(F.array_sort("_sizes"), max_group_bytes).alias("_numbers"),
    )
    group_no = f"IF(_rank < {n_candidates}, _numbers[INT(_rank)], array_max(_numbers) + 1 + _rank - {n_candidates}) AS group_no"
    return join_lookup(ranked_df, assignments_df, ["target_name"], "inner").selectExpr(
        "target_name", "_bin", group_no
    )


def _next_fit(sizes: Column, max_group_bytes: int) -> Column:
    """Return each size's group number using next-fit packing, which starts a new group when a size does not fit."""

    def assign_group(acc: Column, size: Column) -> Column:
        last_group = F.element_at(acc, -1)
        extended_group = F.struct(
            last_group["number"].alias("number"),
            (last_group["filled"] + size).alias("filled"),
        )
        new_group = F.struct(
            (last_group["number"] + 1).alias("number"), size.alias("filled")
        )
        return F.array_append(
            acc,
            F.when(
                extended_group["filled"] <= max_group_bytes, extended_group
            ).otherwise(new_group),
        )

    sentinel = F.expr("array(struct(-1L AS number, BIGINT(NULL) AS filled))")
    return F.slice(
        F.aggregate(sizes, sentinel, assign_group)["number"], 2, F.size(sizes)
    )
