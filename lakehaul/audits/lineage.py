"""Trace each version's lineage back to the full load it derives from.

A frequently updated table's version chain can span the whole log, so traversing it with one join per edge
is too expensive. Instead, the log is range-partitioned, and within each partition every chain is contracted
to its oldest version, called its head. Pointer doubling then resolves the heads to their roots. The number of
iterations is logarithmic in the number of partitions and independent of chain length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.audits.versions import flag_current
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize


def trace_lineage(table_versions: DataFrame) -> DataFrame:
    """Return one row per version with its `root_version_id`, `depth`, `is_broken` and `feeds_current`.

    A version's parent is its base version, provided that is a retained, earlier version of the same table.
    A chain is broken if its root still references a base version. `feeds_current` is true for the current
    version and its ancestors.
    """
    versions = flag_current(
        table_versions.select("version_id", "target_name", "base_version_id")
    )
    nodes = materialize(_contract_partitions(versions))
    heads = _resolve_head_roots(nodes)

    # The path from a current version to its root enters each head's tree at a single node:
    # either the current version itself or the parent of a later head.
    entry_nodes = heads.where("on_path AND parent_head IS NOT NULL").selectExpr(
        "parent_head head", "parent_place entry"
    )
    entry_nodes = entry_nodes.unionByName(
        nodes.where("is_current").selectExpr("head", "place AS entry")
    )
    trees = heads.select("head", "ancestor", "distance", "is_broken").join(
        entry_nodes, "head", "left"
    )
    return nodes.join(trees, "head").selectExpr(
        "version_id",
        "target_name",
        "ancestor AS root_version_id",
        "steps + distance AS depth",
        "is_broken",
        "coalesce(entry >= place AND entry < place + n_below, false) AS feeds_current",
    )


def _contract_partitions(versions: DataFrame) -> DataFrame:
    """Add each version's partition-local root (`head`), distance to it (`steps`) and preorder index (`place`).

    A version's subtree covers the preorder range `[place, place + n_below)`. `on_path` marks a head whose tree
    contains the current version.
    """

    # Nested so that it is serialized with the task and executors don't need the package installed.
    def contract_partition(table):
        table = table.sort_by("version_id").drop_columns("slice")
        ids = table["version_id"].to_numpy()
        base_ids = pc.coalesce(table["base_version_id"], table["version_id"]).to_numpy()
        target_codes = (
            table["target_name"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        base_idx = np.searchsorted(ids, np.minimum(base_ids, ids))
        child_idx = np.flatnonzero(
            (base_ids < ids)
            & (ids[base_idx] == base_ids)
            & (target_codes[base_idx] == target_codes)
        )
        edges = list(zip(child_idx.tolist(), base_idx[child_idx].tolist()))

        head = ids.tolist()
        on_path = table["is_current"].to_numpy().tolist()
        depth = [0] * len(ids)
        preorder = [0] * len(ids)
        subtree_size = [1] * len(ids)
        # Parents sort before their children, so one bottom-up pass and one top-down pass are enough.
        for child, parent in reversed(edges):
            preorder[child] = subtree_size[parent]
            subtree_size[parent] += subtree_size[child]
            on_path[parent] |= on_path[child]
        for child, parent in edges:
            head[child], depth[child] = head[parent], depth[parent] + 1
            preorder[child] += preorder[parent]

        tree_columns = {
            "head": head,
            "steps": depth,
            "place": preorder,
            "n_below": subtree_size,
            "on_path": on_path,
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | tree_columns)

    partitioned = versions.repartitionByRange("target_name", "version_id").withColumn(
        "slice", F.spark_partition_id()
    )
    tree_schema = (
        "head bigint, steps bigint, place bigint, n_below bigint, on_path boolean"
    )
    return partitioned.groupBy("slice").applyInArrow(
        contract_partition, f"{versions.schema.toNullable().toDDL()}, {tree_schema}"
    )


def _resolve_head_roots(nodes: DataFrame) -> DataFrame:
    """Return one row per head with its root (`ancestor`) and the number of edges to that root (`distance`)."""
    parents = nodes.selectExpr(
        "target_name",
        "version_id AS parent",
        "head AS parent_head",
        "steps AS parent_steps",
        "place AS parent_place",
    )
    heads = nodes.where("steps = 0").withColumn(
        "parent", F.expr("IF(base_version_id < head, base_version_id, NULL)")
    )
    heads = materialize(
        join_lookup(heads, parents, ["target_name", "parent"]).selectExpr(
            "head",
            "parent_head",
            "parent_place",
            "on_path",
            "coalesce(parent_head, head) AS ancestor",
            "coalesce(parent_steps + 1, 0) AS distance",
            "parent_head IS NULL AS at_root",
            "base_version_id IS NOT NULL AS is_broken",
        )
    )
    while not (unresolved := heads.where("NOT at_root")).isEmpty():
        ancestors = heads.selectExpr(
            "head AS ancestor",
            "struct(ancestor, distance, at_root, is_broken) AS above",
        )
        advanced = join_lookup(
            unresolved, ancestors, ["ancestor"], "inner"
        ).withColumns(
            {
                name: F.col(f"above.{name}")
                for name in ("ancestor", "at_root", "is_broken")
            }
            | {"distance": F.expr("distance + above.distance")}
        )
        reached = (
            heads.where("on_path")
            .selectExpr("ancestor AS head", "true AS reached")
            .distinct()
        )
        next_heads = (
            heads.where("at_root")
            .unionByName(advanced.drop("above"))
            .join(reached, "head", "left")
        )
        heads = materialize(
            next_heads.withColumn(
                "on_path", F.expr("on_path OR reached IS NOT NULL")
            ).drop("reached")
        )
    return heads
