"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.workers import Batches, Columns, map_partitions
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize_as_parquet

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame, links_per_task: int = 200_000) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Each edge connects a `node` to a smaller `parent`. In each iteration, tasks first contract their local edges
    into stars. Each node's other parents are then linked to its smallest parent, followed by pointer jumping.
    Iteration stops when the graph is a star forest. The centres of very large stars are salted to avoid join skew.
    """
    edges = materialize_as_parquet(edges, "links")
    while True:
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        edges = materialize_as_parquet(
            map_partitions(
                coalesced, partial(_contract_edges, links_per_task), EDGE_SCHEMA
            ),
            "stars",
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        min_parents = materialize_as_parquet(
            edges.groupBy("node").agg(F.min("parent").alias("least")), "parents"
        )
        relinked = join_lookup(edges, min_parents, ["node"], "inner").selectExpr(
            "IF(parent = least, node, parent) AS node", "least AS parent"
        )
        with_grandparents = join_lookup(
            relinked, min_parents.withColumnRenamed("node", "parent"), ["parent"]
        )
        edges = materialize_as_parquet(
            with_grandparents.selectExpr(
                "node", "coalesce(least, parent) AS parent"
            ).distinct(),
            "links",
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, `roots` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its root. `nodes` must be sorted."""
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return nodes[leaves], nodes[roots[leaves]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS up), struct(parent AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees.where("up = 1 AND degree > 1").count() == 0


def _contract_edges(limit: int, batches: Batches) -> Iterator[Columns]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> Columns:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("node", "parent") for batch in buffer]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        return build_star_edges(nodes, roots)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)
