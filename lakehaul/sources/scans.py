"""Read a full source table over a limited number of connections, in one pass or in key chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from lakehaul.operators.frames import union_all
from lakehaul.sources.chunk_plan import plan_chunks
from lakehaul.sources.jdbc import JdbcTable
from lakehaul.sources.splits import Split, plan_ranges, salt_skewed_splits


def range_scan(
    table: JdbcTable,
    key: str,
    connections: int = 8,
    *,
    columns: Sequence[str] | None = None,
    spread_key: str | None = None,
    balanced: bool = True,
) -> DataFrame:
    """Read a table in one parallel pass, range-partitioned on `key` by `plan_ranges`.

    Hot keys are salted across all connections using `spread_key`, which must be an immutable
    integer column. It defaults to the integer columns of the table's primary key.
    """
    return read_splits(
        table,
        plan_ranges(table, key, connections, balanced),
        connections,
        columns,
        spread_key,
    )


def chunked_scan(
    table: JdbcTable,
    key: str,
    keys_per_chunk: int = 100,
    connections: int = 8,
    *,
    spread_key: str | None = None,
    chunks_per_batch: int = 1_000,
) -> Iterator[DataFrame]:
    """Read a table in batches of key chunks, one Spark job per batch. See `range_scan` for `spread_key`.

    Short queries limit the load on the database, and losing an executor only retries its part of one batch.
    """
    plan = plan_chunks(table, key, keys_per_chunk, connections, chunks_per_batch)
    for batch_index in range(plan.n_batches):
        yield read_splits(
            table,
            plan.batch(table, batch_index, connections),
            connections,
            spread_key=spread_key,
        )


def chunked_scan_all(
    table: JdbcTable,
    key: str,
    keys_per_chunk: int = 100,
    connections: int = 8,
    *,
    spread_key: str | None = None,
) -> DataFrame:
    """Union all `chunked_scan` batches into one DataFrame that runs at most `connections` concurrent queries."""
    return union_all(
        chunked_scan(table, key, keys_per_chunk, connections, spread_key=spread_key)
    ).coalesce(connections)


def read_splits(
    table: JdbcTable,
    splits: Sequence[Split],
    connections: int,
    columns: Sequence[str] | None = None,
    spread_key: str | None = None,
) -> DataFrame:
    """Read disjoint splits with at most `connections` concurrent queries."""
    groups = balance_splits(
        salt_skewed_splits(table, splits, spread_key, connections), connections
    )
    return table.read(
        columns, [split.condition for group in groups for split in group]
    ).coalesce(connections)


def balance_splits(splits: Sequence[Split], n_groups: int) -> list[list[Split]]:
    """Greedily assign splits, largest first, to groups with roughly equal row counts.

    `coalesce` assigns consecutive partitions to each task, so each group gets as many splits as its
    task has partitions. This assumption only affects load balancing, not correctness.
    """
    capacities = [
        (i + 1) * len(splits) // n_groups - i * len(splits) // n_groups
        for i in range(n_groups)
    ]
    groups = [[] for _ in range(n_groups)]
    loads = [0] * n_groups
    for split in sorted(splits, key=lambda split: -split.n_rows):
        least_loaded = min(
            (i for i in range(n_groups) if len(groups[i]) < capacities[i]),
            key=loads.__getitem__,
        )
        groups[least_loaded].append(split)
        loads[least_loaded] += split.n_rows + 1
    return groups
