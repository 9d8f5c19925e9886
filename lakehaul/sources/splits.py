"""Partition a source table by key range into splits that can be read in parallel.

The predicates cover every row exactly once, including rows with a null key. Bounds and row counts
are only used for load balancing, so stale values do not affect correctness.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lakehaul.errors import UnsuitableKey
from lakehaul.operators.frames import collect_values
from lakehaul.plans.ranges import KeyRange, equal_width_split_points
from lakehaul.sources.dialects import is_time_of_day
from lakehaul.sources.jdbc import JdbcTable

_log = logging.getLogger(__name__)
_SKEW_WARNING_MIN_ROWS = 1_000
# Take IDs modulo a prime first. Otherwise IDs that step by 2 or 10 would fill only some of 8 salt buckets.
_PRIME = 997
# Subranges per connection when splitting a skewed range. Smaller subranges are easier to balance.
_PARTS_PER_CONNECTION = 3


class Split(NamedTuple):
    """The part of a table read by one query: its predicate and estimated row count."""

    condition: str
    n_rows: int


class _RangeStats(NamedTuple):
    """A key range with its row count and observed minimum and maximum key."""

    key_range: KeyRange
    n_rows: int = 0
    lo: Any = None
    hi: Any = None


def has_spark_sort_order(table: JdbcTable, key: str) -> bool:
    """Return whether every database sorts this column as Spark does. String order depends on the collation."""
    column = table.column(key)
    is_numeric_or_temporal = isinstance(
        column.dataType, NumericType | DateType | TimestampNTZType | TimestampType
    )
    return is_numeric_or_temporal and not is_time_of_day(column)


def plan_ranges(
    table: JdbcTable, key: str, connections: int = 8, balanced: bool = True
) -> list[Split]:
    """Plan one equal-width range per connection over a numeric, date or timestamp key.

    A gap in the keys or a sentinel date can put nearly all rows in one range. If `balanced`, the database
    counts the rows per range, and skewed ranges are recursively split between their observed minimum and
    maximum key until they are small enough or indivisible. The initial split points are always preserved.
    """
    split_points = compute_split_points(table, key, connections)
    if not balanced or connections == 1:
        first, *rest = (
            table.range_condition(key, key_range)
            for key_range in KeyRange().cut_at(split_points)
        )
        return [
            Split(condition, 0)
            for condition in (f"{first} OR {table.null_condition(key)}", *rest)
        ]

    range_stats, null_count = _collect_range_stats(table, key, KeyRange(), split_points)
    skew_threshold = skew_row_threshold(
        null_count + sum(stats.n_rows for stats in range_stats), connections
    )

    def subdivide(
        stats: _RangeStats, parent: _RangeStats | None = None
    ) -> Iterator[Split]:
        is_narrower = parent is None or (stats.lo, stats.hi) != (parent.lo, parent.hi)
        if stats.n_rows > skew_threshold and stats.lo != stats.hi and is_narrower:
            points = equal_width_split_points(
                stats.lo, stats.hi, _PARTS_PER_CONNECTION * connections
            )
            # If all keys fall within one whole number or second, split their span into tenths.
            points = points or sorted(
                {stats.lo + (stats.hi - stats.lo) * i / 10 for i in range(1, 10)}
            )
            for child in _collect_range_stats(
                table.within(key, stats.key_range), key, stats.key_range, points
            )[0]:
                yield from subdivide(child, stats)
        else:
            yield Split(table.range_condition(key, stats.key_range), stats.n_rows)

    return [
        *(split for stats in range_stats for split in subdivide(stats)),
        Split(table.null_condition(key), null_count),
    ]


def salt_skewed_splits(
    table: JdbcTable, splits: Sequence[Split], spread_key: str | None, connections: int
) -> list[Split]:
    """Salt each skewed split into one bucket per connection, using a modulo of the integer column `spread_key`.

    This distributes hot keys and null keys, which range partitioning cannot split. `spread_key` defaults to
    the integer columns of the primary key. No other column is chosen automatically, because a row could be
    missed if its salt value changed during the load.
    """
    if spread_key is not None and not isinstance(
        table.column(spread_key).dataType, IntegralType
    ):
        raise UnsuitableKey(f"{spread_key!r} is not an integer column")
    skew_threshold = skew_row_threshold(
        sum(split.n_rows for split in splits), connections
    )
    max_split_rows = max((split.n_rows for split in splits), default=0)
    if max_split_rows <= skew_threshold:
        return list(splits)
    salt_columns = table.integer_key_columns if spread_key is None else [spread_key]
    if not salt_columns:
        if max_split_rows > max(2 * skew_threshold, _SKEW_WARNING_MIN_ROWS):
            _log.warning(
                "one connection reads %d rows of %s; a spread_key would share them",
                max_split_rows,
                table.name,
            )
        return list(splits)

    dialect = table.database.dialect
    hash_expr = " + ".join(
        dialect.remainder(f"COALESCE({table.quoted(column)}, 0)", _PRIME)
        for column in salt_columns
    )
    salt_expr = dialect.remainder(hash_expr, connections)
    salted_splits = []
    for condition, n_rows in splits:
        if n_rows > skew_threshold:
            predicates = (
                f"({condition}) AND ABS({salt_expr}) = {bucket}"
                for bucket in range(connections)
            )
            salted_splits += [
                Split(predicate, n_rows // connections) for predicate in predicates
            ]
        else:
            salted_splits.append(Split(condition, n_rows))
    return salted_splits


def skew_row_threshold(n_rows: int, connections: int) -> int:
    """Return the row count above which a split would be a straggler: 1.25x the mean rows per connection."""
    return 5 * n_rows // (4 * connections)


def compute_split_points(table: JdbcTable, key: str, n_ranges: int) -> list[Any]:
    """Return the split points for up to `n_ranges` equal-width ranges between the minimum and maximum key."""
    if not has_spark_sort_order(table, key):
        raise UnsuitableKey(
            f"{key!r} has no width to divide; load {table.name} in chunks or by another key"
        )
    [(lo, hi)] = collect_values(table.key_bounds(key))
    return equal_width_split_points(lo, hi, n_ranges)


def _collect_range_stats(
    table: JdbcTable, key: str, key_range: KeyRange, points: Sequence[Any]
) -> tuple[list[_RangeStats], int]:
    """Return statistics for each subrange and the null-key row count, using a single key scan with no sort."""
    dialect = table.database.dialect
    column = table.quoted(key)
    when_clauses = "".join(
        f" WHEN {column} < {dialect.literal(point)} THEN {i}"
        for i, point in enumerate(points)
    )
    bucketed_sql = table.select(
        f"CASE WHEN {column} IS NULL THEN -1{when_clauses} ELSE {len(points)} END AS part, {column} AS k"
    )
    select_list = f"part, {dialect.count}(*) AS n_rows, MIN(k) AS lo, MAX(k) AS hi"
    stats_rows = collect_values(
        table.query(f"SELECT {select_list} FROM ({bucketed_sql}) p GROUP BY part")
    )
    stats_by_bucket = {bucket: stats for bucket, *stats in stats_rows}
    range_stats = [
        _RangeStats(subrange, *stats_by_bucket.get(i, ()))
        for i, subrange in enumerate(key_range.cut_at(points))
    ]
    return range_stats, stats_by_bucket.get(-1, [0])[0]
