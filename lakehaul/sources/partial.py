"""Sources for jobs that read only a subset of a table's columns or key ranges."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.errors import UnsuitableKey
from lakehaul.functions.names import find_column
from lakehaul.operators.compare import row_control_totals
from lakehaul.operators.frames import iterate_values, select_columns, union_all
from lakehaul.operators.joins import KeySet
from lakehaul.plans.ranges import KeyRange
from lakehaul.scratch import materialize
from lakehaul.sources.jdbc import JdbcTable
from lakehaul.sources.scans import range_scan, read_splits, chunked_scan_all
from lakehaul.sources.splits import Split, has_spark_sort_order
from lakehaul.sources.totals import can_push_down_totals, read_chunk_control_totals

_SPANS_PER_JOB = 1_000
_TEXT_KEYS_PER_CHUNK = 50_000


class Source(Protocol):
    """A table that supports partial reads. Each returned DataFrame yields the same rows on every evaluation."""

    def fetch(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return all rows, selecting only `columns` if given."""

    def fetch_ranges(
        self,
        range_col: str,
        ranges: Sequence[KeyRange],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows where `range_col` falls in one of a small number of disjoint ranges."""

    def fetch_figures(
        self, key: str, amount: str, modified_at: str, keys_per_chunk: int
    ) -> DataFrame:
        """Return `row_control_totals` for all rows, pre-aggregated within chunks where the source supports it."""

    def fetch_keys(
        self, keys: KeySet, spans_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows of selected chunks, identified both by key and by key range.

        `keys` holds the keys that `fetch_figures` returned for those chunks. `spans_df` holds each chunk's
        first key, last key and row count.
        """


@dataclass(frozen=True)
class JdbcSource:
    """A source backed by a JDBC table. Each fetch is checkpointed, so reusing it does not query the database again."""

    table: JdbcTable
    split_key: str
    connections: int = 8
    spread_key: str | None = None

    def fetch(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._fetch_all(self.table, columns)

    def fetch_ranges(
        self,
        range_col: str,
        ranges: Sequence[KeyRange],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        self._check_order(range_col)
        range_tables = [
            self.table.within(range_col, key_range) for key_range in ranges
        ] or [self.table.where("1 = 0")]
        return union_all(
            self._fetch_all(range_table, columns) for range_table in range_tables
        )

    def fetch_figures(
        self, key: str, amount: str, modified_at: str, keys_per_chunk: int
    ) -> DataFrame:
        if can_push_down_totals(self.table, key, amount, modified_at):
            return materialize(
                read_chunk_control_totals(
                    self.table,
                    key,
                    amount,
                    modified_at,
                    keys_per_chunk,
                    self.connections,
                )
            )
        return row_control_totals(
            self.fetch(list(dict.fromkeys([key, amount, modified_at]))),
            key,
            amount,
            modified_at,
        )

    def fetch_keys(
        self, keys: KeySet, spans_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        [key_col] = keys.columns
        self._check_order(key_col)
        splits = (
            Split(
                self.table.range_condition(key_col, KeyRange(lo, hi, closed=True)),
                n_rows,
            )
            for lo, hi, n_rows in iterate_values(spans_df)
            if lo is not None
        )
        batch_dfs = [
            materialize(
                read_splits(
                    self.table, batch, self.connections, columns, self.spread_key
                )
            )
            for batch in batched(splits, _SPANS_PER_JOB)
        ]
        return (
            union_all(batch_dfs)
            if batch_dfs
            else self.table.where("1 = 0").read(columns)
        )

    def _check_order(self, column: str) -> None:
        if not has_spark_sort_order(self.table, column):
            raise UnsuitableKey(
                f"the database may order {column!r} differently, so its ranges would not match the lake's"
            )

    def _fetch_all(self, table: JdbcTable, columns: Sequence[str] | None) -> DataFrame:
        key, spread_key = self.split_key, self.spread_key
        if has_spark_sort_order(table, key):
            df = range_scan(table, key, self.connections, spread_key=spread_key)
        else:
            df = chunked_scan_all(
                table,
                key,
                _TEXT_KEYS_PER_CHUNK,
                self.connections,
                spread_key=spread_key,
            )
        return materialize(select_columns(df, map(str.lower, columns or df.columns)))


@dataclass(frozen=True)
class FrameSource:
    """A source backed by a static DataFrame, such as a Parquet export. Filters and projections are pushed down."""

    rows: DataFrame

    def fetch(self, columns: Sequence[str] | None = None) -> DataFrame:
        return select_columns(self.rows, columns or self.rows.columns)

    def fetch_ranges(
        self,
        range_col: str,
        ranges: Sequence[KeyRange],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        filters = [
            key_range.as_type(find_column(self.rows.schema, range_col).dataType).holds(
                range_col
            )
            for key_range in ranges
        ]
        return select_columns(
            self.rows.where(reduce(operator.or_, filters, F.lit(False))),
            columns or self.rows.columns,
        )

    def fetch_figures(
        self, key: str, amount: str, modified_at: str, keys_per_chunk: int
    ) -> DataFrame:
        return row_control_totals(self.rows, key, amount, modified_at)

    def fetch_keys(
        self, keys: KeySet, spans_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return keys.matching(self.fetch(columns))
