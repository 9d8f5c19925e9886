"""Partition a split key into ranges that can be read in parallel."""

from __future__ import annotations

import math
import operator
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from lakehaul.functions.names import quoted
from lakehaul.functions.times import as_utc, exact_literal
from lakehaul.operators.frames import collect_values, create_local_dataframe
from lakehaul.scratch import materialize

_HISTOGRAM_CELLS = 8_192


@dataclass(frozen=True)
class KeyRange:
    """A range of non-null values: `[lo, hi)`, or `[lo, hi]` if `closed`. None means unbounded."""

    lo: Any = None
    hi: Any = None
    closed: bool = False

    def as_type(self, data_type: DataType) -> KeyRange:
        """Convert the bounds for a column of `data_type`. For timestamps, dates become midnight (UTC unless NTZ)."""

        def convert_bound(bound: Any) -> Any:
            if not isinstance(bound, date) or not isinstance(
                data_type, TimestampNTZType | TimestampType
            ):
                return bound
            timestamp = as_utc(
                bound
                if isinstance(bound, datetime)
                else datetime.combine(bound, time.min)
            )
            return (
                timestamp
                if isinstance(data_type, TimestampType)
                else timestamp.replace(tzinfo=None)
            )

        return KeyRange(convert_bound(self.lo), convert_bound(self.hi), self.closed)

    def cut_at(self, split_points: Sequence[Any]) -> list[KeyRange]:
        """Split into contiguous subranges at `split_points`, which must be ascending and within this range.

        Every value in this range falls in exactly one subrange, even if the split points are stale or lost precision.
        """
        *leading, last = [
            KeyRange(lo, hi)
            for lo, hi in zip([self.lo, *split_points], [*split_points, self.hi])
        ]
        return [*leading, replace(last, closed=self.closed)]

    def holds(self, column: str) -> Column:
        """Build a filter that checks whether a column is in the range. Supports predicate pushdown."""
        value = F.col(quoted(column))
        predicates = []
        if self.lo is not None:
            predicates.append(value >= exact_literal(self.lo))
        if self.hi is not None:
            predicates.append(
                value <= exact_literal(self.hi)
                if self.closed
                else value < exact_literal(self.hi)
            )
        return reduce(operator.and_, predicates or [value.isNotNull()])


def get_key_range(df: DataFrame, key: str) -> KeyRange | None:
    """Return the inclusive range from the minimum to the maximum key, or None if there are no non-null keys."""
    [(lo, hi)] = collect_values(df.agg(F.min(quoted(key)), F.max(quoted(key))))
    return None if lo is None else KeyRange(lo, hi, closed=True)


def equal_width_split_points(lo: Any, hi: Any, n_ranges: int) -> list[Any]:
    """Return distinct points that split numbers, dates or timestamps from `lo` to `hi` into up to `n_ranges`.

    Split points are whole numbers, days or seconds, so a narrow interval produces fewer ranges.
    """
    if n_ranges < 1:
        raise ValueError("a scan needs at least one range")
    if lo is None or hi is None:
        return []
    if isinstance(lo, datetime):
        origin = lo.replace(microsecond=0)
        step = timedelta(seconds=1)
    elif isinstance(lo, date):
        origin = lo
        step = timedelta(days=1)
    else:
        origin = math.floor(lo)
        hi = math.floor(hi)
        step = 1
    width = (hi - origin) // step + 1
    return [
        origin + offset * step
        for offset in sorted(set(_split_offsets(width, n_ranges)))
        if offset < width
    ]


def equal_frequency_split_points(
    key_counts: Mapping[Any, int], n_ranges: int
) -> list[Any]:
    """Return split points for up to `n_ranges` ranges with similar row counts.

    Each key is assigned to the bucket containing its middle row, so a hot key gets its own range.
    """
    total_rows = sum(key_counts.values())
    cumulative_rows = 0
    first_key_by_bucket = {}
    for key, n_rows in sorted(key_counts.items()):
        first_key_by_bucket.setdefault(
            (cumulative_rows + n_rows // 2) * n_ranges // total_rows, key
        )
        cumulative_rows += n_rows
    return list(first_key_by_bucket.values())[1:]


def _split_offsets(width: int, n_ranges: int) -> list[int]:
    """Return the start offsets of ranges 1, 2, ..., where offset v belongs to range `v * n_ranges // width`."""
    return [-(-index * width // n_ranges) for index in range(1, n_ranges)]


def equal_width_row_distribution(
    df: DataFrame, candidates: Sequence[str], n_ranges: int = 8
) -> DataFrame:
    """Count the rows a single-pass load would read per equal-width range of each integer candidate key.

    Rows with a null key are assigned to range 0. Requires two scans and shuffles no input rows.
    """
    keys = [quoted(name) for name in candidates]
    bounds = df.selectExpr(
        *[f"array(coalesce(min({key}), 0), coalesce(max({key}), 0))" for key in keys]
    ).first()
    count_structs = []
    for name, key, (lo, hi) in zip(candidates, keys, bounds):
        tail_count_exprs = [
            f"count_if({key} > {lo + offset - 1})"
            for offset in _split_offsets(hi - lo + 1, n_ranges)
        ]
        tail_counts = F.expr(
            f"array({', '.join(['count(*)', *tail_count_exprs, '0'])}) AS rows_from"
        )
        count_structs.append(F.struct(F.lit(name).alias("key_column"), tail_counts))
    return (
        df.agg(F.array(*count_structs).alias("tallies"))
        .selectExpr("inline(tallies)")
        .selectExpr("*", f"explode(sequence(0, {n_ranges - 1:d})) AS range_no")
        .selectExpr("*", "rows_from[range_no] - rows_from[range_no + 1] AS n_rows")
        .selectExpr(
            "key_column",
            "range_no",
            "n_rows",
            "try_divide(n_rows, rows_from[0]) AS row_share",
        )
    )


class _RangeStats(NamedTuple):
    lo: int
    hi: int
    depth: int
    n_rows: int

    @property
    def middle(self) -> int:
        return (self.lo + self.hi) // 2

    def is_overfull(self, max_rows: int) -> bool:
        return self.n_rows > max_rows and self.lo < self.hi


def bisect_ranges(key_counts: DataFrame, n_parts: int = 64) -> DataFrame:
    """Bisect ranges of an integer key until each has at most `1 / n_parts` of the rows, or a single key.

    Each range is narrowed to its actual min and max keys, so a gap costs one split. Fewer than
    `n_parts` ranges can be oversized at a time. Each pass aggregates them into a fixed-size histogram
    in Spark, then bisects them on the driver for as long as the histogram gives exact results.
    """
    if n_parts < 1:
        raise ValueError("there must be at least one part")
    keys_df = materialize(key_counts.where("key IS NOT NULL"))
    full_range = _RangeStats(
        *keys_df.selectExpr(
            "min(key)", "max(key)", "0", "coalesce(sum(n_rows), 0)"
        ).first()
    )
    max_rows = -(-full_range.n_rows // n_parts)
    ranges = [full_range] if full_range.n_rows else []
    while oversized_ranges := [
        key_range for key_range in ranges if key_range.is_overfull(max_rows)
    ]:
        ranges = [
            key_range for key_range in ranges if not key_range.is_overfull(max_rows)
        ]
        for buckets in _build_histograms(keys_df, oversized_ranges):
            ranges.extend(_bisect_histogram(buckets, buckets[0].depth, max_rows))
    return create_local_dataframe(
        keys_df.sparkSession, ranges, "lo bigint, hi bigint, depth int, n_rows bigint"
    )


def _build_histograms(
    keys_df: DataFrame, ranges: Sequence[_RangeStats]
) -> list[list[_RangeStats]]:
    """Return each range's non-empty buckets in key order. A bucket always starts just after the range's midpoint."""
    buckets_per_range = max(2, _HISTOGRAM_CELLS // len(ranges))
    when_clauses = []
    for index, key_range in enumerate(ranges):
        width = -(-(key_range.hi - key_range.lo + 1) // buckets_per_range)
        origin = key_range.middle + 1 - width * buckets_per_range
        bucket_expr = f"(CAST(key AS DECIMAL(21)) - ({origin})) DIV {width}"
        when_clauses.append(
            f"WHEN key BETWEEN {key_range.lo} AND {key_range.hi} THEN struct({index} AS span, {bucket_expr} AS cell)"
        )
    bucketed_df = keys_df.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS place"
    ).where("place IS NOT NULL")
    histogram_df = bucketed_df.groupBy("place.span", "place.cell").agg(
        F.min("key"), F.max("key"), F.sum("n_rows")
    )
    return [
        [
            _RangeStats(lo, hi, ranges[index].depth, n_rows)
            for _, _, lo, hi, n_rows in bucket_rows
        ]
        for index, bucket_rows in groupby(
            sorted(histogram_df.collect()), key=lambda row: row.span
        )
    ]


def _bisect_histogram(
    buckets: Sequence[_RangeStats], depth: int, max_rows: int
) -> Iterator[_RangeStats]:
    """Recursively bisect the range covered by `buckets` until it fits `max_rows` or a split falls inside a bucket."""
    key_range = _RangeStats(
        buckets[0].lo, buckets[-1].hi, depth, sum(bucket.n_rows for bucket in buckets)
    )
    split_index = bisect_right(buckets, key_range.middle, key=lambda bucket: bucket.lo)
    if (
        not key_range.is_overfull(max_rows)
        or buckets[split_index - 1].hi > key_range.middle
    ):
        yield key_range
    else:
        yield from _bisect_histogram(buckets[:split_index], depth + 1, max_rows)
        yield from _bisect_histogram(buckets[split_index:], depth + 1, max_rows)
