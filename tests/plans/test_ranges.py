from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import TimestampNTZType, TimestampType

from lakehaul.operators.frames import create_local_dataframe
from lakehaul.plans.ranges import (
    KeyRange,
    bisect_ranges,
    equal_frequency_split_points,
    equal_width_split_points,
    get_key_range,
)
from lakehaul.plans.windows import DateWindow
from tests.support import to_multiset

KEY_STRATEGIES = [
    st.integers(),
    st.dates(),
    st.datetimes(),
    st.decimals(-(10**20), 10**20, places=4),
]
BOUNDS_STRATEGY = st.one_of(
    *[st.tuples(strategy, strategy) for strategy in KEY_STRATEGIES]
).map(sorted)


@given(BOUNDS_STRATEGY, st.integers(1, 20))
def test_split_points_are_strictly_increasing_and_within_bounds(bounds, n_ranges):
    lo, hi = bounds
    split_points = equal_width_split_points(lo, hi, n_ranges)
    assert len(split_points) < n_ranges
    assert split_points == sorted(set(split_points))
    assert all(lo < point <= hi for point in split_points)


def test_ranges_have_equal_width():
    assert equal_width_split_points(1, 100, 4) == [26, 51, 76]
    assert equal_width_split_points(5, 7, 8) == [6, 7]
    assert (
        equal_width_split_points(5, 5, 8)
        == equal_width_split_points(None, None, 8)
        == []
    )


def test_equal_frequency_ranges_ignore_gaps_and_isolate_hot_key():
    assert equal_frequency_split_points({1: 5, 2: 5, 3: 5, 10**12: 5}, 2) == [3]
    assert equal_frequency_split_points({1: 5, 2: 5, 3: 80, 4: 5, 5: 5}, 4) == [3, 4]
    assert equal_frequency_split_points({}, 4) == []


def test_timestamps_are_split_at_whole_seconds():
    lo = datetime(2024, 1, 1, 0, 0, 0, 900_000)
    hi = datetime(2024, 1, 1, 0, 0, 3, 100_000)
    assert equal_width_split_points(lo, hi, 2) == [datetime(2024, 1, 1, 0, 0, 2)]


def test_splitting_range_preserves_outer_bounds():
    assert KeyRange().cut_at([3]) == [KeyRange(None, 3), KeyRange(3, None)]
    assert KeyRange(1, 9, closed=True).cut_at([3]) == [
        KeyRange(1, 3),
        KeyRange(3, 9, closed=True),
    ]


def test_timestamp_window_starts_at_midnight():
    since_yesterday = DateWindow("{ontem}").on(date(2024, 3, 1))
    assert since_yesterday.as_type(TimestampNTZType()) == KeyRange(
        datetime(2024, 2, 29)
    )
    assert since_yesterday.as_type(TimestampType()) == KeyRange(
        datetime(2024, 2, 29, tzinfo=UTC)
    )


def test_get_key_range_returns_inclusive_bounds_or_none(spark):
    assert get_key_range(spark.range(0, 10), "id") == KeyRange(0, 9, closed=True)
    assert get_key_range(spark.range(0), "id") is None


@pytest.mark.parametrize("n_parts", [1, 5, 64])
def test_histogram_bisection_matches_reference_implementation(spark, n_parts):
    rng = random.Random(n_parts)
    cluster_starts = [-(2**63), -(10**9), -50, 10**15, 2**63 - 2**20]
    counts = Counter(
        rng.choice(cluster_starts) + rng.getrandbits(rng.randint(1, 20))
        for _ in range(3000)
    )
    counts[7] += 1500
    max_rows = -(-counts.total() // n_parts)

    def bisect_keys(keys: list[int], depth: int) -> Iterator[tuple]:
        lo = keys[0]
        hi = keys[-1]
        n_rows = sum(counts[key] for key in keys)
        if n_rows <= max_rows or lo == hi:
            yield lo, hi, depth, n_rows
        else:
            yield from bisect_keys(
                [key for key in keys if key <= (lo + hi) // 2], depth + 1
            )
            yield from bisect_keys(
                [key for key in keys if key > (lo + hi) // 2], depth + 1
            )

    actual = bisect_ranges(
        create_local_dataframe(spark, counts.items(), "key bigint, n_rows bigint"),
        n_parts,
    )
    assert to_multiset(actual) == to_multiset(bisect_keys(sorted(counts), 0))
