from __future__ import annotations

from datetime import date

import pytest

from lakehaul.operators.frames import create_local_dataframe
from lakehaul.plans.chunks import chunks_by_keys, chunks_by_rows, count_rows_by_key
from tests.support import to_multiset

DAYS = [date(2024, 3, day) for day in (1, 2, 9)]


@pytest.mark.parametrize(
    ("kind", "keys", "chunks"),
    [
        (
            "bigint",
            [1, 2, 10, 1000, 10**12],
            [(0, 1, 2, 2, 2), (1, 10, 1000, 2, 2), (2, 10**12, 10**12, 1, 1)],
        ),
        ("int", [5, None, 5, -3, 5, None], [(-1, None, None, 0, 2), (0, -3, 5, 2, 4)]),
        ("date", DAYS, [(0, DAYS[0], DAYS[1], 2, 2), (1, DAYS[2], DAYS[2], 1, 1)]),
        ("int", [], []),
    ],
)
def test_chunks_are_sized_by_distinct_key_count(spark, kind, keys, chunks):
    counts = count_rows_by_key(
        create_local_dataframe(spark, [(key,) for key in keys], f"id {kind}"), "id"
    )
    assert to_multiset(chunks_by_keys(counts, keys_per_chunk=2)) == to_multiset(chunks)


def test_chunks_span_partition_boundaries(spark, as_if_large):
    chunks = chunks_by_keys(
        count_rows_by_key(spark.range(1000), "id"), keys_per_chunk=340
    )
    assert to_multiset(chunks.select("lo", "hi")) == to_multiset(
        [(0, 339), (340, 679), (680, 999)]
    )


def test_chunks_by_rows_does_not_split_hot_key(spark):
    counts = create_local_dataframe(
        spark, [(1, 4), (2, 25), (3, 1), (4, 1), (None, 7)], "key int, n_rows bigint"
    )
    expected = [
        (-1, None, None, 0, 7),
        (0, 1, 2, 2, 29),
        (2, 3, 3, 1, 1),
        (3, 4, 4, 1, 1),
    ]
    assert to_multiset(chunks_by_rows(counts, rows_per_chunk=10)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("plan", [chunks_by_keys, chunks_by_rows])
def test_rejects_chunk_size_below_one(spark, plan):
    with pytest.raises(ValueError):
        plan(count_rows_by_key(spark.range(1), "id"), 0)
