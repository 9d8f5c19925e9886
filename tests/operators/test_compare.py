from __future__ import annotations

import pytest

from lakehaul.operators.compare import (
    diff_rows,
    compare_by_chunk,
    compare_by_key,
    control_totals_by_key,
)
from lakehaul.operators.frames import create_local_dataframe
from tests.support import to_multiset


def test_diff_rows_counts_duplicates_and_distinguishes_null_from_empty(spark):
    old_df = create_local_dataframe(
        spark,
        [(1, None), (2, "a"), (2, "a"), (2, "a"), (3, None)],
        "id int, note string",
    )
    new_df = create_local_dataframe(
        spark,
        [(1, "", 0), (2, "a", 0), (3, None, 0)],
        "id int, note string, gained int",
    )
    expected = [(1, None, "removed", 1), (1, "", "added", 1), (2, "a", "removed", 2)]
    assert to_multiset(diff_rows(old_df, new_df)) == to_multiset(expected)


def test_reports_first_applicable_discrepancy_per_key(spark):
    schema = "id int, note string, `amount due` int"
    source_df = create_local_dataframe(
        spark,
        [(1, None, 1), (2, "a", 2), (3, "a", 3), (4, "a", 4), (5, "a", 5)],
        schema,
    )
    lake_rows = [
        (1, None, 1),
        (3, "A", None),
        (4, "a", 4),
        (4, "a", 4),
        (5, "a", 5),
        (5, "a ", 5),
        (6, "a", 6),
        (6, "a", 6),
    ]
    assert to_multiset(
        compare_by_key(
            source_df, create_local_dataframe(spark, lake_rows, schema), ["id"]
        )
    ) == to_multiset(
        [
            (2, "missing", 0, None),
            (3, "different", 1, "amount due,note"),
            (4, "repeated", 2, ""),
            (5, "repeated", 2, "note"),
            (6, "extra", 2, None),
        ]
    )


def test_lake_only_keys_cause_chunk_mismatch(spark):
    def create_df(*keys: int):
        return create_local_dataframe(
            spark, [(key, 1, 0) for key in keys], "id int, amount int, edit int"
        )

    common_keys = range(10, 90, 10)
    totals = control_totals_by_key(
        create_df(*common_keys),
        create_df(5, *common_keys, 65),
        "id",
        "amount",
        "edit",
        keys_per_chunk=2,
    )
    actual = compare_by_chunk(totals).select("lo", "hi", "lake_rows", "agrees")
    assert to_multiset(actual) == to_multiset(
        [(10, 20, 3, False), (30, 40, 2, True), (50, 60, 3, False), (70, 80, 2, True)]
    )


def test_rejects_zero_keys_per_chunk(spark):
    with pytest.raises(ValueError):
        control_totals_by_key(
            spark.range(1), spark.range(1), "id", "id", "id", keys_per_chunk=0
        )
