from __future__ import annotations

from lakehaul.operators.dirty_reads import latest_per_key, split_valid_and_rejected
from lakehaul.operators.frames import create_local_dataframe
from tests.support import to_multiset


def test_keeps_entire_latest_row_and_breaks_ties_by_greatest_value(spark):
    rows = [
        (1, "old", 1),
        (1, None, 2),
        (2, "a", 5),
        (2, "b", 5),
        (2, None, 5),
        (2, "b", 5),
    ]
    latest_df = latest_per_key(
        create_local_dataframe(spark, rows, "id int, `a.note` string, edit int"),
        ["id"],
        "edit",
    )
    assert to_multiset(latest_df) == to_multiset([(1, None, 2, 2), (2, "b", 5, 4)])


def test_rows_are_valid_or_rejected_with_first_applicable_reason(spark):
    labeled_rows = [
        (1, 10, "alone", None),
        (2, 10, None, None),
        (2, 10, None, "extra_copy"),
        (2, 10, None, "extra_copy"),
        (3, 10, "", "conflicting_key"),
        (3, 10, None, "conflicting_key"),
        (3, 10, None, "conflicting_key"),
        (4, 99, "rolled back", "no_parent"),
        (5, 99, "twice", "no_parent"),
        (5, 99, "twice", "no_parent"),
        (6, 99, "moved", "no_parent"),
        (6, 10, "moved", "conflicting_key"),
        (7, None, "unlinked", "no_parent"),
        (None, 99, "unkeyed", "null_key"),
    ]
    extract_df = create_local_dataframe(
        spark, [row[:-1] for row in labeled_rows], "id int, parent int, note string"
    )
    valid_df, rejected_df = split_valid_and_rejected(
        extract_df,
        ["id"],
        create_local_dataframe(spark, [(10,), (10,), (None,)], "parent int"),
    )
    assert to_multiset(valid_df) == to_multiset(
        row[:-1] for row in labeled_rows if row[-1] is None
    )
    assert to_multiset(rejected_df) == to_multiset(
        row for row in labeled_rows if row[-1]
    )
