"""Compare approximate profiling statistics with exact counts."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakehaul.plans.profile import estimate_hot_keys
from lakehaul.queries import planning
from lakehaul.queries.billing import read
from tests.support import collect_dicts


@pytest.fixture(params=["usual_data", "awkward_data", "empty_data"])
def folder(request, far_from_utc) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(spark, folder) -> list[dict]:
    return collect_dicts(read(spark, folder, "invoice_lines"))


def test_distinct_keys_are_estimated_within_five_percent(spark, folder, lines):
    distinct_keys = defaultdict(set)
    for line in lines:
        for period in (
            "all",
            line["sold_at"].isoformat()[:7] if line["sold_at"] else "none",
        ):
            for column in planning.INTEGER_KEYS:
                distinct_keys[column, period].add(line[column])

    estimates = planning.approx_key_counts(spark, folder).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(distinct_keys)
    for column, period, approx_keys, approx_chunks in estimates:
        assert approx_keys == pytest.approx(
            len(distinct_keys[column, period] - {None}), rel=0.05, abs=2
        )
        assert approx_chunks == math.ceil(approx_keys / 100)


def test_split_points_are_observed_values_near_target_quantiles(spark, folder, lines):
    timestamps = sorted(line["sold_at"] for line in lines if line["sold_at"])
    split_points = collect_dicts(
        planning.approx_split_points(spark, folder).orderBy("cut_no")
    )
    assert [point["cut_no"] for point in split_points] == (
        list(range(1, 8)) if timestamps else []
    )
    for point in split_points:
        lower_rank = bisect_left(timestamps, point["cut_at"])
        upper_rank = bisect_right(timestamps, point["cut_at"])
        assert lower_rank < upper_rank
        assert lower_rank <= (point["cut_no"] / 8 + 0.005) * len(timestamps) + 1
        assert upper_rank >= (point["cut_no"] / 8 - 0.005) * len(timestamps) - 1


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, folder, lines):
    key_columns = ("invoice_id", "account_id", "product_id")
    exact_counts = Counter(
        (column, line[column])
        for line in lines
        for column in key_columns
        if line[column] is not None
    )
    estimates = {
        (column, value): n_rows
        for column, value, n_rows in planning.approx_hot_keys(spark, folder).collect()
    }
    assert {
        key for key, n_rows in exact_counts.items() if n_rows >= 0.01 * len(lines)
    } <= estimates.keys()
    for key, approx_rows in estimates.items():
        assert exact_counts[key] >= 0.005 * len(lines)
        assert approx_rows == pytest.approx(exact_counts[key], abs=0.005 * len(lines))


def test_detects_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END key"
    )
    [hot_key] = estimate_hot_keys(df, ["key"], share=0.01).collect()
    assert hot_key.key_value == -1
    assert hot_key.approx_rows == pytest.approx(4000, abs=1000)
