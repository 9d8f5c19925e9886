"""Check that every billing query with a reference SQL implementation returns the same results as that SQL."""

from __future__ import annotations

import pytest

from lakehaul.queries import (
    edits,
    files,
    planning,
    publishing,
    quality,
    refresh,
    runs,
    versions,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    NON_UTC_SETTINGS,
    check_queries,
    explain_plan,
    session_settings,
)

WITH_SQL = {
    name: (query, sql)
    for module in (edits, files, planning, publishing, quality, refresh, runs, versions)
    for name, query in vars(module).items()
    if (sql := getattr(module, f"{name.upper()}_SQL", None))
    and query.__module__ == module.__name__
}


@pytest.fixture(scope="module", params=["usual_data", "awkward_data", "empty_data"])
def outcomes(spark, request):
    """Compare each query with its SQL. Edge-case data also uses large-table code paths and a non-UTC time zone."""
    with session_settings(
        spark,
        (
            LARGE_TABLE_SETTINGS | NON_UTC_SETTINGS
            if request.param == "awkward_data"
            else {}
        ),
    ):
        return check_queries(spark, WITH_SQL, request.getfixturevalue(request.param))


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, usual_data):
    plan = explain_plan(planning.distinct_keys(spark, usual_data))
    assert "GreaterThanOrEqual(sold_at,2024-01-01T00:00)" in plan
    assert "ReadSchema: struct<account_id:bigint,sold_at:timestamp_ntz>" in plan
