from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakehaul.functions.dates import RelativeDate, relative_date, resolve_condition
from lakehaul.queries.billing import read
from lakehaul.queries.runs import resolve_load_conditions
from tests.support import to_multiset, collect_dicts

MARCH_FIRST = date(2024, 3, 1)


@pytest.mark.parametrize(
    ("condition", "resolved"),
    [
        ("sold_on >= '{hoje-3d}'", "sold_on >= '2024-02-27'"),
        ("{hoje} {hoje+0d} {inicio_mes}", "2024-03-01 2024-03-01 2024-03-01"),
        (
            "{ontem} {inicio_mes-1d} {inicio_ano+59d}",
            "2024-02-29 2024-02-29 2024-02-29",
        ),
        ("{inicio_ano-001d}", "2023-12-31"),
        ("{{ontem}}", "{2024-02-29}"),
        ("{hoje-738000d}", "0003-08-04"),
    ],
)
def test_resolves_date_placeholders(condition, resolved):
    assert resolve_condition(condition, MARCH_FIRST) == resolved


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "{HOJE}",
        "{hoje - 3d}",
        "{hoje-3}",
        "{hoje-1m}",
        "{today}",
        "{hoje-٣d}",
    ],
)
def test_preserves_non_placeholder_text(text):
    assert resolve_condition(text, MARCH_FIRST) == text


def test_rejects_out_of_range_date():
    with pytest.raises(ValueError, match="not a date"):
        resolve_condition("{hoje+3000000d}", MARCH_FIRST)


def test_rejects_unknown_anchor():
    with pytest.raises(ValueError, match="unknown date anchor"):
        RelativeDate.of("tomorrow")


@given(st.dates(date(100, 1, 1), date(9000, 1, 1)), st.integers(-10_000, 10_000))
def test_offsets_count_calendar_days(run_date, days):
    for anchor, anchor_date in _anchor_dates(run_date).items():
        assert RelativeDate.of(anchor, days).on(run_date) == anchor_date + timedelta(
            days=days
        )


def test_column_expressions_match_scalar_dates(spark):
    anchors = ["today", "yesterday", "month_start", "year_start"]
    actual = (
        spark.range(1)
        .select(*[relative_date(anchor, -1, F.lit(MARCH_FIRST)) for anchor in anchors])
        .first()
    )
    assert list(actual) == [
        RelativeDate.of(anchor, -1).on(MARCH_FIRST) for anchor in anchors
    ]


@pytest.mark.parametrize("data", ["usual_data", "awkward_data", "empty_data"])
def test_load_conditions_match_reference_implementation(
    spark, far_from_utc, request, data
):
    data_dir = request.getfixturevalue(data)
    expected = [
        (
            run["run_id"],
            *_reference_resolve_condition(run["conds"], run["started_at"].date()),
        )
        for run in collect_dicts(read(spark, data_dir, "load_runs"))
    ]
    assert to_multiset(resolve_load_conditions(spark, data_dir)) == to_multiset(
        expected
    )


def _anchor_dates(day: date) -> dict[str, date]:
    period_starts = {
        "inicio_mes": date(day.year, day.month, 1),
        "inicio_ano": date(day.year, 1, 1),
    }
    return {
        "hoje": day,
        "ontem": date.fromordinal(day.toordinal() - 1),
        **period_starts,
    }


def _reference_resolve_condition(
    condition: str | None, run_date: date
) -> tuple[str | None, int]:
    """Return the resolved condition and its placeholder count, without using regular expressions."""
    if condition is None:
        return None, 0
    prefix, *fragments = condition.split("{")
    parts, n_placeholders = [prefix], 0
    for fragment in fragments:
        placeholder, closing_brace, suffix = fragment.partition("}")
        ordinal = (
            _placeholder_to_ordinal(placeholder, run_date) if closing_brace else None
        )
        if ordinal is None:
            parts.append("{" + fragment)
        else:
            n_placeholders += 1
            parts.append(
                f"{date.fromordinal(ordinal)}{suffix}"
                if 1 <= ordinal <= date.max.toordinal()
                else None
            )
    return None if None in parts else "".join(parts), n_placeholders


def _placeholder_to_ordinal(placeholder: str, run_date: date) -> int | None:
    for anchor, anchor_date in _anchor_dates(run_date).items():
        offset = placeholder.removeprefix(anchor) or "+0d"
        is_offset = (
            offset[0] in "+-"
            and offset[-1] == "d"
            and offset.isascii()
            and offset[1:-1].isdigit()
        )
        if placeholder.startswith(anchor) and is_offset:
            return anchor_date.toordinal() + int(offset[:-1])
    return None
